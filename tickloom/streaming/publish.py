"""Publish the source's landed responses to the topic, one message per JSON line."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import utc_time
from tickloom.plans.ingest.responses import (
    REJECT_SCHEMA,
    describe_published,
    validate_lines,
    lines_to_messages,
)
from tickloom.schema import RESPONSE_SCHEMA
from tickloom.sources.datasets import file_arrival_position, stream_files, table_path
from tickloom.sources.sinks import Sink
from tickloom.sources.tables import AppendTable
from tickloom.sources.topics import ParquetTopic
from tickloom.sources.workspace import cached, run_concurrently, resolve_work_folder
from tickloom.streaming.runner import Schedule, make_drain_schedule, start_batches

_log = logging.getLogger(__name__)


def stream_landed_responses(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream a Parquet table of responses, reading any backlog as one batch to preserve order."""
    return stream_files(
        spark, path, RESPONSE_SCHEMA, options=options, split_backlog=False
    )


def stream_landed_files(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream line-delimited JSON files, treating each as the body of one successful response."""
    options = {**(options or {}), "wholetext": "true"}
    landed_at = col("_metadata.file_modification_time")
    return stream_files(spark, path, "value string", "text", options).select(
        file_arrival_position().alias("response_id"),
        utc_time(landed_at).alias("fetched_at"),
        lit(200).alias("status_code"),
        col("value").alias("body"),
    )


def rejects_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of failed responses and invalid JSON lines, with their raw text."""
    return AppendTable(spark, path, REJECT_SCHEMA)


def start_publishing(
    responses: DataFrame, topic: Sink, rejects: Sink, schedule: Schedule
) -> StreamingQuery:
    """Send valid JSON lines to `topic`, and failed responses and invalid lines to `rejects`."""

    def publish_batch(batch: DataFrame, label: str) -> None:
        with cached(validate_lines(batch)) as lines:
            messages = lines_to_messages(lines)
            rejected = lines.filter("reason IS NOT NULL")
            run_concurrently(
                batch.sparkSession,
                lambda: topic.append(messages, label),
                lambda: rejects.append(rejected, label),
            )

    return start_batches(responses, publish_batch, schedule, spread_by="response_id")


def publish_landed(responses: DataFrame, folder: str) -> ParquetTopic:
    """Process all available responses into `topic` and `rejects` under `folder`."""
    spark = responses.sparkSession
    topic = ParquetTopic(spark, f"{folder}/topic")
    topic.create()
    rejects = rejects_table(spark, f"{folder}/rejects")
    start_publishing(
        responses, topic, rejects, make_drain_schedule(folder)
    ).awaitTermination()
    _log.info(
        "failed responses and lines that are not JSON are in %s", rejects.folder.path
    )
    return topic


def publish_normalize(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the landed responses as compact JSON messages, and return one row per message.

    Every line of a successful response that is exactly one JSON value becomes a message in `topic`
    under the work folder, preserving all keys and numeric precision. Other lines and failed
    responses are written to `rejects`. Each returned row has the message's source response and
    line, its snapshot time and its element count.
    """
    responses = stream_landed_responses(spark, table_path(data_dir, "feed_responses"))
    topic = publish_landed(
        responses, resolve_work_folder(spark, "publish_normalize", work_dir)
    )
    return describe_published(topic.read())
