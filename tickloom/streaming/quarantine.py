"""Quarantine the refining stream's dead-letter messages before topic retention expires."""

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.plans.quality.messages import (
    split_invalid_messages,
    find_invalid_messages,
)
from tickloom.schema import MESSAGE_SCHEMA
from tickloom.sources.tables import AppendTable
from tickloom.sources.topics import retained_topic
from tickloom.sources.workspace import cached, resolve_work_folder
from tickloom.streaming.runner import Schedule, make_drain_schedule, start_batches


def quarantine_table(
    spark: SparkSession, folder: str, name: str = "quarantine"
) -> AppendTable:
    """Return the table of invalid messages with their raw bytes. It can be replayed as a topic."""
    schema = f"{MESSAGE_SCHEMA}, reason string, size_bytes bigint"
    return AppendTable(spark, f"{folder}/{name}", schema)


def start_quarantine(
    messages: DataFrame, folder: str, schedule: Schedule
) -> StreamingQuery:
    """Append each invalid message exactly once to `quarantine` or `undatable` under `folder`."""
    get_table = cache(partial(quarantine_table, messages.sparkSession, folder))

    def quarantine_batch(batch: DataFrame, label: str) -> None:
        with cached(find_invalid_messages(batch)) as invalid_messages:
            for table_name, df in split_invalid_messages(invalid_messages).items():
                get_table(table_name).append(df, label)

    return start_batches(messages, quarantine_batch, schedule, spread_by="message_id")


def stream_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the topic's invalid messages into a quarantine table as they arrive.

    Uses the same rejection reasons as `message_quarantine`, which is limited to messages the topic
    still retains. Run this alongside the refining stream to preserve the raw bytes of every message
    that stream drops.
    """
    folder = resolve_work_folder(spark, "stream_quarantine", work_dir)
    messages = retained_topic(spark, data_dir).stream()
    start_quarantine(messages, folder, make_drain_schedule(folder)).awaitTermination()
    return (
        quarantine_table(spark, folder)
        .read()
        .select("message_id", "reason", "size_bytes")
    )
