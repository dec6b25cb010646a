"""Sessionize each asset's quotes into periods of continuous coverage."""

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, explode, sequence
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import GAP_SECONDS
from tickloom.functions.times import epoch_hour, period_start, interval_seconds
from tickloom.operators.runs import merge_sessions
from tickloom.plans.ingest.refine import refine_messages
from tickloom.plans.quotes import HAS_KEY
from tickloom.sources.tables import PartitionOverwriteTable
from tickloom.sources.topics import retained_topic
from tickloom.sources.workspace import cached, resolve_work_folder
from tickloom.streaming.runner import Schedule, make_drain_schedule, start_batches

_SESSION_COLUMNS = ("id", "session_start", "last_seen", "deliveries")
_PARTITION_COLUMNS = ("first_hour", "last_hour")
_SCHEMA = (
    "id string, session_start timestamp_ntz, last_seen timestamp_ntz, deliveries bigint, "
    "first_hour int, last_hour int"
)


def sessions_table(spark: SparkSession, folder: str) -> PartitionOverwriteTable:
    """Return the sessions table, partitioned by start hour and last-seen hour."""
    return PartitionOverwriteTable(
        spark, f"{folder}/sessions", _SCHEMA, _PARTITION_COLUMNS
    )


def _with_partition_columns(sessions: DataFrame) -> DataFrame:
    hours = epoch_hour("session_start"), epoch_hour("last_seen")
    return sessions.withColumns(dict(zip(_PARTITION_COLUMNS, hours)))


def _aggregate_spans(quotes: DataFrame, gap: int) -> DataFrame:
    """Aggregate quotes into one span per asset and tumbling window of `gap` seconds.

    An asset's quotes within one window always belong to the same session.
    """
    return (
        quotes.groupBy("id", period_start("timestamp", gap).alias("period"))
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("last_seen"),
            count("*").alias("deliveries"),
        )
        .drop("period")
    )


def _find_partitions_within_gap(
    sessions: PartitionOverwriteTable, spans: DataFrame, gap: int
) -> list[tuple]:
    """Return the existing partitions whose time range is within `gap` seconds of any span."""
    if not (existing_partitions := sessions.parts()):
        return []
    lower_bound = col("session_start") - interval_seconds(gap)
    upper_bound = col("last_seen") + interval_seconds(gap)
    covered_hours = spans.select(
        explode(sequence(epoch_hour(lower_bound), epoch_hour(upper_bound)))
    )
    hours = sorted(hour for (hour,) in covered_hours.distinct().collect())
    return [
        (first_hour, last_hour)
        for first_hour, last_hour in existing_partitions
        if bisect_left(hours, int(first_hour)) < bisect_right(hours, int(last_hour))
    ]


def _merge_sessions(
    sessions: PartitionOverwriteTable, spans: DataFrame, gap: int, label: str
) -> None:
    """Merge spans with sessions within `gap` seconds, and overwrite only the changed partitions."""
    existing = sessions.read(_find_partitions_within_gap(sessions, spans, gap))
    merged = merge_sessions(
        existing.select(*_SESSION_COLUMNS).unionByName(spans), ["id"], gap
    )
    with cached(_with_partition_columns(merged)) as updated:
        session_counts = (
            existing.unionByName(updated)
            .groupBy(*_SESSION_COLUMNS, *_PARTITION_COLUMNS)
            .count()
        )
        changed_partitions = sessions.parts_of(session_counts.filter("count = 1"))
        is_changed = concat_ws("/", *_PARTITION_COLUMNS).isin(
            [f"{first}/{last}" for first, last in changed_partitions]
        )
        sessions.replace(
            updated.filter(is_changed),
            label,
            clearing=changed_partitions,
            parts=len(changed_partitions),
        )


def start_sessions(
    messages: DataFrame, folder: str, schedule: Schedule, gap: int = GAP_SECONDS
) -> StreamingQuery:
    """Maintain the `sessions_table` under `folder`, deleting sessions superseded by a merge."""
    sessions = sessions_table(messages.sparkSession, folder)

    def merge_batch(batch: DataFrame, label: str) -> None:
        if sessions.holds(label):
            return
        with cached(
            _aggregate_spans(refine_messages(batch, ("id",)).filter(HAS_KEY), gap)
        ) as spans:
            _merge_sessions(sessions, spans, gap, label)

    return start_batches(messages, merge_batch, schedule, spread_by="message_id")


def stream_coverage_sessions(
    spark: SparkSession,
    data_dir: str,
    gap: int = GAP_SECONDS,
    work_dir: str | None = None,
) -> DataFrame:
    """Stream the topic into per-asset sessions, split at gaps longer than `gap` seconds.

    The default gap is ten minutes. Returns one row per session, including open sessions, with its
    first and last snapshot times and its delivered row count. A late row can extend a session or
    merge two sessions.
    """
    folder = resolve_work_folder(spark, "stream_coverage_sessions", work_dir)
    messages = retained_topic(spark, data_dir).stream()
    start_sessions(
        messages, folder, make_drain_schedule(folder), gap
    ).awaitTermination()
    return sessions_table(spark, folder).read().select(*_SESSION_COLUMNS)
