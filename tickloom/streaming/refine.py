"""Main streaming job: refine the topic's snapshots into quote rows and store them."""

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import epoch_hour
from tickloom.operators.picking import keep_first
from tickloom.plans.ingest.backfill import load_messages
from tickloom.plans.ingest.refine import Audit
from tickloom.plans.quotes import quote_digest
from tickloom.schema import QUOTE_COLUMNS, REFINED_COLUMNS
from tickloom.sources.sinks import QuoteStore, Sink
from tickloom.sources.tables import COMPACTED_PREFIX, AppendTable, rebalance_by_day
from tickloom.sources.topics import Topic, retained_topic
from tickloom.sources.workspace import cached, resolve_work_folder
from tickloom.streaming.runner import Schedule, make_drain_schedule, start_batches

START_POSITIONS = ("earliest", "latest")

# Quotes with a null timestamp are hashed by digest into hour partitions past the valid date range.
_FIRST_FALLBACK_HOUR = 100_000_000
_NUM_FALLBACK_HOURS = 256


def _with_digest(quotes: DataFrame) -> DataFrame:
    fallback_hour = (_FIRST_FALLBACK_HOUR + crc32("digest") % _NUM_FALLBACK_HOURS).cast(
        "int"
    )
    hashed_quotes = quotes.withColumn("digest", quote_digest())
    return hashed_quotes.withColumn(
        "hour", coalesce(epoch_hour("timestamp"), fallback_hour)
    )


class DeduplicatingQuoteStore(QuoteStore):
    """A quote store that deduplicates across batches, no matter how late a duplicate arrives.

    `seen` contains the digest of every stored quote, partitioned by snapshot hour. Duplicates share
    a timestamp, so each batch is checked against only the hour partitions it touches.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.seen = AppendTable(
            spark, f"{path}/_seen/digests", "digest binary, hour int", ["hour"]
        )

    def append(self, rows: DataFrame, label: str) -> None:
        """Append the first delivery of each quote that is not already stored."""
        self._note_stored()
        if self.holds(label):
            return
        with cached(
            keep_first(_with_digest(rows), ["digest"], ["delivery"])
        ) as incoming:
            partitions = self.seen.parts_of(incoming)
            new_quotes = incoming.join(self.seen.read(partitions), "digest", "anti")
            super().append(rebalance_by_day(new_quotes), label)
        self._note_stored(len(partitions))

    def _note_stored(self, num_partitions: int = 1) -> None:
        """Index committed batches missing from `seen`, including any left by an interrupted run."""
        labels = (
            name
            for name in reversed(self.commits.by_label())
            if not name.startswith(COMPACTED_PREFIX)
        )
        for label in reversed(
            list(takewhile(lambda name: not self.seen.holds(name), labels))
        ):
            digests = _with_digest(self.read_batch(label)).select("digest", "hour")
            self.seen.append(self.seen.gathered(digests, num_partitions), label)


def start_refining(
    topic: Topic,
    sink: Sink,
    schedule: Schedule,
    start: str = "earliest",
    audit: Audit | None = None,
) -> StreamingQuery:
    """Refine a topic into a sink, adding audit columns for the actor and the job start time.

    `start` sets the starting position for a new checkpoint: at the `earliest` retained message, or
    after the `latest`. A restart always resumes from the checkpoint.
    """
    if start not in START_POSITIONS:
        raise ValueError(f"start must be one of {START_POSITIONS}, not {start!r}")
    audit_stamp = audit or Audit()
    return start_batches(
        topic.in_order(start),
        lambda messages, label: load_messages(messages, sink, audit_stamp, label),
        schedule,
        spread_by="message_id",
        skip_backlog=start == "latest" and not topic.can_seek,
    )


def stream_refine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the topic into a quote store and return the refined rows.

    Each element of every parseable message becomes one row of `quotes` under the work folder,
    including duplicates and late data. Each message is stored exactly once, even if the job is
    interrupted.
    """
    folder = resolve_work_folder(spark, "stream_refine", work_dir)
    store = QuoteStore(spark, f"{folder}/quotes")
    start_refining(
        retained_topic(spark, data_dir), store, make_drain_schedule(folder)
    ).awaitTermination()
    return store.read().select(*REFINED_COLUMNS)


def stream_dedupe(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refine the topic into a deduplicated quote store and return its quotes.

    Rows are duplicates if all thirteen quote columns match under null-safe equality. A correction
    differs in at least one value, so both it and the original row are kept.
    """
    folder = resolve_work_folder(spark, "stream_dedupe", work_dir)
    store = DeduplicatingQuoteStore(spark, f"{folder}/quotes")
    start_refining(
        retained_topic(spark, data_dir), store, make_drain_schedule(folder)
    ).awaitTermination()
    return store.read().select(*QUOTE_COLUMNS)
