"""Backfill all retained messages in one batch, using the same logic as the streaming refine job."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.defaults import BACKFILL_ACTOR, BACKFILL_AT
from tickloom.plans.ingest.refine import (
    Audit,
    flatten_snapshots,
    parse_messages,
    refine_messages,
)
from tickloom.schema import QUOTE_COLUMNS, REFINED_COLUMNS
from tickloom.sources.datasets import topic_messages, repartition_small_scan
from tickloom.sources.loads import get_incremental_load
from tickloom.sources.sinks import QuoteStore, Sink
from tickloom.sources.topics import retained_topic
from tickloom.sources.workspace import resolve_work_folder


def load_messages(messages: DataFrame, sink: Sink, audit: Audit, label: str) -> None:
    """Refine messages, add audit columns and append to `sink`.

    Appends to a `QuoteStore` are idempotent per `label`.
    """
    sink.append(audit.stamp(refine_messages(messages), "ingest", "refined"), label)


def backfill(messages: DataFrame, store: QuoteStore, audit: Audit) -> None:
    """Load messages whose `message_id` is above the high-water mark of previous backfills."""
    if load := get_incremental_load(messages, "message_id", store.commits, "backfill"):
        load_messages(
            repartition_small_scan(load.rows, "message_id"), store, audit, load.label
        )


def ingest_refine(
    spark: SparkSession,
    data_dir: str,
    actor: str = BACKFILL_ACTOR,
    at: datetime = BACKFILL_AT,
    work_dir: str | None = None,
) -> DataFrame:
    """Backfill a store from all retained messages using the streaming logic, and return its rows.

    The store is written to `quotes` in the work folder, with one row per element of every parseable
    message. `actor` and `at` populate the audit columns. Rerunning on the same folder appends only
    new messages from the topic.
    """
    store = QuoteStore(
        spark, f"{resolve_work_folder(spark, 'ingest_refine', work_dir)}/quotes"
    )
    backfill(retained_topic(spark, data_dir).read(), store, Audit(actor, at))
    return store.read().select(*REFINED_COLUMNS)


def ingest_flatten(
    spark: SparkSession,
    data_dir: str,
    actor: str = BACKFILL_ACTOR,
    at: datetime = BACKFILL_AT,
) -> DataFrame:
    """Flatten messages into untyped rows that preserve the source's precision and nulls.

    These are the rows of `ingest_refine` before rounding and defaults are applied: twelve string
    columns, the timestamp in epoch milliseconds and the ingest audit columns. They show the raw
    value behind a stored 0 or `N/D`.
    """
    flattened = flatten_snapshots(parse_messages(topic_messages(spark, data_dir)))
    return Audit(actor, at).stamp(flattened.select(*QUOTE_COLUMNS), "ingest")
