"""Backfill rows missing from the store, using messages still within the topic's retention."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tickloom.defaults import BACKFILL_AT, REFILL_ACTOR
from tickloom.operators.running import with_running_aggregates, running_sum
from tickloom.plans.ingest.refine import Audit, refine_messages
from tickloom.plans.page.selection import select_listed_days
from tickloom.plans.quotes import quote_digest
from tickloom.schema import REFINED_COLUMNS
from tickloom.sources.datasets import stored_quotes, topic_messages
from tickloom.sources.sinks import QuoteStore
from tickloom.sources.tables import collect_distinct_days, rebalance_by_day
from tickloom.sources.workspace import cached, checkpoint_rows, resolve_work_folder


def find_missing_rows(delivered_df: DataFrame, store: DataFrame) -> DataFrame:
    """Return the last t - s deliveries of each quote delivered t times and stored s times.

    Rows with a null timestamp are excluded. The store is read only for days present in the topic.
    Each quote's stored rows are aggregated into a negative count that offsets its deliveries.
    """
    timestamped_df = delivered_df.filter("timestamp IS NOT NULL")
    sent_df = checkpoint_rows(
        timestamped_df.withColumns({"digest": quote_digest(), "copies": lit(1)})
    )
    stored_by_digest = select_listed_days(
        store, collect_distinct_days(sent_df)
    ).groupBy(quote_digest().alias("digest"))
    combined_df = sent_df.unionByName(
        stored_by_digest.agg((-count("*")).alias("copies")), allowMissingColumns=True
    )
    running_counts = with_running_aggregates(
        combined_df,
        ["digest"],
        ["delivery"],
        sent_df,
        lacking=running_sum(col("copies")),
    )
    return running_counts.filter("lacking > 0").select(*delivered_df.columns)


def append_missing_rows(
    store: QuoteStore, messages: DataFrame, audit: Audit
) -> DataFrame:
    """Append any rows found by `find_missing_rows`, and return them as stored."""
    label = f"refill-{store.commits.next_number()}"
    with cached(
        find_missing_rows(refine_messages(messages), store.read())
    ) as missing_df:
        if missing_df.count():
            store.append(
                rebalance_by_day(audit.stamp(missing_df, "ingest", "refined")), label
            )
    return store.read_batch(label)


def store_refill(
    spark: SparkSession,
    data_dir: str,
    actor: str = REFILL_ACTOR,
    at: datetime = BACKFILL_AT,
    work_dir: str | None = None,
) -> DataFrame:
    """Backfill a copy of the store with the delivered rows it is missing, and return those rows.

    These are the rows that `topic_store_reconcile` counts as missing. The copy is `quotes` in the
    work folder. Backfilled rows are ordered after all existing rows, in topic order. A rerun on the
    same folder appends only newly missing rows.
    """
    store = QuoteStore(
        spark, f"{resolve_work_folder(spark, 'store_refill', work_dir)}/quotes"
    )
    store.adopt(stored_quotes(spark, data_dir))
    return append_missing_rows(
        store, topic_messages(spark, data_dir), Audit(actor, at)
    ).select(*REFINED_COLUMNS)
