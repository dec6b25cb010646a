"""Store audits: reconciliation against the topic, and detection of replays and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    least,
    lit,
    max_by,
    struct,
    zeroifnull,
)

from tickloom.operators.running import with_running_aggregates, running_last
from tickloom.plans.ingest.refine import refine_messages
from tickloom.plans.page.selection import select_listed_days
from tickloom.plans.quotes import HAS_KEY
from tickloom.schema import AMOUNT_COLUMNS, ELEMENT_COLUMNS, QUOTE_KEY
from tickloom.sources.datasets import stored_quotes, topic_messages
from tickloom.sources.tables import day_column, collect_distinct_days
from tickloom.sources.workspace import checkpoint_rows


def reconcile(delivered_df: DataFrame, store: DataFrame) -> DataFrame:
    """Count matched, missing and surplus rows per day, including duplicates.

    Both sides are counted in one aggregation to avoid a many-to-many join on duplicates. The topic
    retains only a few days; the store's other days are counted without reading their values.
    """

    def tag_source(df: DataFrame, count_column: str) -> DataFrame:
        return df.filter("timestamp IS NOT NULL").select(
            day_column(df).alias("day"),
            "timestamp",
            struct(*ELEMENT_COLUMNS).alias("element"),
            *(
                lit(int(name == count_column)).alias(name)
                for name in ("sent", "stored")
            ),
        )

    sent_df = checkpoint_rows(tag_source(delivered_df, "sent"))
    match_counts = (
        sent_df.unionByName(
            tag_source(
                select_listed_days(store, collect_distinct_days(sent_df)), "stored"
            )
        )
        .groupBy("day", "timestamp", "element")
        .agg(
            F.sum("sent").alias("sent"),
            least(F.sum("sent"), F.sum("stored")).alias("matched"),
        )
    )
    stored_df = tag_source(store, "stored").select("day", "stored")
    totals = {name: zeroifnull(F.sum(name)) for name in ("sent", "stored", "matched")}
    return (
        match_counts.unionByName(stored_df, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            totals["matched"].alias("matched_rows"),
            (totals["sent"] - totals["matched"]).alias("missing_rows"),
            (totals["stored"] - totals["matched"]).alias("surplus_rows"),
        )
    )


def compute_control_totals(store: DataFrame) -> DataFrame:
    """Compute row count, asset count and price sum per snapshot to detect loss or duplication."""
    return store.groupBy("timestamp").agg(
        count("*").alias("stored_rows"),
        count_distinct("id").alias("assets"),
        F.sum("priceUsd").alias("price_sum"),
    )


def count_versions_by_key(store: DataFrame) -> DataFrame:
    """Return the row count and last stored price per id and timestamp, including null keys."""
    return store.groupBy(*QUOTE_KEY).agg(
        count("*").alias("stored_rows"), max_by("priceUsd", "_id").alias("priceUsd")
    )


def audit_runs(store: DataFrame) -> DataFrame:
    """Return row counts by category and the snapshot time range for each ingest run.

    Each row is compared with the previous version stored under the same id and timestamp. It is new
    if there is none, replayed if all amounts are equal, and corrected otherwise.
    """
    version = struct("_id", struct(*AMOUNT_COLUMNS).alias("amounts")).alias("version")
    versions = store.select(*QUOTE_KEY, "_id", "ingestBy", "ingestAt", version)
    previous_version = running_last(col("version"), inclusive=False)
    with_previous_df = with_running_aggregates(
        versions, QUOTE_KEY, ["_id"], previous=previous_version
    )
    has_key = expr(HAS_KEY)
    amounts = col("version.amounts")
    previous_amounts = col("previous.amounts")
    return with_previous_df.groupBy("ingestBy", "ingestAt").agg(
        count_if(has_key & previous_amounts.isNull()).alias("new_rows"),
        count_if(has_key & (previous_amounts == amounts)).alias("replayed_rows"),
        count_if(has_key & (previous_amounts != amounts)).alias("corrected_rows"),
        count_if(~has_key).alias("unkeyed_rows"),
        F.min("timestamp").alias("first_snapshot"),
        F.max("timestamp").alias("last_snapshot"),
    )


def topic_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the store against the topic, counting matched, missing and surplus rows per day.

    Rows are compared on all thirteen quote columns. A quote delivered three times and stored twice
    counts as two matched rows and one missing. Rows with a null timestamp have no day and are
    ignored.
    """
    delivered_df = refine_messages(topic_messages(spark, data_dir))
    return reconcile(delivered_df, stored_quotes(spark, data_dir))


def replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, replayed, corrected and unkeyed rows of each ingest run.

    A run is identified by the actor and start time in the audit columns. Many replayed rows suggest
    a restart without a checkpoint, or retried batches. The four counts sum to the run's row count.
    """
    return audit_runs(stored_quotes(spark, data_dir))
