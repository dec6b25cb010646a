"""Completeness checks for the store: incomplete snapshots and time series gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, lag, when

from tickloom.defaults import GAP_SECONDS
from tickloom.functions.times import epoch_seconds, period_start
from tickloom.operators.neighbours import with_row_window_columns
from tickloom.operators.salting import salted_lookup_join
from tickloom.sources.datasets import stored_quotes


def check_snapshots(store: DataFrame) -> DataFrame:
    """Count rows, assets, duplicate assets, and missing or conflicting ranks per timestamp."""
    group_stats = (
        store.filter("timestamp IS NOT NULL")
        .withColumn("holder", col("id"))
        .groupingSets(
            [["timestamp", "id"], ["timestamp", "rank"]], "timestamp", "id", "rank"
        )
        .agg(
            (grouping("id") == 0).alias("by_asset"),
            count("*").alias("rows"),
            (F.min("holder") != F.max("holder")).alias("contested"),
        )
    )
    expected_rank_count = F.max("rank").cast("bigint") - F.min("rank") + 1
    return group_stats.groupBy("timestamp").agg(
        F.sum(when(col("by_asset"), col("rows"))).alias("stored_rows"),
        count("id").alias("assets"),
        count_if(col("id").isNotNull() & (col("rows") > 1)).alias("repeated_assets"),
        F.min("rank").alias("min_rank"),
        F.max("rank").alias("max_rank"),
        (expected_rank_count - count("rank")).alias("missing_ranks"),
        count_if(col("rank").isNotNull() & col("contested")).alias("contested_ranks"),
    )


def _find_timestamp_gaps(
    df: DataFrame, keys: Sequence[str], longer_than: int
) -> DataFrame:
    """Find consecutive timestamps per key that are more than `longer_than` seconds apart.

    No such gap fits inside a time bucket of that length, so only each bucket's minimum and maximum
    timestamps need sorting.
    """
    buckets = df.groupBy(*keys, period_start("timestamp", longer_than)).agg(
        F.min("timestamp").alias("timestamp"), F.max("timestamp").alias("last_seen")
    )
    return (
        with_row_window_columns(
            buckets, keys, lambda w: {"gap_start": lag("last_seen").over(w)}
        )
        .select(*keys, "gap_start", col("timestamp").alias("gap_end"))
        .withColumn(
            "gap_seconds", epoch_seconds("gap_end") - epoch_seconds("gap_start")
        )
        .filter(col("gap_seconds") > longer_than)
    )


def find_gaps(store: DataFrame, longer_than: int = GAP_SECONDS) -> DataFrame:
    """Find gaps per asset. `feed_silent` is true if no row of any asset falls inside the gap."""
    timestamped = store.filter("timestamp IS NOT NULL")
    gaps = _find_timestamp_gaps(
        timestamped.filter("id IS NOT NULL"), ["id"], longer_than
    )
    outages = _find_timestamp_gaps(timestamped, [], longer_than).select(
        "gap_start", col("gap_end").alias("feed_resumed")
    )
    return salted_lookup_join(gaps, outages, ["gap_start"], spread_by="id").select(
        *gaps.columns,
        col("gap_end").eqNullSafe(col("feed_resumed")).alias("feed_silent")
    )


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored snapshot for duplicate assets and missing or conflicting ranks.

    A valid snapshot has one row per asset and contains every rank from its minimum to its maximum
    exactly once. `repeated_assets` indicates replays, `missing_ranks` indicates lost records, and
    `contested_ranks` counts ranks assigned to multiple assets.
    """
    return check_snapshots(stored_quotes(spark, data_dir))


def quote_gaps(
    spark: SparkSession, data_dir: str, longer_than: int = GAP_SECONDS
) -> DataFrame:
    """Find gaps in each asset's history and flag those that match a feed-wide outage.

    A gap occurs when two consecutive snapshots of an asset are more than `longer_than` seconds
    apart, regardless of their prices. If `feed_silent` is true, polling was down; otherwise the
    source omitted the asset.
    """
    return find_gaps(stored_quotes(spark, data_dir), longer_than)
