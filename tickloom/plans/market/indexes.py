"""Chain-linked market index and capped index weights."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    least,
    lit,
    product,
    struct,
    when,
    zeroifnull,
)

from tickloom.functions.numbers import ratio, split_high_low, to_ticks, parts_to_ticks
from tickloom.operators.picking import keep_last, get_top_rows_per_group
from tickloom.plans.quotes import closes_of
from tickloom.sources.datasets import stored_quotes

BASE_LEVEL = 1000.0


def compute_chained_index(
    closes: DataFrame, base_level: float = BASE_LEVEL
) -> DataFrame:
    """Compute each day's cap-weighted `growth` and chain-linked index level.

    Growth is relative to the previous day with closes. Only assets with a close on both days are
    included, so entries and exits do not affect the index.
    """
    asset_window = Window.partitionBy("id").orderBy("day")
    with_prev_close = closes.withColumn(
        "before", lag(struct("day", "priceUsd", "marketCapUsd")).over(asset_window)
    )
    weight = when(
        col("before.marketCapUsd") > 0, col("before.marketCapUsd").cast("double")
    )
    day_pairs = with_prev_close.groupBy("day", col("before.day").alias("since")).agg(
        count(weight).alias("members"),
        (F.sum(weight * ratio("priceUsd", "before.priceUsd")) / F.sum(weight)).alias(
            "growth"
        ),
    )

    # The unpartitioned window is safe: it only sees one row per calendar day.
    calendar_window = Window.orderBy("day")
    is_consecutive = col("since") == lag("day").over(calendar_window)
    return (
        keep_last(day_pairs, ["day"], ["since"])
        .select(
            "day",
            when(is_consecutive, col("members")).otherwise(0).alias("members"),
            coalesce(when(is_consecutive, col("growth")), lit(1.0)).alias("growth"),
        )
        .withColumn("index_level", base_level * product("growth").over(calendar_window))
    )


def compute_capped_weights(closes: DataFrame, ceiling: float = 0.1) -> DataFrame:
    """Compute weights `min(ceiling, k * market cap)` that sum to 1, for days with enough assets.

    Assuming the m largest constituents are capped gives a lower bound on k, which is tight for the
    correct m. So k is the maximum of a few candidates, and no iterative redistribution is needed.
    """
    constituents = closes.filter("marketCapUsd > 0")
    max_capped_count = math.floor(1 / ceiling)
    high, low = split_high_low("marketCapUsd")
    totals = (
        constituents.groupBy("day")
        .agg(
            F.sum(high).alias("high"),
            F.sum(low).alias("low"),
            count("*").alias("members"),
        )
        .filter(col("members") > max_capped_count)
    )
    rank_window = Window.partitionBy("day").orderBy("position")
    preceding_window = rank_window.rowsBetween(Window.unboundedPreceding, -1)
    uncapped_total = parts_to_ticks(
        col("high") - zeroifnull(F.sum(high).over(preceding_window)),
        col("low") - zeroifnull(F.sum(low).over(preceding_window)),
    )
    scale_factors = (
        get_top_rows_per_group(
            constituents, ["day"], [desc("marketCapUsd")], max_capped_count + 1
        )
        .join(totals, "day")
        .withColumn("factor", (1 - ceiling * (col("position") - 1)) / uncapped_total)
        .groupBy("day")
        .agg(F.max("factor").alias("factor"))
    )
    weight = least(lit(ceiling), col("factor") * to_ticks("marketCapUsd"))
    # Safe to broadcast: there is one factor per calendar day.
    return constituents.join(broadcast(scale_factors), "day").select(
        "day", "id", weight.alias("weight")
    )


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily chain-linked, cap-weighted market index with a base level of 1000.

    Each day is compared with the previous day that has any close, which bridges outages. `members`
    counts the assets with a close on both days, which are weighted by the earlier day's market cap.
    The level is unchanged on days with no such assets.
    """
    return compute_chained_index(
        closes_of(stored_quotes(spark, data_dir), "marketCapUsd")
    )


def capped_index_weights(
    spark: SparkSession, data_dir: str, ceiling: float = 0.1
) -> DataFrame:
    """Compute daily index weights by market cap, capped at `ceiling` (10% by default) per asset.

    Excess weight is redistributed to the other assets in proportion to their market cap. Days with
    too few assets for any to stay below the cap produce no rows.
    """
    return compute_capped_weights(
        closes_of(stored_quotes(spark, data_dir), "marketCapUsd"), ceiling
    )
