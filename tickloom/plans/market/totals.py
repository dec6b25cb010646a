"""Market totals, market breadth and each asset's share of total market cap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, when

from tickloom.functions.numbers import split_high_low, to_ticks, parts_to_ticks
from tickloom.operators.running import running_sum
from tickloom.plans.market.rankings import (
    accumulate_by_market_cap,
    filter_known_market_cap,
)
from tickloom.plans.quotes import closes_of
from tickloom.sources.datasets import stored_quotes


def compute_tier_totals(closes: DataFrame) -> DataFrame:
    """Aggregate totals and breadth by day and rank tier (`top10`, `top100`, `other` and `all`)."""
    rank = col("rank")
    change = col("changePercent24Hr")
    tier = when(rank.between(1, 10), "top10").when(rank.between(11, 100), "top100")
    return (
        closes.withColumn("tier", tier.otherwise("other"))
        .groupingSets([["day", "tier"], ["day"]], "day", "tier")
        .agg(
            count("*").alias("assets"),
            F.sum("marketCapUsd").alias("market_cap_usd"),
            F.sum("volumeUsd24Hr").alias("volume_usd"),
            count_if(change > 0).alias("rising"),
            count_if(change < 0).alias("falling"),
            count_if(change == 0).alias("flat"),
        )
        .fillna({"tier": "all"})
    )


def compute_market_cap_shares(closes: DataFrame) -> DataFrame:
    """Compute each asset's share of daily market cap and the cumulative share, largest first."""
    constituents = filter_known_market_cap(closes)
    high, low = split_high_low("marketCapUsd")
    totals = constituents.groupBy("day").agg(
        parts_to_ticks(F.sum(high), F.sum(low)).alias("total")
    )
    running_totals = accumulate_by_market_cap(
        constituents, high=running_sum(high), low=running_sum(low)
    )
    # Safe to broadcast: there is one total per calendar day.
    return running_totals.join(broadcast(totals), "day").select(
        "day",
        "id",
        (to_ticks("marketCapUsd") / col("total")).alias("cap_share"),
        (parts_to_ticks(col("high"), col("low")) / col("total")).alias(
            "cumulative_share"
        ),
    )


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily market totals and breadth, by rank tier and overall.

    Each asset is counted once per day, using its close. Breadth is the number of assets whose
    reported change is `rising`, `falling` or `flat`. A day's three tiers sum to its `all` row.
    """
    metric_columns = ("rank", "marketCapUsd", "volumeUsd24Hr", "changePercent24Hr")
    return compute_tier_totals(
        closes_of(stored_quotes(spark, data_dir), *metric_columns)
    )


def market_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's daily share of total market cap, along with market concentration.

    `cumulative_share` is the running total of shares in descending order and ends at 1. It shows
    how few assets account for most of the market. Closes without a market cap are excluded.
    """
    return compute_market_cap_shares(
        closes_of(stored_quotes(spark, data_dir), "marketCapUsd")
    )
