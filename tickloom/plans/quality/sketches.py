"""Approximate monitoring metrics. Each task builds fixed-size sketches in a single pass."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    to_date,
    when,
    xxhash64,
)

from tickloom.plans.quotes import HAS_KEY
from tickloom.sources.datasets import page_requests, stored_quotes

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_WEEK_DAYS = 7


def estimate_change_quantiles(store: DataFrame) -> DataFrame:
    """Estimate the daily p05, p50 and p95 of the 24-hour change, within 0.1% rank error."""
    change = col("changePercent24Hr").cast("double")
    quantiles = percentile_approx(change, list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        store.filter("timestamp IS NOT NULL")
        .groupBy(to_date("timestamp").alias("day"))
        .agg(
            count("*").alias("stored_rows"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def estimate_distinct_counts(store: DataFrame) -> DataFrame:
    """Estimate distinct assets and quotes per day, merging HLL sketches for the trailing week."""
    sketch_keys = {"assets": xxhash64("id"), "quotes": xxhash64("id", "timestamp")}
    daily_sketches = (
        store.filter(HAS_KEY)
        .groupBy(to_date("timestamp").alias("day"))
        .agg(
            count("*").alias("stored_rows"),
            *(
                hll_sketch_agg(key, _HLL_LG_CONFIG_K).alias(name)
                for name, key in sketch_keys.items()
            ),
        )
    )
    exploded_df = daily_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(_WEEK_DAYS - 1)))
    )
    is_same_day = col("age") == 0
    estimate = hll_sketch_estimate
    return (
        exploded_df.groupBy(date_add("day", "age").alias("day"))
        .agg(
            F.max(when(is_same_day, col("stored_rows"))).alias("stored_rows"),
            *(
                F.max(when(is_same_day, estimate(name))).alias(name)
                for name in sketch_keys
            ),
            *(
                estimate(hll_union_agg(name)).alias(f"{name}_7d")
                for name in sketch_keys
            ),
        )
        .filter("stored_rows IS NOT NULL")
    )


def find_frequent_symbols(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Return all symbols with at least `share` of the requests, and none below half that share.

    The frequent-items sketch has an error of at most `share` / 8, and the threshold lies midway
    between the two bounds.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(32 / share)
    top_k_df = requests.filter("symbol IS NOT NULL").agg(
        expr(f"approx_top_k(symbol, {top_k}, {max_items_tracked})").alias("frequent"),
        count("*").alias("total_requests"),
    )
    symbol_counts = top_k_df.select(
        inline("frequent").alias("symbol", "requests"), "total_requests"
    )
    return symbol_counts.filter(col("requests") >= 0.75 * share * col("total_requests"))


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily distribution of the 24-hour change across the market.

    Includes every stored row of the day, even zeros and duplicates. Each quantile is a value
    observed that day, and `stored_rows` is exact.
    """
    return estimate_change_quantiles(stored_quotes(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct assets and quotes per day and trailing week, with the stored row count.

    A quote here is a distinct id and timestamp, so a gap between `stored_rows` and `quotes`
    indicates duplicates, and a drop in `assets` lost coverage. Estimates are typically within 1%.
    """
    return estimate_distinct_counts(stored_quotes(spark, data_dir))


def approx_hot_symbols(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Return the symbols with the most page requests, whose results are worth precomputing.

    Every symbol with at least `share` of the requests is listed with its estimated count.
    `total_requests` is the exact number of requests with a non-null symbol.
    """
    return find_frequent_symbols(page_requests(spark, data_dir), share)
