"""Smoothed and downsampled price series for charting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from tickloom.defaults import POLL_SECONDS
from tickloom.functions.numbers import TICKS_PER_UNIT, to_ticks
from tickloom.functions.times import DAY_SECONDS, epoch_seconds
from tickloom.operators.simplify import simplify_series
from tickloom.plans.prices.alignment import with_validity_intervals
from tickloom.plans.quotes import quotes_of
from tickloom.sources.datasets import stored_quotes


def compute_rolling_stats(quotes: DataFrame, length: int = DAY_SECONDS) -> DataFrame:
    """Compute each asset's rolling count, mean, high and low over (t - `length` seconds, t].

    A sliding frame would rescan the whole window for each row. Splitting time into blocks of the
    window length makes each window a prefix of the current block plus a suffix of the previous one.
    Both are running aggregates (van Herk, 1992), so the cost per row is constant.
    """
    seconds = epoch_seconds("timestamp")
    is_current = col("shift") == 0
    exploded = quotes.withColumn("shift", explode(lit([0, 1]))).withColumns(
        {
            "block": floor(seconds / length) + col("shift"),
            # On equal offsets, the previous block's quote sorts first: it has just left the window.
            "place": 2 * pmod(seconds, lit(length)) - col("shift"),
            "current": when(is_current, col("priceUsd")),
            "earlier": when(~is_current, col("priceUsd")),
        }
    )
    block_window = Window.partitionBy("id", "block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix = block_window.orderBy("place")
    suffix = block_window.orderBy(desc("place"))

    count = F.count("current").over(prefix) + F.count("earlier").over(suffix)
    total = F.sum(to_ticks("current")).over(prefix) + zeroifnull(
        F.sum(to_ticks("earlier")).over(suffix)
    )
    stats = {
        "quotes": count,
        "mean_price": total / count / TICKS_PER_UNIT,
        "high_price": greatest(
            F.max("current").over(prefix), F.max("earlier").over(suffix)
        ),
        "low_price": least(
            F.min("current").over(prefix), F.min("earlier").over(suffix)
        ),
    }
    return (
        exploded.withColumns(stats).filter(is_current).select("id", "timestamp", *stats)
    )


def compute_daily_twap(quotes: DataFrame, max_age: int = POLL_SECONDS) -> DataFrame:
    """Compute the time-weighted average price and the seconds it covers per asset and day."""
    valid_from = col("since")
    valid_to = col("until")
    days = sequence(
        floor(valid_from / DAY_SECONDS), floor((valid_to - 1) / DAY_SECONDS)
    )
    day_start = col("epoch_day") * DAY_SECONDS
    duration = least(valid_to, day_start + DAY_SECONDS) - greatest(
        valid_from, day_start
    )
    twap = F.sum(to_ticks("priceUsd") * duration) / F.sum(duration) / TICKS_PER_UNIT
    return (
        with_validity_intervals(quotes, max_age)
        .withColumn("epoch_day", explode(days))
        .groupBy("id", date_from_unix_date(col("epoch_day").cast("int")).alias("day"))
        .agg(F.sum(duration).alias("covered_seconds"), twap.alias("weighted_price"))
    )


def moving_average(
    spark: SparkSession, data_dir: str, length: int = DAY_SECONDS
) -> DataFrame:
    """Compute the trailing 24-hour mean, high and low price at each quote for chart overlays.

    The time-based window includes the current quote and excludes one exactly `length` seconds
    older. `quotes` is the window's row count, which reveals sparse windows after a polling gap.
    """
    return compute_rolling_stats(quotes_of(stored_quotes(spark, data_dir)), length)


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP), avoiding bias from irregular polling.

    A price is valid until the asset's next quote, for at most one poll interval. Intervals that
    span midnight are split across both days. `covered_seconds` is the time with a valid price.
    """
    return compute_daily_twap(quotes_of(stored_quotes(spark, data_dir)))


def chart_simplify(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Downsample each asset's price history to a polyline within 1% of every quote by default.

    Returns a subset of the original quotes, including each asset's first and last. Linear
    interpolation reproduces every dropped quote with a relative error of at most `tolerance`.
    """
    return simplify_series(
        quotes_of(stored_quotes(spark, data_dir)), ["id"], "priceUsd", tolerance
    )
