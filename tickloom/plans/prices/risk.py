"""Per-asset returns, realized volatility and maximum drawdown."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    first,
    greatest,
    lag,
    least,
    log1p,
    sqrt,
    struct,
    to_date,
    unix_date,
    when,
)

from tickloom.defaults import GAP_SECONDS
from tickloom.functions.numbers import relative_change
from tickloom.functions.times import DAY_SECONDS, epoch_seconds, from_epoch_seconds
from tickloom.operators.neighbours import with_time_window_columns
from tickloom.plans.quotes import closes_of, quotes_of
from tickloom.sources.datasets import stored_quotes


def compute_period_returns(closes: DataFrame) -> DataFrame:
    """Compute returns over exactly 1 and 7 calendar days, and since the asset's first close."""
    window = Window.partitionBy("id").orderBy("epoch_day")

    def compute_return(days: int) -> Column:
        return relative_change(
            "priceUsd", first("priceUsd").over(window.rangeBetween(-days, -days))
        )

    return closes.withColumn("epoch_day", unix_date("day")).select(
        "id",
        "day",
        col("priceUsd").alias("close_price"),
        compute_return(1).alias("return_1d"),
        compute_return(7).alias("return_7d"),
        relative_change("priceUsd", first("priceUsd").over(window)).alias(
            "return_total"
        ),
    )


def compute_daily_volatility(
    quotes: DataFrame, max_gap: int = GAP_SECONDS
) -> DataFrame:
    """Compute realized volatility per asset and day, scaled from the observed time to a full day.

    Uses only log returns spanning at most `max_gap` seconds, each assigned to the day it ends.
    """
    quote = struct("timestamp", "priceUsd")
    with_prev = with_time_window_columns(
        quotes, ["id"], lambda w: {"before": lag(quote).over(w)}, look_back=max_gap
    )
    duration = epoch_seconds("timestamp") - epoch_seconds("before.timestamp")
    low = least("priceUsd", "before.priceUsd")
    high = greatest("priceUsd", "before.priceUsd")
    squared_log_return = F.pow(log1p(relative_change(high, low)), 2)
    return (
        with_prev.filter(duration <= max_gap)
        .groupBy("id", to_date("timestamp").alias("day"))
        .agg(
            count("*").alias("step_count"),
            F.sum(duration).alias("observed_seconds"),
            sqrt(F.sum(squared_log_return) * DAY_SECONDS / F.sum(duration)).alias(
                "volatility"
            ),
        )
    )


def _with_running_peak(quotes: DataFrame) -> DataFrame:
    """Add `day` and `peak`: the running maximum price and its earliest epoch second, negated."""
    candidates = quotes.withColumns(
        {
            "day": to_date("timestamp"),
            "peak": struct("priceUsd", (-epoch_seconds("timestamp")).alias("age")),
        }
    )
    daily_window = Window.partitionBy("id").orderBy("day")
    prior_peak = F.max(F.max("peak")).over(
        daily_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_peaks = candidates.groupBy("id", "day").agg(prior_peak.alias("prior"))
    intraday_window = Window.partitionBy("id", "day").orderBy("timestamp")
    return candidates.join(opening_peaks, ["id", "day"], "left").withColumn(
        "peak", greatest("prior", F.max("peak").over(intraday_window))
    )


def compute_max_drawdowns(quotes: DataFrame) -> DataFrame:
    """Compute each asset's maximum drawdown and recovery timestamp.

    Aggregates in two stages: the deepest trough and first at-peak quote per day, then across days.
    """
    at_peak_ts = when(col("priceUsd") == col("peak.priceUsd"), col("timestamp"))
    rest_of_day_window = Window.partitionBy("id", "day").orderBy(desc("timestamp"))
    trough = struct(
        relative_change("priceUsd", "peak.priceUsd").alias("change"),
        "timestamp",
        "peak.age",
        "recovered",
    )
    daily_troughs = (
        _with_running_peak(quotes)
        .withColumn("recovered", F.min(at_peak_ts).over(rest_of_day_window))
        .groupBy("id", "day")
        .agg(F.min(trough).alias("trough"), F.min(at_peak_ts).alias("first_at_peak"))
    )
    later_days_window = (
        Window.partitionBy("id")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    recovered_at = coalesce(
        "trough.recovered", F.min("first_at_peak").over(later_days_window)
    )
    deepest_troughs = (
        daily_troughs.withColumn(
            "trough", col("trough").withField("recovered", recovered_at)
        )
        .groupBy("id")
        .agg(F.min("trough").alias("trough"))
    )
    drawdown = when(col("trough.change") < 0, col("trough"))
    return deepest_troughs.select(
        "id",
        F.abs("trough.change").alias("max_drawdown"),
        from_epoch_seconds(-drawdown["age"]).alias("peak_at"),
        drawdown["timestamp"].alias("trough_at"),
        drawdown["recovered"].alias("recovered_at"),
    )


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's daily close with its one-day, seven-day and cumulative returns.

    Returns are fractions. Periods use calendar days, so a return is null if the asset has no close
    on the exact start day. The cumulative return is relative to the asset's first close.
    """
    return compute_period_returns(closes_of(stored_quotes(spark, data_dir)))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's daily realized volatility from quote-to-quote log returns.

    Returns spanning a gap of more than ten minutes are excluded, and the rest are scaled to a full
    day, so days with different coverage are comparable. Price spikes are not filtered out.
    """
    return compute_daily_volatility(quotes_of(stored_quotes(spark, data_dir)))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's maximum drawdown with its peak, trough and recovery timestamps.

    The drawdown is a fraction of the peak price; ties resolve to the earliest. `recovered_at` is
    null if the price has not recovered. An asset with no drawdown gets 0 and null timestamps.
    """
    return compute_max_drawdowns(quotes_of(stored_quotes(spark, data_dir), by_day=True))
