"""Gaps-and-islands operators for time series: runs of equal values and sessionisation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from tickloom.functions.times import interval_seconds


def equal_runs(
    series: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    keep: Column | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with equal `value_cols`.

    The output has the keys and values, `run_start`, `run_end`, `length` in rows, and `is_last` for
    the key's latest run. `keep` filters the runs on `run_start`, `run_end` and `length`.

    Runs are detected per day. Only a day's first and last runs can cross a day boundary, so only
    those two are sorted per key.
    """
    keep = lit(True) if keep is None else keep
    at_day_boundary = col("opens_day") | col("closes_day")
    daily_runs = (
        _find_daily_runs(series, keys, value_cols)
        .filter(at_day_boundary | keep)
        .withColumn("_alone", when(~at_day_boundary, col("run_start")))
    )
    window = Window.partitionBy(*keys, "_alone").orderBy("run_start")
    is_continuation = col("opens_day") & lag("value").over(window).eqNullSafe(
        col("value")
    )
    is_last = col("closes_day") & lead("run_start").over(window).isNull()
    return (
        daily_runs.withColumns({"_opens_run": ~is_continuation, "is_last": is_last})
        .withColumn("_run", count_if("_opens_run").over(window))
        .groupBy(*keys, "_alone", "_run", "value")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("length").alias("length"),
            F.max("is_last").alias("is_last"),
        )
        .filter(keep)
        .select(*keys, "value.*", "run_start", "run_end", "length", "is_last")
    )


def _find_daily_runs(
    series: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Find the runs within each day, deriving each run's end from the next run's first row."""
    day_window = Window.partitionBy(*keys, "_day").orderBy("timestamp")
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    value = struct(*value_cols)
    run_starts = (
        series.withColumn("_day", to_date("timestamp"))
        .select(
            *keys,
            "_day",
            "timestamp",
            value.alias("value"),
            lag(value).over(day_window).eqNullSafe(value).alias("repeats"),
            lag("timestamp").over(day_window).alias("time_before"),
            row_number().over(day_window).alias("number"),
            F.max("timestamp").over(full_day_window).alias("last_time"),
            count("*").over(full_day_window).alias("last_number"),
        )
        .filter(~col("repeats"))
    )
    next_start_row = lead("number").over(day_window)
    return run_starts.select(
        *keys,
        "value",
        col("timestamp").alias("run_start"),
        coalesce(lead("time_before").over(day_window), "last_time").alias("run_end"),
        (coalesce(next_start_row, col("last_number") + 1) - col("number")).alias(
            "length"
        ),
        (col("number") == 1).alias("opens_day"),
        next_start_row.isNull().alias("closes_day"),
    )


def merge_sessions(
    intervals: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge intervals that overlap or are at most `gap_seconds` apart, summing their `deliveries`.

    An interval runs from `session_start` to `last_seen`. Each key's intervals are sorted in one
    task, so pre-aggregate raw rows to one interval per `gap_seconds`.
    """
    window = Window.partitionBy(*keys).orderBy("session_start", "last_seen")
    prev_max_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("session_start") > prev_max_end + interval_seconds(gap_seconds)
    return (
        intervals.withColumn("_opens", is_new_session)
        .withColumn("_session", count_if("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("last_seen").alias("last_seen"),
            F.sum("deliveries").alias("deliveries"),
        )
        .drop("_session")
    )
