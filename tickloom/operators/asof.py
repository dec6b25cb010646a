"""As-of joins: match a timestamp to the nearest row of a time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    last,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from tickloom.functions.times import interval_seconds
from tickloom.operators.running import with_series_running_aggregates, running_last
from tickloom.operators.salting import compute_per_distinct_key


def match_as_of(
    points: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    at: Column,
    within: int | None = None,
    forward: bool = False,
) -> DataFrame:
    """Add a `match` struct with the key's latest series row at or before `at`, or null if none.

    `within` is the tolerance in seconds. `forward` requires a tolerance and matches the earliest
    row at or after `at`. Both sides must have at most one row per key and whole second. They are
    merged by sorting within each key and day, so no candidate pairs are generated.
    """
    if forward and within is None:
        raise ValueError("a forward match needs a limit on its distance")
    value_columns = [
        name for name in series.columns if name not in (*keys, "timestamp")
    ]
    left_df = points.withColumns({"_at": at, "_asked": lit(True)})
    right_df = series.select(
        *keys,
        col("timestamp").alias("_at"),
        struct("timestamp", *value_columns).alias("match")
    )
    if within is None:
        merged = with_series_running_aggregates(
            left_df.unionByName(right_df, allowMissingColumns=True),
            keys,
            ["_at", "_asked"],
            match=running_last(col("match")),
        )
    else:
        merged = _match_within_tolerance(left_df, right_df, keys, within, forward)
    return merged.filter("_asked").drop("_at", "_asked")


def _match_within_tolerance(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    within: int,
    forward: bool,
) -> DataFrame:
    at = col("_at")
    covered_days = sequence(
        to_date(at), to_date(at + interval_seconds(-within if forward else within))
    )
    running_window = (
        Window.partitionBy(*keys, "_day")
        .orderBy(at.desc() if forward else at, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_tolerance = F.abs(at - col("match.timestamp")) <= interval_seconds(within)
    return (
        left_df.withColumn("_day", to_date(at))
        .unionByName(
            right_df.withColumn("_day", explode(covered_days)), allowMissingColumns=True
        )
        .withColumn("match", last("match", ignorenulls=True).over(running_window))
        .withColumn("match", when(within_tolerance, col("match")))
        .drop("_day")
    )


def join_as_of(
    df: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    at: Column,
    spread_by: str,
    within: int | None = None,
    forward: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run `match_as_of` on any number of rows per key and second via `compute_per_distinct_key`."""

    def match_keys(distinct_keys: DataFrame) -> DataFrame:
        return match_as_of(distinct_keys, series, keys, col("_second"), within, forward)

    timestamped_df = df.withColumn("_second", at)
    keys_df = (
        timestamped_df if keys_from is None else keys_from.withColumn("_second", at)
    )
    return compute_per_distinct_key(
        timestamped_df, [*keys, "_second"], match_keys, spread_by, keys_df
    ).drop("_second")
