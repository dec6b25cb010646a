"""Bounded window functions over a time series, without sorting a key's history in one task.

A series has one row per key and non-null, whole-second `timestamp`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, sequence, to_date

from tickloom.functions.times import interval_seconds

WindowColumns = Callable[[WindowSpec], dict[str, Column]]


def with_time_window_columns(
    series: DataFrame,
    keys: Sequence[str],
    build_columns: WindowColumns,
    look_back: int = 0,
    look_ahead: int = 0,
) -> DataFrame:
    """Add window columns that need at most `look_back` seconds before and `look_ahead` after a row.

    Rows near midnight are replicated into the adjacent day's partition. Rows beyond these bounds
    may or may not be visible, so the caller must check the time difference.
    """
    timestamp = col("timestamp")
    target_days = sequence(
        to_date(timestamp - interval_seconds(look_ahead)),
        to_date(timestamp + interval_seconds(look_back)),
    )
    return (
        series.withColumn("_day", explode(target_days))
        .withColumns(
            build_columns(Window.partitionBy(*keys, "_day").orderBy(timestamp))
        )
        .filter(col("_day") == to_date(timestamp))
        .drop("_day")
    )


def with_row_window_columns(
    series: DataFrame, keys: Sequence[str], build_columns: WindowColumns, reach: int = 1
) -> DataFrame:
    """Add window columns over up to `reach` preceding and following rows, regardless of time gaps.

    Interior rows use a window partitioned by day. Rows at a day boundary use a second window over
    only the first and last `2 * reach` rows of each day.
    """
    day_window = Window.partitionBy(*keys, "_day").orderBy("timestamp")
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(day_window)
    ranked_df = series.withColumn("_day", to_date("timestamp")).withColumn(
        "_depth", least(row_number, count("*").over(full_day_window) - row_number + 1)
    )
    depth = col("_depth")
    interior_df = ranked_df.withColumns(build_columns(day_window)).filter(depth > reach)
    boundary_df = (
        ranked_df.filter(depth <= 2 * reach)
        .withColumns(build_columns(Window.partitionBy(*keys).orderBy("timestamp")))
        .filter(depth <= reach)
    )
    return interior_df.unionByName(boundary_df).drop("_day", "_depth")
