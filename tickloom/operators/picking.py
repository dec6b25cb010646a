"""Select the first, last or top-k rows of a group.

Spark rewrites a filter on `row_number` as a per-group limit and applies it in every task before the
shuffle. Even a skewed group with a third of all rows therefore shuffles only a few rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, asc_nulls_last, col, desc, row_number


def ascending_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions for these columns, with nulls last."""
    return [asc_nulls_last(name) for name in columns]


def get_top_rows(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the first `k` rows with a 1-based `position`, assigned after the limit."""
    position = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).withColumn("position", position)


def get_top_rows_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows of each group with a 1-based `position`.

    The limit is applied before the shuffle for `k` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`, which is 1,000 by default.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= k)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order`. Nulls sort lowest."""
    return get_top_rows_per_group(df, keys, [asc(name) for name in order], 1).drop(
        "position"
    )


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row by `order`. Nulls sort lowest."""
    return get_top_rows_per_group(df, keys, [desc(name) for name in order], 1).drop(
        "position"
    )
