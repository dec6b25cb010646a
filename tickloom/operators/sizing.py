"""Repartitioning that keeps partition size constant as the input grows.

Spark sizes tasks by compressed bytes, but quotes take many times that in memory for each sort in a
stage. Here the partition count is derived from the row count, and Spark does not coalesce the
partitions. Sampling affects only the partitioning, never the result.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when, xxhash64, zeroifnull

ROWS_PER_TASK = 250_000

_SAMPLES_PER_TASK = 100
# Each range partition becomes a file, so do not go below this size just to use idle cores.
_MIN_RANGE_ROWS = 25_000


class SizeEstimate(NamedTuple):
    """An estimated row count and a predicate for groups too large for one task, if any."""

    rows: float
    is_large: Column | None

    def reduced(
        self, rows: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `reduce_fn` to the rows of large groups, leaving other rows unchanged."""
        if self.is_large is None:
            return rows
        return rows.filter(~self.is_large).unionByName(
            reduce_fn(rows.filter(self.is_large))
        )

    def by_hash(self, rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        """Hash-partition by `keys`. Later steps whose keys include these need no extra shuffle."""
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        return rows.repartition(self._tasks(num_cores), *keys)

    def by_range(self, rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        """Range-partition by `keys`. Like `by_hash`, but with partitions in key order."""
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        num_partitions = self._tasks(min(num_cores, self.rows / _MIN_RANGE_ROWS))
        return rows.repartitionByRange(num_partitions, *keys)

    def _tasks(self, least: float) -> int:
        return math.ceil(max(self.rows / ROWS_PER_TASK, least, 1))


def estimate_sizes(rows: DataFrame, keys: Sequence[Column | str]) -> SizeEstimate:
    """Estimate sizes in one pass over the keys, collecting at most one group hash per task."""
    fraction = min(1.0, _SAMPLES_PER_TASK / ROWS_PER_TASK)
    group_hash = xxhash64(*keys)
    group_counts = (
        rows.select(group_hash.alias("group"))
        .sample(fraction, seed=0)
        .groupBy("group")
        .count()
    )
    large_group_hash = when(col("count") > fraction * ROWS_PER_TASK, col("group"))
    sample_size, large_groups = group_counts.agg(
        zeroifnull(F.sum("count")), collect_list(large_group_hash)
    ).first()
    return SizeEstimate(
        sample_size / fraction, group_hash.isin(large_groups) if large_groups else None
    )
