"""Shuffle rows into numbered groups that each fit in a task's memory.

A large corpus has millions of such groups. Spark tracks a shuffle block for every pair of map and
reduce tasks, so one task per group does not scale. Instead, each task is assigned consecutive
groups and reads them sequentially from Spark's external sort.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor
from pyspark.sql.types import StructType

#: Maximum number of tasks to distribute groups across. At 100 TB, each task reads 2 GB.
MAX_TASKS = 50_000

_Batches = Iterator[pa.RecordBatch]


def _split_batches_by_group(parts: _Batches) -> _Batches:
    """Split record batches so that each output batch contains a single `group`."""
    for batch in parts:
        boundaries = np.flatnonzero(
            np.diff(batch["group"].to_numpy(), prepend=-1, append=-1)
        )
        yield from (batch[start:stop] for start, stop in pairwise(boundaries))


@dataclass(frozen=True)
class GroupPartitioner:
    """Assigns `count` zero-indexed groups to tasks. Task t gets `per_task`, starting at `t * per_task`."""

    count: int

    @property
    def per_task(self) -> int:
        return max(1, -(-self.count // MAX_TASKS))

    @property
    def tasks(self) -> int:
        return max(1, -(-self.count // self.per_task))

    def map(
        self,
        rows: DataFrame,
        group_expr: Column,
        func: Callable[[int, _Batches], _Batches],
        schema: StructType | str,
    ) -> DataFrame:
        """Call `func` with the group ID and record batches of each non-empty group."""

        def process_partition(parts: _Batches) -> _Batches:
            for group_id, batches in groupby(
                _split_batches_by_group(parts), lambda batch: batch["group"][0].as_py()
            ):
                yield from func(group_id, batches)

        partition_id = floor(group_expr / self.per_task).cast("int")
        partitioned_df = rows.repartitionById(self.tasks, partition_id).withColumn(
            "group", group_expr.cast("int")
        )
        if self.per_task > 1:
            partitioned_df = partitioned_df.sortWithinPartitions("group")
        return partitioned_df.mapInArrow(process_partition, schema)
