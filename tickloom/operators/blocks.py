"""Split groups that are too large for one task into contiguous blocks of their sort order.

A fixed-size sample identifies the groups that would fill a shuffle partition on their own and
provides their block boundaries. The boundaries are embedded in the plan as literals, so a retried
task assigns every row to the same block.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tickloom.operators.salting import get_shuffle_partitions

_SAMPLES_PER_PARTITION = 20
_SAMPLES_PER_BLOCK = 5
_MAX_SAMPLES = 100_000


class BlockAssignment(NamedTuple):
    """Whether a row's group is split, and the row's block number, which follows the sort order."""

    is_cut: Column
    number: Column


def estimate_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> BlockAssignment | None:
    """Estimate blocks for the large groups in `df`, if any. Runs two passes over few columns."""
    sort_cols = [F.col(col) if isinstance(col, str) else col for col in (*keys, *order)]
    sort_key = struct(
        *(col.alias(f"part{index}") for index, col in enumerate(sort_cols))
    )
    group_hash = xxhash64(*keys) if keys else lit(0)
    keyed_df = df.select(sort_key.alias("place"), group_hash.alias("group"))

    group_by_sort_key = _collect_sorted_sample(keyed_df)
    sample_counts = Counter(group_by_sort_key.values())
    large_groups = {
        key for key, count in sample_counts.items() if count >= _SAMPLES_PER_PARTITION
    }
    if not large_groups:
        return None

    bounds = [bound for bound, key in group_by_sort_key.items() if key in large_groups][
        ::_SAMPLES_PER_BLOCK
    ]
    bounds_array = from_json(
        lit(f"[{','.join(bounds)}]"), ArrayType(keyed_df.schema["place"].dataType)
    )
    return BlockAssignment(
        group_hash.isin(large_groups),
        _bisect_right(sort_key, bounds_array, len(bounds)),
    )


def _collect_sorted_sample(keyed_df: DataFrame) -> dict[str, int]:
    """Map each distinct sampled sort key, as JSON, to its group hash, in ascending key order."""
    sample_size = min(
        _SAMPLES_PER_PARTITION * get_shuffle_partitions(keyed_df), _MAX_SAMPLES
    )
    sample_df = keyed_df.sample(
        min(1.0, sample_size / max(keyed_df.count(), 1)), seed=0
    )
    sorted_df = sample_df.orderBy("place").limit(2 * sample_size)
    return dict(sorted_df.select(to_json("place"), "group").collect())


def _bisect_right(value: Column, sorted_array: Column, length: int) -> Column:
    """Count the elements of a sorted array that are at most `value`, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(sorted_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    steps = lit([2**bit for bit in reversed(range(length.bit_length()))])
    return aggregate(steps, lit(0), advance)
