"""Running sums, maxima and last values over groups of any size.

A plain window sorts a whole group in one task. Here a group is split into contiguous blocks. Each
block is aggregated to one row, those rows are accumulated, and every block then runs its own window
with a prepended carry-in row that summarises all preceding blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, last, lit, to_date, when

from tickloom.operators.blocks import BlockAssignment, estimate_blocks


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` from the group's first row to the current or previous row.

    `of_block` aggregates a block's unordered values; `in_order` is applied over an ordered window.
    """

    value: Column
    of_block: Callable[[str], Column]
    in_order: Callable[[str], Column]
    inclusive: bool

    def over(self, column: str, order: WindowSpec) -> Column:
        frame = order.rowsBetween(
            Window.unboundedPreceding, 0 if self.inclusive else -1
        )
        return self.in_order(column).over(frame)


def running_sum(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Define a running sum. The current row is included only if `inclusive`."""
    return RunningAggregate(value, F.sum, F.sum, inclusive)


def running_max(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Define a running maximum. The current row is included only if `inclusive`."""
    return RunningAggregate(value, F.max, F.max, inclusive)


def running_last(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Forward-fill `value`, which must be a struct that starts with the ordering columns."""
    return RunningAggregate(value, F.max, partial(last, ignorenulls=True), inclusive)


def running_count() -> RunningAggregate:
    """Define a 1-based row number within the group."""
    return running_sum(lit(1))


def with_series_running_aggregates(
    series: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to a time series, using one block per day.

    `order` must start with the time column. Rows where it is null are dropped.
    """
    day = to_date(order[0])
    valid_df = series.filter(day.isNotNull())
    return _accumulate_blocks(
        valid_df, keys, order, BlockAssignment(lit(True), day), aggregates
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sample_from: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group. `order` (ascending, nulls first) must have no ties.

    Block boundaries come from a sample, which affects only the partitioning, never the result.
    If no group is large, the plan is a single plain window.

    Sampling is eager, so pass a table or a checkpoint, or set `sample_from` to a cheaper
    DataFrame with a similar key distribution.
    """
    blocks = estimate_blocks(rows if sample_from is None else sample_from, keys, order)
    if blocks is not None:
        return _accumulate_blocks(rows, keys, order, blocks, aggregates)
    group_window = Window.partitionBy(*keys).orderBy(*order)
    return _apply_running_window(
        _with_measure_values(rows, aggregates), group_window, aggregates
    )


def _with_measure_values(
    rows: DataFrame, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    return rows.withColumns({name: agg.value for name, agg in aggregates.items()})


def _apply_running_window(
    rows: DataFrame, order: WindowSpec, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    return rows.withColumns(
        {name: agg.over(name, order) for name, agg in aggregates.items()}
    )


def _accumulate_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    blocks: BlockAssignment,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    values_df = _with_measure_values(
        rows.withColumn("_block", when(blocks.is_cut, blocks.number)), aggregates
    )
    block_aggs = {name: agg.of_block(name) for name, agg in aggregates.items()}
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_df = (
        values_df.filter(blocks.is_cut)
        .groupBy(*keys, "_block")
        .agg(*(expr.alias(name) for name, expr in block_aggs.items()))
        .withColumns(
            {name: expr.over(preceding_window) for name, expr in block_aggs.items()}
        )
        .withColumn("_carried", lit(True))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(
        desc_nulls_last("_carried"), *order
    )
    return (
        _apply_running_window(
            values_df.unionByName(carry_in_df, allowMissingColumns=True),
            block_window,
            aggregates,
        )
        .filter("_carried IS NULL")
        .drop("_block", "_carried")
    )
