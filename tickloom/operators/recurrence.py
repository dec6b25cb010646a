"""Exponential moving averages (EMAs) over full histories, computed for all days in parallel.

An EMA follows the linear recurrence `y = gain + decay * previous y`. Such steps compose into one
step of the same form, so each day reduces to a single step. A scan over the days gives each day's
initial state, after which every day is computed independently.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lit,
    min_by,
    row_number,
    struct,
    to_date,
    when,
)


class SmoothingSpec(NamedTuple):
    """A non-null input value and its smoothing factor, the weight of the latest observation."""

    value: Column
    weight: float


class _RecurrenceStep(NamedTuple):
    gain: Column
    decay: Column
    start: Column


def _scan_recurrence(
    gain: np.ndarray, decay: np.ndarray, initial_value: float
) -> np.ndarray:
    """Compute all values of the recurrence with a prefix scan that doubles its stride each pass."""
    gain, decay, stride = gain.copy(), decay.copy(), 1
    while stride < len(gain):
        gain[stride:] += decay[stride:] * gain[:-stride]
        decay[stride:] = decay[stride:] * decay[:-stride]
        stride *= 2
    return gain + decay * initial_value


def _solve_recurrences(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    steps: Mapping[str, _RecurrenceStep],
    *extra_cols: str,
) -> DataFrame:
    """Solve the recurrences per group, streaming sorted rows so no group is held in memory."""
    names = list(steps)
    is_first = row_number().over(Window.partitionBy(*keys).orderBy(order)) == 1
    gains = [
        (step.gain + when(is_first, step.decay * step.start).otherwise(0.0)).alias(name)
        for name, step in steps.items()
    ]
    decays = [
        when(is_first, 0.0).otherwise(step.decay).alias(f"_decay_{name}")
        for name, step in steps.items()
    ]
    passthrough_cols = [*keys, order, *extra_cols]
    sorted_df = df.select(*passthrough_cols, *gains, *decays).sortWithinPartitions(
        *keys, order
    )

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = dict.fromkeys(names, 0.0)
        for batch in filter(len, batches):
            output_batch = batch.select(passthrough_cols)
            for name in names:
                decay = batch[f"_decay_{name}"].to_numpy()
                values = _scan_recurrence(batch[name].to_numpy(), decay, state[name])
                state[name] = values[-1]
                output_batch = output_batch.append_column(name, pa.array(values))
            yield output_batch

    return sorted_df.mapInArrow(
        solve_partition, sorted_df.select(*passthrough_cols, *names).schema
    )


def compute_emas(
    series: DataFrame, keys: Sequence[str], **specs: SmoothingSpec
) -> DataFrame:
    """Return the keys, `timestamp` and the named EMAs, each seeded with its key's first value."""
    day_keys = [*keys, "_day"]
    weights = {name: spec.weight for name, spec in specs.items()}
    points = series.select(
        *keys,
        "timestamp",
        to_date("timestamp").alias("_day"),
        *(spec.value.cast("double").alias(name) for name, spec in specs.items()),
    ).repartition(*day_keys)

    steps = {
        name: _RecurrenceStep(
            weight * col(name), lit(1.0 - weight), col("_start")[name]
        )
        for name, weight in weights.items()
    }
    seeded_df = points.join(
        _compute_day_start_states(points, keys, weights), day_keys, "left"
    )
    return _solve_recurrences(seeded_df, day_keys, "timestamp", steps).drop("_day")


def _compute_day_start_states(
    points: DataFrame, keys: Sequence[str], weights: Mapping[str, float]
) -> DataFrame:
    """Compute `_start` per key and day: a struct of the EMAs before the day's first point."""
    desc_window = Window.partitionBy(*keys, "_day").orderBy(desc("timestamp"))
    gains = [
        F.sum(weight * col(name) * F.pow(1 - weight, "_later_rows")).alias(name)
        for name, weight in weights.items()
    ]
    first_values = struct(*(min_by(name, "timestamp").alias(name) for name in weights))
    daily_df = (
        points.withColumn("_later_rows", row_number().over(desc_window) - 1)
        .groupBy(*keys, "_day")
        .agg(count("*").alias("_rows"), first_values.alias("_first"), *gains)
    )
    steps = {
        name: _RecurrenceStep(
            col(name), F.pow(1 - weight, "_rows"), col("_first")[name]
        )
        for name, weight in weights.items()
    }
    prev_day_state = lag(struct(*weights)).over(
        Window.partitionBy(*keys).orderBy("_day")
    )
    day_end_states = _solve_recurrences(daily_df, keys, "_day", steps, "_first")
    return day_end_states.select(
        *keys, "_day", coalesce(prev_day_state, "_first").alias("_start")
    )
