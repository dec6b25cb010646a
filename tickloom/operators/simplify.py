"""Line simplification with a guaranteed relative error bound.

Each key and day is simplified independently, which retains both endpoints of every day. A second
pass over only the day boundaries drops endpoints where the remaining error budget allows.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    least,
    pandas_udf,
    size,
    sort_array,
    struct,
    to_date,
    transform,
    when,
)

from tickloom.functions.times import epoch_seconds
from tickloom.sources.workspace import checkpoint_rows

# Prevents floating-point rounding from pushing a point past the tolerance.
_SAFETY_FACTOR = 1 - 1e-9
# No segment can satisfy a negative tolerance, so a point with this slack is always kept.
_PINNED_SLACK = -math.inf
# Number of points scanned from a vertex before the search range is expanded.
_INITIAL_LOOKAHEAD = 128


def _find_segment_end(times: np.ndarray, values: np.ndarray, slack: np.ndarray) -> int:
    """Find the last index whose segment from index 0 keeps all points between within `slack`."""
    stop = _INITIAL_LOOKAHEAD
    while True:
        dx = times[1:stop] - times[0]
        dy = values[1:stop] - values[0]
        min_slopes = np.maximum.accumulate((dy - slack[1:stop]) / dx)
        max_slopes = np.minimum.accumulate((dy + slack[1:stop]) / dx)
        if min_slopes[-1] > max_slopes[-1] or stop >= len(times):
            slopes = dy[1:] / dx[1:]
            feasible = np.flatnonzero(
                (min_slopes[:-1] <= slopes) & (slopes <= max_slopes[:-1])
            )
            return int(feasible[-1]) + 2 if len(feasible) else 1
        stop *= 4


def _find_vertices(
    times: np.ndarray, values: np.ndarray, slack: np.ndarray
) -> np.ndarray:
    vertices = [0]
    while (start := vertices[-1]) < len(times) - 1:
        vertices.append(
            start + _find_segment_end(times[start:], values[start:], slack[start:])
        )
    return np.array(vertices)


def _simplify_line(times: np.ndarray, values: np.ndarray, slack: np.ndarray) -> tuple:
    """Return the vertex indices and how far each can move with all points still in tolerance."""
    vertices = _find_vertices(times, values, slack)
    remaining_slack = slack - np.abs(
        np.interp(times, times[vertices], values[vertices]) - values
    )
    segment_slack = np.minimum.reduceat(remaining_slack, vertices)
    return vertices, np.minimum(segment_slack, np.r_[np.inf, segment_slack[:-1]])


def _simplify_lines(
    times: pd.Series, values: pd.Series, slack: pd.Series
) -> pd.DataFrame:
    return pd.DataFrame(
        map(_simplify_line, times, values, slack), columns=["indexes", "slack"]
    )


def _simplify_groups(
    points: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's vertices with remaining `slack` and `depth` from the nearest endpoint."""
    simplify_udf = pandas_udf(
        _simplify_lines, "indexes array<bigint>, slack array<double>"
    )
    line = col("line")
    vertices = simplify_udf(
        transform(line["timestamp"], epoch_seconds),
        line[value_col].cast("array<double>"),
        line["slack"],
    )
    lines = points.groupBy(*keys).agg(
        sort_array(collect_list(struct("timestamp", value_col, "slack"))).alias("line")
    )

    def build_vertex(point_index: Column, vertex_index: Column) -> Column:
        point = line[point_index.cast("int")]
        return struct(
            point["timestamp"].alias("timestamp"),
            point[value_col].alias(value_col),
            col("corners.slack")[vertex_index].alias("slack"),
            least(vertex_index, size("corners.indexes") - 1 - vertex_index).alias(
                "depth"
            ),
        )

    simplified_df = lines.withColumn("corners", vertices)
    return simplified_df.select(
        *keys, inline(transform("corners.indexes", build_vertex))
    )


def simplify_series(
    series: DataFrame, keys: Sequence[str], value_col: str, tolerance: float
) -> DataFrame:
    """Downsample so that linear interpolation stays within relative `tolerance` of every value.

    Each key's first and last rows are always kept.
    """
    columns = [*keys, "timestamp", value_col]
    slack = F.abs(col(value_col).cast("double")) * (tolerance * _SAFETY_FACTOR)
    points = series.select(
        *columns, to_date("timestamp").alias("day"), slack.alias("slack")
    )
    vertices = checkpoint_rows(_simplify_groups(points, [*keys, "day"], value_col))

    is_endpoint = col("depth") == 0
    boundary_df = vertices.where("depth <= 1").withColumn(
        "slack", when(is_endpoint, col("slack")).otherwise(_PINNED_SLACK)
    )
    merged_df = _simplify_groups(boundary_df, keys, value_col)
    return (
        vertices.where("depth > 1")
        .select(*columns)
        .unionByName(merged_df.select(*columns))
    )
