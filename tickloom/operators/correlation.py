"""Exact search for correlated daily series.

Two series are compared over their common days. Series are hashed into blocks of bounded size, and a
task compares a pair of blocks (a tile) using matrix products. Pairs are never all materialised as
rows: a task emits only the top-k peers of each series, or one edge per connected series.

Most series belong to a cohort that covers exactly the same days. These are normalised to unit
vectors, whose correlation is 1 - d^2 / 2 at distance d, and sorted along their principal axis.
Pairs too far apart on that axis to beat the threshold, or a series' current k-th best score, are
pruned. Pruning is lossless, but the cost remains quadratic for weakly correlated series.
"""

import math
from collections.abc import Callable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    unix_date,
    xxhash64,
)

from tickloom.operators.components import EDGE_SCHEMA, merge_labels, build_star_edges
from tickloom.operators.picking import get_top_rows_per_group
from tickloom.sources.workspace import checkpoint_rows

_MIN_BLOCK_SIZE = 256
_CELLS_PER_BLOCK = 500_000
_PAIRS_PER_STRIP = 250_000
_MIN_COHORT_SIZE = 32
_NUM_NEAREST = 64
# Added to a squared distance to allow for rounding error and the tie tolerance.
_ROUNDING_TOLERANCE = 1e-8
# Below this fraction of the sum of squares, a one-pass variance loses too much precision.
_CONDITIONING_THRESHOLD = 1e-4
_TIE_DECIMALS = 9
_PEER_SCHEMA = (
    "id string, peer_id string, common_days bigint, correlation double, score double"
)

#: A slice of a tile: row and column indices, and each pair's common day count and correlation.
_Strip = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


class _Matrices(NamedTuple):
    """Series-by-day matrices, with 0 on missing days. `levels` ranks the values within a series."""

    present: np.ndarray
    values: np.ndarray
    levels: np.ndarray

    def take(self, rows: np.ndarray) -> "_Matrices":
        return _Matrices(*(matrix[rows] for matrix in self))


def _to_matrices(tile: pd.DataFrame) -> _Matrices:
    all_days = np.unique(np.concatenate(tile["days"].to_list()))
    matrices = _Matrices(*np.zeros((3, len(tile), len(all_days))))
    for row, (days, values) in enumerate(zip(tile["days"], tile["values"])):
        columns = np.searchsorted(all_days, days)
        sorted_values = np.sort(values)
        matrices.present[row, columns] = 1
        matrices.values[row, columns] = values - sorted_values[len(sorted_values) // 2]
        matrices.levels[row, columns] = np.searchsorted(sorted_values, values)
    return matrices


def _compute_moments(
    left: _Matrices, right: _Matrices, common_days: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return `left`'s sum, scaled variance, and non-constant and precision flags per overlap."""
    day_mask = right.present.T
    total = left.values @ day_mask
    sum_squares = left.values**2 @ day_mask
    scaled_var = common_days * sum_squares - total**2
    varies = common_days * (left.levels**2 @ day_mask) > (left.levels @ day_mask) ** 2
    return (
        total,
        scaled_var,
        varies,
        scaled_var > _CONDITIONING_THRESHOLD * common_days * sum_squares,
    )


def _correlate(
    left: _Matrices, right: _Matrices, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's common day count and Pearson correlation (-inf if not comparable)."""
    common_days = left.present @ right.present.T
    left_sum, left_var, left_varies, left_precise = _compute_moments(
        left, right, common_days
    )
    right_sum, right_var, right_varies, right_precise = (
        moment.T for moment in _compute_moments(right, left, common_days.T)
    )
    comparable = (common_days >= min_days) & left_varies & right_varies

    with np.errstate(divide="ignore", invalid="ignore"):
        scaled_cov = common_days * (left.values @ right.values.T) - left_sum * right_sum
        correlation = np.where(
            comparable, scaled_cov / np.sqrt(left_var * right_var), -np.inf
        )
    rows, columns = np.nonzero(comparable & ~(left_precise & right_precise))
    batch_size = max(1, _PAIRS_PER_STRIP // left.present.shape[1])
    for start in range(0, len(rows), batch_size):
        row = rows[start : start + batch_size]
        column = columns[start : start + batch_size]
        day_mask = left.present[row] * right.present[column]
        left_unit = _normalize_rows(left.values[row], day_mask)
        right_unit = _normalize_rows(right.values[column], day_mask)
        correlation[row, column] = (left_unit * right_unit).sum(axis=1)
    return common_days, correlation


def _normalize_rows(values: np.ndarray, day_mask: np.ndarray) -> np.ndarray:
    """Centre rows over `day_mask` and scale them to unit length. Rows must vary on those days."""
    means = (values * day_mask).sum(axis=1, keepdims=True) / day_mask.sum(
        axis=-1, keepdims=True
    )
    centred = (values - means) * day_mask
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _split_into_strips(rows: np.ndarray, width: int) -> list[np.ndarray]:
    height = max(1, _PAIRS_PER_STRIP // max(width, 1))
    return [
        rows[start : start + height]
        for start in range(0, len(rows) if width else 0, height)
    ]


def _find_cohorts(
    matrices: _Matrices, rows: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the large groups of series with identical days, and the remaining series."""
    day_masks = np.packbits(matrices.present[rows] > 0, axis=1)
    _, groups, sizes = np.unique(
        day_masks, axis=0, return_inverse=True, return_counts=True
    )
    groups, is_large = groups.ravel(), sizes >= _MIN_COHORT_SIZE
    return [rows[groups == group] for group in np.flatnonzero(is_large)], rows[
        ~is_large[groups]
    ]


def _iter_cohort_strips(
    matrices: _Matrices,
    rows: np.ndarray,
    columns: np.ndarray,
    min_days: int,
    thresholds: np.ndarray,
) -> Iterator[_Strip]:
    """Compare two cohorts, pruning pairs that cannot reach the row's entry in `thresholds`."""
    day_mask = matrices.present[rows[0]] * matrices.present[columns[0]]
    if day_mask.sum() < min_days:
        return
    rows, columns = (
        side[np.ptp(matrices.levels[side][:, day_mask > 0], axis=1) > 0]
        for side in (rows, columns)
    )
    if not len(rows) or not len(columns):
        return
    left = _normalize_rows(matrices.values[rows], day_mask)
    right = _normalize_rows(matrices.values[columns], day_mask)
    principal_axis = np.linalg.svd(right[:_MIN_BLOCK_SIZE] - right.mean(axis=0), False)[
        2
    ][0]
    left_proj = left @ principal_axis
    right_proj = right @ principal_axis
    order = np.argsort(right_proj)
    right_proj = right_proj[order]

    def correlate_strip(strip: np.ndarray, positions: np.ndarray) -> Iterator[_Strip]:
        if len(peers := np.sort(order[positions])):
            correlation = left[strip] @ right[peers].T
            common_days = np.broadcast_to(day_mask.sum(), correlation.shape)
            yield rows[strip], columns[peers], common_days, correlation

    for strip in _split_into_strips(
        np.argsort(left_proj), max(len(columns), _PAIRS_PER_STRIP // _NUM_NEAREST)
    ):
        # Yield the nearest candidates first so the caller can raise the thresholds for the rest.
        low, high = np.searchsorted(right_proj, left_proj[strip[[0, -1]]])
        low = max(low - _NUM_NEAREST, 0)
        high = min(high + _NUM_NEAREST, len(right_proj))
        yield from correlate_strip(strip, np.r_[low:high])
        radius = np.sqrt(
            2 - 2 * np.minimum(thresholds[rows[strip]], 1) + _ROUNDING_TOLERANCE
        )
        start = np.searchsorted(right_proj, (left_proj[strip] - radius).min())
        stop = np.searchsorted(right_proj, (left_proj[strip] + radius).max(), "right")
        yield from correlate_strip(strip, np.r_[start:low, high:stop])


def _iter_block_strips(
    matrices: _Matrices,
    rows: np.ndarray,
    columns: np.ndarray,
    min_days: int,
    thresholds: np.ndarray,
) -> Iterator[_Strip]:
    (row_cohorts, ungrouped_rows), (col_cohorts, ungrouped_cols) = (
        _find_cohorts(matrices, s) for s in (rows, columns)
    )
    for pair in product(row_cohorts, col_cohorts):
        yield from _iter_cohort_strips(matrices, *pair, min_days, thresholds)
    for left, right in (
        (ungrouped_rows, columns),
        (np.setdiff1d(rows, ungrouped_rows), ungrouped_cols),
    ):
        peers = matrices.take(right)
        for strip in _split_into_strips(left, len(right)):
            yield strip, right, *_correlate(matrices.take(strip), peers, min_days)


def _iter_tile_strips(
    tile: pd.DataFrame, min_days: int, thresholds: np.ndarray, both_ways: bool
) -> Iterator[_Strip]:
    """Compare a tile's two blocks, or its only block with itself, in batches of rows."""
    matrices = _to_matrices(tile)
    blocks = list(tile.groupby("block").indices.values())
    block_pairs = list(zip(blocks, reversed(blocks)))
    for pair in block_pairs if both_ways else block_pairs[:1]:
        for rows, columns, common_days, correlation in _iter_block_strips(
            matrices, *pair, min_days, thresholds
        ):
            correlation[rows[:, None] == columns] = -np.inf
            yield rows, columns, common_days, correlation


def _top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Return the row, column and rank of each row's top `k` finite scores; leftmost wins ties."""
    scores, rows, results = scores.copy(), np.arange(len(scores)), []
    for rank in range(k):
        best_cols = scores.argmax(axis=1)
        entries = np.stack([rows, best_cols, np.full_like(rows, rank)])
        results.append(entries[:, np.isfinite(scores[rows, best_cols])])
        scores[rows, best_cols] = -np.inf
    return tuple(np.hstack(results))


def _compare_blocks(
    series: DataFrame,
    min_days: int,
    compare_fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    block_size: int | None,
) -> DataFrame:
    """Apply `compare_fn` to each pair of blocks and each single block, with rows sorted by id."""
    point = struct(unix_date("day").alias("day"), "value")
    vectors = checkpoint_rows(
        series.groupBy("id")
        .agg(collect_list(point).alias("points"))
        .where(size("points") >= min_days)
        .select(
            "id", col("points.day").alias("days"), col("points.value").alias("values")
        )
    )
    day_span = F.max(array_max("days")) - F.min(array_min("days")) + 1
    num_series, num_days = vectors.agg(count("*"), coalesce(day_span, lit(1))).first()
    if block_size is None:
        num_cores = series.sparkSession.sparkContext.defaultParallelism
        memory_cap = _CELLS_PER_BLOCK / num_days
        parallelism_cap = num_series / math.sqrt(4 * num_cores)
        block_size = max(_MIN_BLOCK_SIZE, min(memory_cap, parallelism_cap))
    num_blocks = max(1, math.ceil(num_series / block_size))

    tiles = (
        vectors.withColumn("block", pmod(xxhash64("id"), lit(num_blocks)))
        .withColumn("partner", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumn(
            "tile",
            least("block", "partner") * num_blocks + greatest("block", "partner"),
        )
    )
    # Tiles are small but compute-heavy, so Spark must not coalesce their partitions.
    num_partitions = min(
        num_blocks * (num_blocks + 1) // 2,
        8 * series.sparkSession.sparkContext.defaultParallelism,
    )
    grouped = tiles.repartition(num_partitions, "tile").groupBy("tile")
    return grouped.applyInPandas(
        lambda tile: compare_fn(tile.sort_values("id")), schema
    )


def find_top_correlated(
    series: DataFrame, k: int, min_days: int, block_size: int | None = None
) -> DataFrame:
    """Find each id's `k` most correlated peers in (id, day, value) rows, ranked by `position`.

    Correlations equal to nine decimal places are ties, broken by the smaller `peer_id`.
    """

    def find_tile_candidates(tile: pd.DataFrame) -> pd.DataFrame:
        results = []
        top_scores = np.full((len(tile), k), -np.inf)
        for rows, columns, common_days, correlation in _iter_tile_strips(
            tile, min_days, top_scores[:, 0], True
        ):
            scores = correlation.round(_TIE_DECIMALS)
            row, column, rank = _top_k_per_row(scores, k)
            pairs = row, column
            results.append(
                (rows[row], columns[column], common_days[pairs], correlation[pairs])
            )
            new_scores = np.full((len(rows), k), -np.inf)
            new_scores[row, rank] = scores[pairs]
            top_scores[rows] = np.sort(np.hstack([top_scores[rows], new_scores]))[:, k:]

        series_idx, peer_idx, common_days, correlation = map(
            np.concatenate, zip(np.empty((4, 0), int), *results)
        )
        peers = {
            "id": tile["id"].to_numpy()[series_idx],
            "peer_id": tile["id"].to_numpy()[peer_idx],
            "common_days": common_days.astype("int64"),
            "correlation": correlation.clip(-1.0, 1.0),
            "score": correlation.round(_TIE_DECIMALS) + 0.0,
        }
        return pd.DataFrame(peers)[peers["score"] >= top_scores[series_idx, 0]]

    candidates = _compare_blocks(
        series, min_days, find_tile_candidates, _PEER_SCHEMA, block_size
    )
    top_peers = get_top_rows_per_group(
        candidates, ["id"], [desc("score"), asc("peer_id")], k
    )
    return top_peers.select("id", "position", "peer_id", "common_days", "correlation")


def build_correlation_edges(
    series: DataFrame, threshold: float, min_days: int, block_size: int | None = None
) -> DataFrame:
    """From (id, day, value) rows, build sparse edges connecting ids correlated >= `threshold`."""

    def build_tile_edges(tile: pd.DataFrame) -> pd.DataFrame:
        labels = np.arange(len(tile))
        thresholds = np.full(len(tile), threshold)
        for rows, columns, _, correlation in _iter_tile_strips(
            tile, min_days, thresholds, both_ways=False
        ):
            left, right = np.nonzero(correlation >= threshold)
            labels = merge_labels(labels, rows[left], columns[right])
        return build_star_edges(tile["id"].to_numpy(), labels)

    return _compare_blocks(series, min_days, build_tile_edges, EDGE_SCHEMA, block_size)
