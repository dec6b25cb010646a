"""Helpers for fitting models in a single aggregation and writing their outputs."""

import logging
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, greatest, least, lit, log10

from tickloom.sources.tables import write_new_table

_BINS_PER_DECADE = 500

_log = logging.getLogger(__name__)


def fit_linear(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    prior: Sequence[float],
    weight: Column | float = 1.0,
) -> Column:
    """Fit a weighted least-squares model and return its prediction column.

    If the fit is underdetermined, e.g. with few or no rows, use the solution closest to `prior`.
    """
    terms = [*features, label]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = train_df.agg(
        *(F.sum(weight * terms[i] * terms[j]) for i, j in pairs)
    ).first()
    moments = np.zeros((len(terms), len(terms)))
    for (i, j), total in zip(pairs, sums):
        moments[i, j] = moments[j, i] = total or 0.0

    gram, rhs = moments[:-1, :-1], moments[:-1, -1]
    coefficients = prior + np.linalg.lstsq(gram, rhs - gram @ prior, rcond=1e-10)[0]
    _log.info("fitted coefficients: %s", coefficients.round(5))
    return sum(feature * float(coef) for feature, coef in zip(features, coefficients))


def estimate_binned_quantile(
    df: DataFrame, value: Column, quantile: float, default: float
) -> float:
    """Estimate a quantile of non-negative values, overestimating by at most 0.5%.

    Uses a histogram with logarithmic bins. Its size is bounded and, unlike a sketch, it does not
    depend on partitioning, so refitting is deterministic.
    """
    clipped = least(greatest(value, lit(1e-9)), lit(1e9))
    bins = df.groupBy(ceil(log10(clipped) * _BINS_PER_DECADE)).count().collect()
    if not bins:
        return default
    edges, counts = np.array(sorted(bins)).T
    bin_index = np.searchsorted(counts.cumsum(), quantile * counts.sum())
    return float(10 ** (edges[bin_index] / _BINS_PER_DECADE))


def write_model_outputs(
    predictions: DataFrame, metrics: dict[str, Column], output_dir: str
) -> DataFrame:
    """Write `predictions` and a one-row `evaluation`, log the metrics and return the predictions."""
    written = write_new_table(predictions, f"{output_dir}/predictions")
    evaluation = written.agg(*(metric.alias(name) for name, metric in metrics.items()))
    metrics_row = write_new_table(evaluation, f"{output_dir}/evaluation").first()
    _log.info("evaluation: %s", metrics_row.asDict())
    return written
