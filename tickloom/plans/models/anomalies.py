"""Score quotes for anomalies against a per-asset baseline.

A quote's price, volume, supply and rank are compared with the median of the previous three quotes,
so a single outlier does not also flag the next quote. Each asset's covariance of these four
deviations is estimated from their fourth roots, which limits the influence of outliers. The score
is the Mahalanobis distance: a deviation scores higher if it is large for the asset or breaks the
usual correlation between signals.
"""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lag,
    least,
    lit,
    log,
    nullifzero,
    pandas_udf,
    signum,
    sqrt,
    struct,
    to_date,
    when,
    zeroifnull,
)

from tickloom.defaults import POLL_SECONDS
from tickloom.functions.times import epoch_seconds
from tickloom.operators.neighbours import with_row_window_columns
from tickloom.plans.quotes import quotes_of
from tickloom.sources.datasets import stored_quotes
from tickloom.sources.workspace import checkpoint_rows

ANOMALY_THRESHOLD = 8.0

# Deviations this small are never anomalous, however stable the asset. Log scale, except for rank.
_NOISE_FLOORS = {"price": 5e-4, "volume": 5e-3, "supply": 1e-3, "rank": 1.0}
_SIGNALS = tuple(_NOISE_FLOORS)
_SIGNAL_PAIRS = tuple(combinations_with_replacement(range(len(_SIGNALS)), 2))
_BASELINE_QUOTES = 3
# E[sqrt(|Z|)] for a standard normal variable Z.
_NORMAL_MEAN_SQRT_ABS = 0.8222


def _signal_levels() -> Column:
    """Build a struct of a quote's time and signals, scaled so that changes are comparable.

    A stored 0 is treated as missing.
    """

    def asinh_transform(name: str) -> Column:
        # Apply the sign separately: Spark's `asinh` of a large negative number is infinite.
        value = nullifzero(col(name).cast("double"))
        return signum(value) * asinh(F.abs(value))

    return struct(
        epoch_seconds("timestamp").alias("second"),
        log("priceUsd").alias("price"),
        asinh_transform("volumeUsd24Hr").alias("volume"),
        asinh_transform("supply").alias("supply"),
        col("rank").cast("double").alias("rank"),
    )


def _deviation_from_baseline(name: str) -> Column:
    """Return a signal's value minus the median of its previous three values.

    If any of the three is null, the most recent non-null one is used as the baseline.
    """
    a, b, c = (col("earlier")[offset][name] for offset in range(_BASELINE_QUOTES))
    median = greatest(least(a, b), least(greatest(a, b), c))
    baseline = when((a + b + c).isNull(), coalesce(a, b, c)).otherwise(median)
    return col("levels")[name] - baseline


def _moves(quotes: DataFrame) -> DataFrame:
    """Compute signal deviations, scaled to one poll interval. Missing values yield 0."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        lags = [
            lag("levels", offset + 1).over(window) for offset in range(_BASELINE_QUOTES)
        ]
        return {"earlier": array(*lags)}

    levels = quotes.select("id", "timestamp", _signal_levels().alias("levels"))
    time_scale = sqrt(
        greatest(_deviation_from_baseline("second") / POLL_SECONDS, lit(1.0))
    )
    deviations = [
        zeroifnull(_deviation_from_baseline(name) / col("pace")).alias(name)
        for name in _SIGNALS
    ]
    return (
        with_row_window_columns(
            levels, ["id"], build_lag_columns, reach=_BASELINE_QUOTES
        )
        .withColumn("pace", time_scale)
        .select("id", "timestamp", to_date("timestamp").alias("day"), *deviations)
    )


def _compute_precision_matrices(moments: pd.Series) -> pd.Series:
    """Convert second moments of the deviations' fourth roots to inverse covariance matrices.

    Both input and output are flattened upper triangles.
    """
    upper_idx = tuple(np.array(_SIGNAL_PAIRS).T)
    moment_matrices = np.zeros((len(moments), len(_SIGNALS), len(_SIGNALS)))
    moment_matrices[:, upper_idx[0], upper_idx[1]] = moment_matrices[
        :, upper_idx[1], upper_idx[0]
    ] = np.stack(moments)
    # Rescale to recover the variance of a normal signal while preserving the roots' correlations.
    scale = moment_matrices.diagonal(axis1=1, axis2=2) ** 1.5 / _NORMAL_MEAN_SQRT_ABS**2
    covariances = moment_matrices * scale[:, :, None] * scale[:, None, :]
    precisions = np.linalg.inv(covariances + np.diag(list(_NOISE_FLOORS.values())) ** 2)
    return pd.Series(list(precisions[:, upper_idx[0], upper_idx[1]]))


def fit_asset_baselines(deviations: DataFrame) -> DataFrame:
    """Return each asset's `days` and `precision`, the upper triangle of its inverse covariance."""
    fourth_roots = deviations.withColumns(
        {name: signum(name) * sqrt(sqrt(F.abs(name))) for name in _SIGNALS}
    )
    daily_sums = fourth_roots.groupBy("id", "day").agg(
        count("*").alias("quotes"),
        array(
            *(F.sum(col(_SIGNALS[i]) * col(_SIGNALS[j])) for i, j in _SIGNAL_PAIRS)
        ).alias("sums"),
    )
    moments = [
        F.sum(col("sums")[pair_idx]) / F.sum("quotes")
        for pair_idx in range(len(_SIGNAL_PAIRS))
    ]
    return (
        daily_sums.groupBy("id")
        .agg(collect_list("day").alias("days"), array(*moments).alias("means"))
        .select(
            "id",
            "days",
            pandas_udf(_compute_precision_matrices, "array<double>")("means").alias(
                "precision"
            ),
        )
    )


def score_quotes(quotes: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Return each quote's Mahalanobis `score`, top contributor (`main_signal`) and `is_anomaly`."""
    deviations = checkpoint_rows(_moves(quotes))
    # Replicate each baseline per day so that joining on (id, day) reduces skew from hot assets.
    baselines = fit_asset_baselines(deviations).select(
        "id", explode("days").alias("day"), "precision"
    )
    terms = {
        (i, j): col("precision")[pair_idx] * col(_SIGNALS[i]) * col(_SIGNALS[j])
        for pair_idx, (i, j) in enumerate(_SIGNAL_PAIRS)
    }
    squared_distance = sum(
        term if i == j else 2 * term for (i, j), term in terms.items()
    )
    contributions = [
        struct(terms[i, i].alias("share"), lit(name).alias("signal"))
        for i, name in enumerate(_SIGNALS)
    ]
    score = col("score")
    return (
        deviations.join(baselines, ["id", "day"], "left")
        .withColumn("score", sqrt(greatest(squared_distance, lit(0.0))))
        .select(
            "id",
            "timestamp",
            score,
            when(score > 0, greatest(*contributions)["signal"]).alias("main_signal"),
            (score >= threshold).alias("is_anomaly"),
        )
    )


def quote_anomaly_scores(
    spark: SparkSession, data_dir: str, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score every quote by how unusual its price, volume, supply and rank are for its asset.

    A typical quote scores around 1, and scores at or above `threshold` are flagged as anomalies.
    The same jump can be anomalous for a stable asset but normal for a volatile one.
    """
    quotes = quotes_of(
        stored_quotes(spark, data_dir), "volumeUsd24Hr", "supply", "rank"
    )
    return score_quotes(quotes, threshold)
