"""Extract market factors with principal component analysis (PCA) of daily returns.

The return matrix has few days and any number of assets. Its days-by-days Gram matrix is summed over
the assets on the cluster and is small enough to decompose on the driver. Each asset is then
projected onto the eigenvectors.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    size,
    struct,
    unix_date,
)

from tickloom.plans.quotes import closes_of, compute_daily_returns
from tickloom.sources.datasets import stored_quotes
from tickloom.sources.workspace import checkpoint_rows

_MIN_RETURNS = 10
_MAX_ABS_RETURN = 0.5
_MIN_EXPLAINED_SHARE = 1e-12


def _compute_centred_returns(closes: DataFrame) -> DataFrame:
    """Collect each asset's clipped, mean-centred returns as parallel `days` and `values` arrays."""
    clipped = least(
        greatest("daily_return", lit(-_MAX_ABS_RETURN)), lit(_MAX_ABS_RETURN)
    )
    centred = clipped - avg(clipped).over(Window.partitionBy("id"))
    return (
        compute_daily_returns(closes)
        .select("id", unix_date("day").alias("day"), centred.alias("value"))
        .groupBy("id")
        .agg(collect_list(struct("day", "value")).alias("points"))
        .where(size("points") >= _MIN_RETURNS)
        .select(
            "id", col("points.day").alias("days"), col("points.value").alias("values")
        )
    )


def _to_dense_matrix(asset_returns: pd.DataFrame, calendar: np.ndarray) -> np.ndarray:
    matrix = np.zeros((len(asset_returns), len(calendar)))
    for row, (days, values) in enumerate(
        zip(asset_returns["days"], asset_returns["values"])
    ):
        matrix[row, np.searchsorted(calendar, days)] = values
    return matrix


def _compute_gram_matrix(asset_returns: DataFrame, calendar: np.ndarray) -> np.ndarray:
    num_days = len(calendar)

    def compute_partial_gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((num_days, num_days))
        for batch in batches:
            matrix = _to_dense_matrix(batch, calendar)
            gram += matrix.T @ matrix
        yield pd.DataFrame({"cell": np.arange(gram.size), "value": gram.ravel()})

    cells = asset_returns.mapInPandas(compute_partial_gram, "cell bigint, value double")
    summed = (
        cells.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return summed["value"].to_numpy().reshape(num_days, num_days)


def compute_factor_loadings(closes: DataFrame, factors: int = 3) -> DataFrame:
    """Compute each asset's `loading` on the top factors and each factor's `explained_share`.

    Each factor's loadings have unit norm. Factors beyond the rank of the data have zero loadings.
    """
    asset_returns = checkpoint_rows(_compute_centred_returns(closes))
    days = asset_returns.select(explode("days")).distinct().collect()
    calendar = np.array(sorted(day for (day,) in days))

    projection = np.zeros((len(calendar), factors))
    variance_ratios = np.zeros(factors)
    if days:
        eigenvalues, eigenvectors = np.linalg.eigh(
            _compute_gram_matrix(asset_returns, calendar)
        )
        for factor, index in enumerate(np.argsort(-eigenvalues)[:factors]):
            if eigenvalues[index] > _MIN_EXPLAINED_SHARE * eigenvalues.sum():
                eigenvector = eigenvectors[:, index]
                sign = np.sign(eigenvector[np.abs(eigenvector).argmax()])
                projection[:, factor] = sign * eigenvector / np.sqrt(eigenvalues[index])
                variance_ratios[factor] = eigenvalues[index] / eigenvalues.sum()

    def project_onto_factors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {
                    "id": batch["id"].to_numpy().repeat(factors),
                    "factor": np.tile(np.arange(1, factors + 1), len(batch)),
                    "loading": (_to_dense_matrix(batch, calendar) @ projection).ravel(),
                    "explained_share": np.tile(variance_ratios, len(batch)),
                }
            )

    schema = "id string, factor int, loading double, explained_share double"
    return asset_returns.mapInPandas(project_onto_factors, schema)


def market_factors(spark: SparkSession, data_dir: str, factors: int = 3) -> DataFrame:
    """Compute the top market factors (three by default) and each asset's loadings on them.

    Only assets with at least ten daily returns are included. Returns are clipped at 50% so that bad
    prices do not become factors, and missing returns are imputed with the asset's mean. A factor's
    sign is arbitrary.
    """
    return compute_factor_loadings(closes_of(stored_quotes(spark, data_dir)), factors)
