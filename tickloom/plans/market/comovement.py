"""Measure co-movement between assets from their daily returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, covar_pop, var_pop, when

from tickloom.defaults import LEADER_ID
from tickloom.operators.components import find_connected_components
from tickloom.operators.correlation import find_top_correlated, build_correlation_edges
from tickloom.plans.quotes import closes_of, compute_daily_returns
from tickloom.sources.datasets import stored_quotes
from tickloom.sources.workspace import checkpoint_rows

MIN_COMMON_DAYS = 10


def compute_betas(closes: DataFrame, leader_id: str, min_days: int = 5) -> DataFrame:
    """Compute each asset's beta and correlation against the daily returns of `leader_id`.

    An asset with constant returns has a beta of 0 and a null correlation. An asset is excluded if
    the benchmark's return is constant over their overlapping days.
    """
    returns = compute_daily_returns(closes)
    benchmark = returns.filter(col("id") == leader_id).select(
        "day", col("daily_return").alias("x")
    )
    # Safe to broadcast: the benchmark has at most one return per calendar day.
    paired_returns = returns.withColumnRenamed("daily_return", "y").join(
        broadcast(benchmark), "day"
    )
    stats = paired_returns.groupBy("id").agg(
        F.count("*").alias("paired_days"),
        (F.min("x") < F.max("x")).alias("leader_varies"),
        when(F.min("y") < F.max("y"), covar_pop("x", "y")).alias("covariance"),
        var_pop("x").alias("x_variance"),
        var_pop("y").alias("y_variance"),
    )
    return stats.filter(
        col("leader_varies") & (col("paired_days") >= min_days)
    ).selectExpr(
        "id",
        "paired_days",
        "coalesce(covariance / x_variance, 0) AS beta",
        "covariance / sqrt(x_variance * y_variance) AS correlation",
    )


def _get_return_series(closes: DataFrame) -> DataFrame:
    return compute_daily_returns(closes).withColumnRenamed("daily_return", "value")


def find_closest_peers(closes: DataFrame, count: int = 5) -> DataFrame:
    """Return each asset's most correlated peers among those with at least ten overlapping days."""
    return find_top_correlated(_get_return_series(closes), count, MIN_COMMON_DAYS)


def group_correlated_assets(closes: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Group assets into connected components, linking pairs with correlation >= `threshold`."""
    closes = checkpoint_rows(closes)
    edges = build_correlation_edges(
        _get_return_series(closes), threshold, MIN_COMMON_DAYS
    )
    return find_connected_components(closes.select("id").distinct(), edges)


def leader_beta(
    spark: SparkSession, data_dir: str, leader_id: str = LEADER_ID
) -> DataFrame:
    """Regress each asset's daily returns on those of the benchmark asset, `leader_id`.

    A `beta` of 2 means the asset tends to move twice as much as the benchmark, and `correlation`
    measures the strength of the fit. Requires at least five days on which both have a return.
    """
    return compute_betas(closes_of(stored_quotes(spark, data_dir)), leader_id)


def correlated_peers(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return each asset's top `count` peers by correlation of daily returns.

    Pearson correlation is computed over each pair's overlapping days, provided there are at least
    ten and neither series is constant over them. The search is exact: every asset is a candidate,
    so the top results can include weak or negative correlations.
    """
    return find_closest_peers(closes_of(stored_quotes(spark, data_dir)), count)


def comovement_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Group highly correlated assets, such as wrapped versions of the same coin.

    Pairs are scored as in `correlated_peers` and linked at or above `threshold`. Returns one row
    per quoted id with its group's minimum id and size. An unlinked id forms a singleton group.
    """
    return group_correlated_assets(closes_of(stored_quotes(spark, data_dir)), threshold)
