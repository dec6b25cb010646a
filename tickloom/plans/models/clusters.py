"""Cluster assets by volatility, market cap and turnover."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    log10,
    median,
    stddev_pop,
    when,
)

from tickloom.plans.quotes import closes_of, with_daily_return
from tickloom.sources.datasets import stored_quotes
from tickloom.sources.workspace import checkpoint_rows

FEATURES = ("typical_move", "log_cap", "turnover")

_MIN_RETURNS = 5


def build_asset_profiles(closes: DataFrame) -> DataFrame:
    """Compute median features for each asset with at least five returns and a known market cap."""
    market_cap = when(col("marketCapUsd") > 0, col("marketCapUsd").cast("double"))
    return (
        with_daily_return(closes)
        .groupBy("id")
        .agg(
            count("daily_return").alias("returns"),
            median(F.abs("daily_return")).alias("typical_move"),
            log10(median(market_cap)).alias("log_cap"),
            median(col("volumeUsd24Hr") / market_cap).alias("turnover"),
        )
        .filter((col("returns") >= _MIN_RETURNS) & col("log_cap").isNotNull())
        .drop("returns")
    )


def cluster_profiles(profiles: DataFrame, kinds: int = 5, seed: int = 1) -> DataFrame:
    """Add `cluster_id` using k-means on the standardized features, ignoring constant features."""
    profiles = checkpoint_rows(profiles)
    stddevs = profiles.agg(*(stddev_pop(name) for name in FEATURES)).first()
    if not any(stddevs):
        return profiles.withColumn("cluster_id", lit(0))

    scaled = [col(name) / stddev for name, stddev in zip(FEATURES, stddevs) if stddev]
    features_df = profiles.withColumn("features", array_to_vector(array(*scaled)))
    kmeans = KMeans(
        k=kinds, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster_id"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def asset_clusters(spark: SparkSession, data_dir: str, kinds: int = 5) -> DataFrame:
    """Cluster assets by volatility, market cap and turnover.

    The features are medians over an asset's closes: absolute daily return, log10 of market cap,
    and the ratio of volume to market cap. `kinds` is the number of clusters. Cluster IDs are
    arbitrary labels.
    """
    closes = closes_of(stored_quotes(spark, data_dir), "marketCapUsd", "volumeUsd24Hr")
    return cluster_profiles(build_asset_profiles(closes), kinds)
