"""Supply growth and fully diluted valuation per asset."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tickloom.plans.quotes import HAS_KEY
from tickloom.sources.datasets import stored_quotes


def _observation_if_positive(column: str) -> Column:
    return when(col(column) > 0, struct("timestamp", "_id", col(column).alias("value")))


def compute_dilution(store: DataFrame) -> DataFrame:
    """Compute dilution metrics for each asset with a known supply.

    A stored 0 is treated as missing and is skipped independently in each column.
    """
    asset_stats = (
        store.filter(HAS_KEY)
        .groupBy("id")
        .agg(
            F.min(_observation_if_positive("supply"))["value"].alias("first_supply"),
            F.max(_observation_if_positive("supply"))["value"].alias("last_supply"),
            F.max(_observation_if_positive("maxSupply"))["value"].alias("max_supply"),
            F.max(_observation_if_positive("priceUsd"))["value"].alias("price"),
        )
    )
    return asset_stats.filter("first_supply IS NOT NULL").selectExpr(
        "id",
        "first_supply",
        "last_supply",
        "double(last_supply - first_supply) / first_supply AS supply_growth",
        "max_supply",
        "double(last_supply) / max_supply AS issued_share",
        "double(max_supply) * price AS diluted_cap_usd",
    )


def supply_dilution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's supply growth, issued share of max supply and fully diluted valuation.

    Growth is measured from the first to the last known supply. The valuation is the last known max
    supply times the last known price. A metric is null if any of its inputs was never known.
    """
    return compute_dilution(stored_quotes(spark, data_dir))
