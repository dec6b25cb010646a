"""Imputation of missing or invalid prices in stored snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import coalesce, col, expr, struct, when

from tickloom.functions.times import HOUR_SECONDS, epoch_seconds, interval_seconds
from tickloom.operators.neighbours import with_time_window_columns
from tickloom.operators.picking import keep_last
from tickloom.plans.quotes import HAS_KEY, HAS_PRICE
from tickloom.schema import QUOTE_KEY
from tickloom.sources.datasets import stored_quotes


def _find_missing_quotes(store: DataFrame, reach: int) -> DataFrame:
    """Return keys with no valid price, with the asset's nearest quotes `before` and `after`."""
    ts = col("timestamp")

    def get_nearest_quotes(window: WindowSpec) -> dict[str, Column]:
        prev_quote = expr("lag(quote) IGNORE NULLS").over(window)
        next_quote = expr("lead(quote) IGNORE NULLS").over(window)
        return {
            "before": when(
                ts - prev_quote["timestamp"] <= interval_seconds(reach), prev_quote
            ),
            "after": when(
                next_quote["timestamp"] - ts <= interval_seconds(reach), next_quote
            ),
        }

    flagged = store.filter(HAS_KEY).withColumn("priced", expr(HAS_PRICE))
    quote = when(
        col("priced"), struct(ts, col("priceUsd").cast("double").alias("price"))
    )
    deduped = keep_last(flagged, QUOTE_KEY, ["priced", "_id"]).select(
        *QUOTE_KEY, quote.alias("quote")
    )
    return with_time_window_columns(
        deduped, ["id"], get_nearest_quotes, reach, reach
    ).filter("quote IS NULL")


def repair_prices(store: DataFrame, reach: int = HOUR_SECONDS) -> DataFrame:
    """Impute an `estimate` for each id and timestamp whose rows all lack a positive price."""
    start = epoch_seconds("before.timestamp")
    end = epoch_seconds("after.timestamp")
    weight = (epoch_seconds("timestamp") - start) / (end - start)
    interpolated = (1 - weight) * col("before.price") + weight * col("after.price")
    return _find_missing_quotes(store, reach).select(
        *QUOTE_KEY,
        col("before.timestamp").alias("quoted_before"),
        col("after.timestamp").alias("quoted_after"),
        coalesce(interpolated, "before.price", "after.price").alias("estimate"),
    )


def price_repair(
    spark: SparkSession, data_dir: str, reach: int = HOUR_SECONDS
) -> DataFrame:
    """Impute prices stored as zero or negative, which would otherwise distort the page's chart.

    Interpolates linearly between the asset's nearest quotes within `reach` seconds on either side.
    If only one side has a quote, its price is used; if neither does, the estimate is null.
    """
    return repair_prices(stored_quotes(spark, data_dir), reach)
