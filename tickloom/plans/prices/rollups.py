"""OHLC candles pre-aggregated at several resolutions, so charts read few rows at any zoom level."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, to_date, trunc

from tickloom.functions.times import DAY_SECONDS, HOUR_SECONDS, period_start
from tickloom.plans.quotes import quotes_of
from tickloom.sources.datasets import stored_quotes
from tickloom.sources.tables import write_new_table
from tickloom.sources.workspace import resolve_work_folder

_OHLC_COLUMNS = ("open_price", "high_price", "low_price", "close_price")


def _period_starts_by_resolution() -> dict[str, Column]:
    """Map each resolution, finest first, to an expression that truncates `period_start` to it."""
    return {
        "quarter_hour": period_start("period_start", HOUR_SECONDS // 4),
        "hour": period_start("period_start", HOUR_SECONDS),
        "day": period_start("period_start", DAY_SECONDS),
        "week": trunc(to_date("period_start"), "week").cast("timestamp_ntz"),
    }


def resample_candles(candles: DataFrame, bucket_start: Column) -> DataFrame:
    """Aggregate candles by asset and `bucket_start`."""
    resampled = candles.groupBy("id", bucket_start.alias("start")).agg(
        min_by("open_price", "period_start").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "period_start").alias("close_price"),
        F.sum("quotes").alias("quotes"),
    )
    return resampled.withColumnRenamed("start", "period_start")


def write_rollups(quotes: DataFrame, path: str) -> DataFrame:
    """Write one table per resolution, each rolled up from the previous, and return their union."""
    candles = quotes.select(
        "id",
        col("timestamp").alias("period_start"),
        *(col("priceUsd").alias(name) for name in _OHLC_COLUMNS),
        lit(1).alias("quotes"),
    )
    rollups = []
    for name, bucket_start in _period_starts_by_resolution().items():
        candles = write_new_table(
            resample_candles(candles, bucket_start), f"{path}/resolution={name}"
        )
        rollups.append(candles.select(lit(name).alias("resolution"), "*"))
    return reduce(DataFrame.unionByName, rollups)


def candle_rollups(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write 15-minute, hourly, daily and weekly OHLC candles for each asset.

    The output table, `candles` in the work folder, is partitioned by resolution. Weeks start on
    Monday, and periods without quotes are omitted. Only the finest resolution scans the store.
    """
    output_dir = resolve_work_folder(spark, "candle_rollups", work_dir)
    return write_rollups(
        quotes_of(stored_quotes(spark, data_dir)), f"{output_dir}/candles"
    )
