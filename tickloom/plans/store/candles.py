"""A table of daily OHLC candles, refreshed incrementally from the store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, to_date

from tickloom.defaults import SECOND_LOAD_AT
from tickloom.functions.times import timestamp_literal
from tickloom.plans.page.selection import select_listed_days
from tickloom.plans.quotes import HAS_KEY, HAS_PRICE, quotes_of
from tickloom.schema import AMOUNT_TYPE
from tickloom.sources.datasets import stored_quotes
from tickloom.sources.loads import get_incremental_load
from tickloom.sources.tables import PartitionOverwriteTable, collect_distinct_days
from tickloom.sources.workspace import resolve_work_folder

CANDLE_SCHEMA = (
    f"id string, day date, open_price {AMOUNT_TYPE}, high_price {AMOUNT_TYPE}, low_price {AMOUNT_TYPE}, "
    f"close_price {AMOUNT_TYPE}, quotes bigint"
)


def build_daily_candles(quotes: DataFrame) -> DataFrame:
    """Compute the open, high, low and close prices and the quote count per asset and day."""
    return quotes.groupBy("id", to_date("timestamp").alias("day")).agg(
        min_by("priceUsd", "timestamp").alias("open_price"),
        F.max("priceUsd").alias("high_price"),
        F.min("priceUsd").alias("low_price"),
        max_by("priceUsd", "timestamp").alias("close_price"),
        count("*").alias("quotes"),
    )


def refresh_candles(
    candles: PartitionOverwriteTable, store: DataFrame, load_df: DataFrame, label: str
) -> None:
    """Rebuild the day partitions affected by `load_df` from `store`, which must already include it.

    A correction may invalidate a high or a low, so a candle cannot be updated from the load alone.
    """
    affected_df = select_listed_days(
        store, collect_distinct_days(load_df.filter(f"{HAS_KEY} AND {HAS_PRICE}"))
    )
    candles.replace(build_daily_candles(quotes_of(affected_df)), label)


def daily_candles_refresh(
    spark: SparkSession,
    data_dir: str,
    second_load_at: datetime = SECOND_LOAD_AT,
    work_dir: str | None = None,
) -> DataFrame:
    """Build daily candles from the runs before `second_load_at`, then load the rest incrementally.

    Runs are split on `ingestAt`. The second load overwrites only the days it has quotes for, and
    the result matches a full rebuild. A rerun on the same folder loads any rows added to the store
    since, and is otherwise a no-op.
    """
    store = stored_quotes(spark, data_dir)
    folder = resolve_work_folder(spark, "daily_candles_refresh", work_dir)
    candles = PartitionOverwriteTable(
        spark, f"{folder}/candles", CANDLE_SCHEMA, ["day"]
    )
    in_first_load = col("ingestAt") < timestamp_literal(second_load_at)
    if first_load := get_incremental_load(
        store.filter(in_first_load), "_id", candles.commits, "first-load"
    ):
        refresh_candles(
            candles, store if candles.commits.newest() else first_load.rows, *first_load
        )
    if second_load := get_incremental_load(
        store.filter(~in_first_load), "_id", candles.commits, "second-load"
    ):
        refresh_candles(candles, store, *second_load)
    return candles.read()
