"""Filters for stored quotes. Symbols are case- and whitespace-sensitive, and duplicates are kept.

Spark cannot skip Parquet row groups on a TIMESTAMP_NTZ predicate, so a large store should be
partitioned by `day` to enable partition pruning. Stores written by this library already are.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.defaults import LEADER_SYMBOL, REPORT_DAY, REPORT_FROM, REPORT_TO
from tickloom.functions.numbers import percent_to_fraction
from tickloom.functions.times import day_literal
from tickloom.schema import QUOTE_COLUMNS, REFINED_COLUMNS
from tickloom.sources.datasets import stored_quotes
from tickloom.sources.tables import day_column

# Predicate for rows that a symbol and date range filter can match.
IS_SELECTABLE = "symbol IS NOT NULL AND timestamp IS NOT NULL"

_FLOAT_MEASURES = ("marketCapUsd", "volumeUsd24Hr", "priceUsd", "vwap24Hr")


def select_days(
    store: DataFrame, date_from: date | None, date_to: date | None
) -> DataFrame:
    """Filter rows to an inclusive UTC date range. `None` leaves that end unbounded."""
    if date_from is not None:
        store = store.filter(day_column(store) >= day_literal(date_from))
    if date_to is not None:
        store = store.filter(day_column(store) <= day_literal(date_to))
    return store


def select_listed_days(store: DataFrame, days: Sequence[date]) -> DataFrame:
    """Filter rows to the given UTC days, which need not be consecutive."""
    return store.filter(day_column(store).isin(*map(day_literal, days)))


def select_symbol(
    store: DataFrame, symbol: str, date_from: date, date_to: date
) -> DataFrame:
    """Filter rows to one symbol and an inclusive UTC date range."""
    return select_days(store, date_from, date_to).filter(col("symbol") == symbol)


def get_latest_day(store: DataFrame) -> date | None:
    """Return the date of the latest snapshot, or `None` if there are no snapshots."""
    return store.agg(F.max(day_column(store))).first()[0]


def select_latest_day(store: DataFrame) -> DataFrame:
    """Return all rows from the day of the latest snapshot."""
    latest_day = get_latest_day(store)
    return (
        store.limit(0)
        if latest_day is None
        else select_days(store, latest_day, latest_day)
    )


def select_newest_snapshot(store: DataFrame) -> DataFrame:
    """Return all rows at the maximum timestamp, pruning to the last `day` partition if any."""
    if "day" in store.columns:
        store = select_latest_day(store)
    return store.filter(col("timestamp") == store.agg(F.max("timestamp")).scalar())


def prepare_for_analysis(store: DataFrame) -> DataFrame:
    """Drop `_id`, cast measures to double and convert the percent change to a fraction."""
    converted_cols = {name: col(name).cast("double") for name in _FLOAT_MEASURES}
    converted_cols["changePercent24Hr"] = percent_to_fraction(col("changePercent24Hr"))
    return store.select(*REFINED_COLUMNS).withColumns(converted_cols)


def refined_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full store without `_id`, with double measures and the change as a fraction.

    This DataFrame backs the page. No rows are filtered out, and supply columns remain decimals.
    """
    return prepare_for_analysis(stored_quotes(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the latest snapshot.

    Uses the global maximum timestamp, not the maximum per asset. Duplicates and rows with a null
    id are kept.
    """
    return select_newest_snapshot(stored_quotes(spark, data_dir)).select(
        "_id", *QUOTE_COLUMNS
    )


def range_select(
    spark: SparkSession,
    data_dir: str,
    symbol: str = LEADER_SYMBOL,
    date_from: date = REPORT_FROM,
    date_to: date = REPORT_TO,
) -> DataFrame:
    """Return the stored rows for one symbol within an inclusive date range.

    Both boundary days are included in full. The result feeds the page header and charts.
    """
    filtered = select_symbol(stored_quotes(spark, data_dir), symbol, date_from, date_to)
    return filtered.select("_id", *QUOTE_COLUMNS)


def day_select(spark: SparkSession, data_dir: str, day: date = REPORT_DAY) -> DataFrame:
    """Return all stored rows for one UTC day.

    The day is a parameter, so the result is independent of the system clock and session time zone.
    """
    return select_days(stored_quotes(spark, data_dir), day, day).select(
        "_id", *QUOTE_COLUMNS
    )
