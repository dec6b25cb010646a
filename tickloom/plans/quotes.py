"""Cleaned views of the store shared by the analyses: quotes, daily closes and daily returns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    date_sub,
    lag,
    sha2,
    struct,
    to_date,
    to_json,
    unhex,
    when,
)

from tickloom.functions.numbers import relative_change
from tickloom.operators.picking import keep_last
from tickloom.operators.sizing import estimate_sizes
from tickloom.schema import QUOTE_COLUMNS, QUOTE_KEY

HAS_KEY = "id IS NOT NULL AND timestamp IS NOT NULL"
HAS_PRICE = "priceUsd > 0"


def quote_digest() -> Column:
    """Return the SHA-256 of a row's thirteen quote columns, which identifies exact duplicates."""
    return unhex(sha2(to_json(struct(*QUOTE_COLUMNS)), 256))


def deduplicate_quotes(
    store: DataFrame, *columns: str, by_day: bool = False
) -> DataFrame:
    """Return the last stored row per id and timestamp, with the key and the given columns.

    Set `by_day` when downstream windows partition by id and day. They then reuse this shuffle,
    whose task size does not grow with the store. This option samples the store eagerly.
    """
    keyed_df = store.filter(HAS_KEY).select(
        *dict.fromkeys([*QUOTE_KEY, "_id", *columns])
    )
    if not by_day:
        return keep_last(keyed_df, QUOTE_KEY, ["_id"]).drop("_id")

    day = to_date("timestamp")
    sizes = estimate_sizes(keyed_df, ["id", day])
    # A downstream join on day would add this filter to one side only, causing a second shuffle.
    dated_df = keyed_df.filter(day.isNotNull())
    reduced_df = sizes.reduced(dated_df, lambda df: keep_last(df, QUOTE_KEY, ["_id"]))
    partitioned_df = sizes.by_hash(reduced_df, ["id", day]).withColumn("_day", day)
    return keep_last(partitioned_df, ["id", "_day", "timestamp"], ["_id"]).drop(
        "_id", "_day"
    )


def quotes_of(store: DataFrame, *columns: str, by_day: bool = False) -> DataFrame:
    """Filter to a positive `priceUsd`, then return the last stored row per id and timestamp."""
    return deduplicate_quotes(
        store.filter(HAS_PRICE), "priceUsd", *columns, by_day=by_day
    )


def closes_of(store: DataFrame, *columns: str) -> DataFrame:
    """Return the closing quote per id and `day`, using a single aggregation of the store."""
    valid_df = store.filter(f"{HAS_KEY} AND {HAS_PRICE}").select(
        "id",
        to_date("timestamp").alias("day"),
        "timestamp",
        "_id",
        "priceUsd",
        *columns,
    )
    return keep_last(valid_df, ["id", "day"], ["timestamp", "_id"]).drop(
        "timestamp", "_id"
    )


def with_daily_return(closes: DataFrame) -> DataFrame:
    """Add `previous_close` and `daily_return`, null if the id has no close on the previous day."""
    window = Window.partitionBy("id").orderBy("day")
    has_previous_close = lag("day").over(window) == date_sub("day", 1)
    return closes.withColumn(
        "previous_close", when(has_previous_close, lag("priceUsd").over(window))
    ).withColumn("daily_return", relative_change("priceUsd", "previous_close"))


def compute_daily_returns(closes: DataFrame) -> DataFrame:
    """Return `id`, `day` and `daily_return`, dropping rows with nulls."""
    return with_daily_return(closes).select("id", "day", "daily_return").dropna()
