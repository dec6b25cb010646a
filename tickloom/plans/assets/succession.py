"""Detect assets that the source migrated to a new id, splitting their history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from tickloom.functions.numbers import ratio
from tickloom.functions.times import DAY_SECONDS, interval_seconds
from tickloom.operators.running import with_running_aggregates, running_last
from tickloom.plans.quotes import quotes_of
from tickloom.sources.datasets import stored_quotes
from tickloom.sources.workspace import checkpoint_rows

MAX_GAP_SECONDS = 7 * DAY_SECONDS

_LABEL_COLUMNS = ("symbol", "name")
_EVENT_ORDER = ("timestamp", "is_end", "id")
_SUPPLY_RATIO_BOUNDS = (0.95, 1.05)


def _get_first_and_last_quotes(store: DataFrame) -> DataFrame:
    """Return each id's first and last quote among those with labels and a known supply."""
    valid_rows = store.filter("symbol != '' AND name != '' AND supply > 0")
    quote = struct("timestamp", *_LABEL_COLUMNS, "priceUsd", "supply")
    quotes = quotes_of(valid_rows, *_LABEL_COLUMNS, "supply").select(
        "id", quote.alias("quote")
    )

    def to_event(boundary_quote: Column, is_end: bool) -> Column:
        return boundary_quote.withField("is_end", lit(is_end))

    events = array(to_event(F.min("quote"), False), to_event(F.max("quote"), True))
    return (
        quotes.groupBy("id").agg(events.alias("events")).select("id", inline("events"))
    )


def find_successions(
    store: DataFrame, longest_pause: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Match each retired id to the next id that starts with the same symbol and name.

    Start and end events are sorted by time within each (symbol, name), and only adjacent events can
    match. An id therefore has at most one successor and one predecessor, regardless of how many ids
    share its labels.
    """
    prev_event = running_last(
        struct(*_EVENT_ORDER, "priceUsd", "supply"), inclusive=False
    )
    events = with_running_aggregates(
        checkpoint_rows(_get_first_and_last_quotes(store)),
        _LABEL_COLUMNS,
        _EVENT_ORDER,
        old=prev_event,
    )
    is_successor = (
        col("old.is_end")
        & ~col("is_end")
        & (col("timestamp") - col("old.timestamp") <= interval_seconds(longest_pause))
        & ratio("supply", "old.supply").between(*_SUPPLY_RATIO_BOUNDS)
    )
    return events.filter(is_successor).select(
        col("old.id").alias("old_id"),
        col("id").alias("new_id"),
        "symbol",
        col("old.timestamp").alias("last_seen"),
        col("timestamp").alias("first_seen"),
        ratio("priceUsd", "old.priceUsd").alias("price_ratio"),
    )


def asset_succession(
    spark: SparkSession, data_dir: str, longest_pause: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Map retired ids to their successors so that their price histories can be joined.

    The new id must first appear after the old id's last quote and within `longest_pause` seconds
    (one week by default), with the same symbol and name and a supply within 5%. This distinguishes
    a migration from a reassigned symbol. `price_ratio` is the new id's first price divided by the
    old id's last price.
    """
    return find_successions(stored_quotes(spark, data_dir), longest_pause)
