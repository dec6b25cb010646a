"""Daily leaderboards, top movers, and assets entering or leaving the top ranks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    date_sub,
    lag,
    lead,
    to_date,
    when,
)

from tickloom.defaults import PAGE_SIZE
from tickloom.operators.picking import get_top_rows_per_group
from tickloom.operators.running import (
    RunningAggregate,
    with_running_aggregates,
    running_count,
)
from tickloom.plans.quotes import HAS_KEY, closes_of
from tickloom.sources.datasets import stored_quotes
from tickloom.sources.workspace import checkpoint_rows


def filter_known_market_cap(closes: DataFrame) -> DataFrame:
    """Filter to closes with a known market cap and checkpoint them for reuse."""
    return checkpoint_rows(closes.filter("marketCapUsd > 0"))


def accumulate_by_market_cap(
    constituents: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates within each day, ordered by descending market cap and then by id.

    Expects the output of `filter_known_market_cap`.
    """
    return with_running_aggregates(
        constituents, ["day"], [-col("marketCapUsd"), "id"], **aggregates
    )


def build_leaderboards(closes: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Return each day's largest assets with their previous-day position, even if beyond `size`."""
    ranked = accumulate_by_market_cap(
        filter_known_market_cap(closes), position=running_count()
    )
    asset_window = Window.partitionBy("id").orderBy("day")
    position = col("position").cast("int")
    was_ranked_prev_day = lag("day").over(asset_window) == date_sub("day", 1)
    prev_position = when(was_ranked_prev_day, lag(position).over(asset_window))
    return ranked.select(
        "day",
        position.alias("position"),
        "id",
        "symbol",
        "priceUsd",
        "marketCapUsd",
        prev_position.alias("previous_position"),
    ).filter(col("position") <= size)


def find_top_movers(closes: DataFrame, size: int = 10) -> DataFrame:
    """Return each day's top gainers and losers by the source's reported 24-hour change."""
    change = col("changePercent24Hr")
    movers = closes.filter(change != 0).withColumn(
        "side", when(change > 0, "gainer").otherwise("loser")
    )
    top_movers = get_top_rows_per_group(
        movers, ["day", "side"], [F.abs(change).desc(), asc("id")], size
    )
    return top_movers.select(
        "day", "side", "position", "id", "priceUsd", "changePercent24Hr"
    )


def find_listing_changes(store: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Classify daily changes in the source's top ranks as `new`, `returned` or `left`.

    Each day is compared with the previous day that has listings, so outages cause no false changes.
    """
    listings = (
        store.filter(HAS_KEY)
        .filter(col("rank").between(1, size))
        .select("id", to_date("timestamp").alias("day"))
        .distinct()
    )
    calendar_window = Window.orderBy("day")
    asset_window = Window.partitionBy("id").orderBy("day")
    calendar = (
        listings.select("day")
        .distinct()
        .withColumns(
            {
                "before": lag("day").over(calendar_window),
                "after": lead("day").over(calendar_window),
            }
        )
    )
    prev_listed_day = lag("day").over(asset_window)
    next_listed_day = lead("day").over(asset_window)
    entry_type = when(prev_listed_day.isNull(), "new").otherwise("returned")
    # Safe to broadcast: the calendar has one row per day.
    transitions = listings.join(broadcast(calendar), "day").withColumns(
        {
            "entry": when(~prev_listed_day.eqNullSafe(col("before")), entry_type),
            "exit": when(~next_listed_day.eqNullSafe(col("after")), "left"),
        }
    )
    events = transitions.selectExpr(
        "id", "stack(2, day, entry, after, exit) AS (day, movement)"
    )
    return events.filter("movement IS NOT NULL").select("day", "id", "movement")


def daily_leaderboard(
    spark: SparkSession, data_dir: str, size: int = PAGE_SIZE
) -> DataFrame:
    """Return each day's top `size` assets by closing market cap, with their previous-day position.

    The source's rank is ignored, and ties are broken by id. `previous_position` can exceed `size`,
    and is null if the asset had no close with a market cap on the previous calendar day.
    """
    return build_leaderboards(
        closes_of(stored_quotes(spark, data_dir), "symbol", "marketCapUsd"), size
    )


def daily_top_movers(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return each day's top `size` gainers and losers by reported 24-hour change.

    The change is taken from each asset's close. A side has fewer rows if too few assets moved in
    that direction. Unchanged assets are excluded.
    """
    return find_top_movers(
        closes_of(stored_quotes(spark, data_dir), "changePercent24Hr"), size
    )


def listing_changes(
    spark: SparkSession, data_dir: str, size: int = PAGE_SIZE
) -> DataFrame:
    """Return assets that enter or leave the source's top `size` ranks from one day to the next.

    An asset is listed on a day if any of its rows has a rank in that range. It is marked `new` on
    first entry, `returned` on re-entry and `left` on the first day it is absent. The store's first
    day has no baseline for comparison and produces no rows.
    """
    return find_listing_changes(stored_quotes(spark, data_dir), size)
