"""Time alignment of prices: forward fill onto a regular grid, cross rates and 24-hour changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lead, least, lit, pmod, sequence, when

from tickloom.defaults import LEADER_ID, POLL_SECONDS
from tickloom.functions.numbers import relative_change, ratio
from tickloom.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    epoch_seconds,
    from_epoch_seconds,
    interval_seconds,
)
from tickloom.operators.asof import join_as_of, match_as_of
from tickloom.operators.neighbours import with_time_window_columns
from tickloom.plans.quotes import quotes_of
from tickloom.sources.datasets import stored_quotes

_MAX_BASE_AGE_SECONDS = 2 * HOUR_SECONDS


def with_validity_intervals(quotes: DataFrame, max_age: int) -> DataFrame:
    """Add each quote's validity interval, [`since`, `until`), in epoch seconds.

    A price is valid until the asset's next quote, for at most `max_age` seconds.
    """
    with_next = with_time_window_columns(
        quotes,
        ["id"],
        lambda w: {"next": lead("timestamp").over(w)},
        look_ahead=max_age,
    )
    valid_from = epoch_seconds("timestamp")
    valid_to = least(epoch_seconds("next"), valid_from + max_age)
    return with_next.withColumns({"since": valid_from, "until": valid_to}).drop("next")


def forward_fill_prices(
    quotes: DataFrame, step: int = POLL_SECONDS, max_age: int = HOUR_SECONDS
) -> DataFrame:
    """Forward-fill each asset's price onto a `step`-second grid while its age is < `max_age`."""
    start = col("since") + pmod(-col("since"), lit(step))
    grid = when(start < col("until"), sequence(start, col("until") - 1, lit(step)))
    return (
        with_validity_intervals(quotes, max_age)
        .withColumn("second", explode(grid))
        .select(
            "id",
            from_epoch_seconds(col("second")).alias("grid_time"),
            col("timestamp").alias("quoted_at"),
            "priceUsd",
        )
    )


def compute_cross_rates(
    store: DataFrame, base_id: str, max_age: int = POLL_SECONDS
) -> DataFrame:
    """Convert quotes to the base asset, using an as-of join with a `max_age`-second tolerance."""
    quotes = quotes_of(store)
    base_quotes = quotes.filter(col("id") == base_id).select("timestamp", "priceUsd")
    matched = join_as_of(
        quotes,
        base_quotes,
        [],
        col("timestamp"),
        spread_by="id",
        within=max_age,
        keys_from=store,
    )
    return matched.select(
        "id",
        "timestamp",
        col("match.timestamp").alias("base_at"),
        ratio("priceUsd", "match.priceUsd").alias("rate"),
    )


def recompute_change(quotes: DataFrame) -> DataFrame:
    """Compare the reported change to the change since the asset's last quote 24-26 hours before."""
    day_before = col("timestamp") - interval_seconds(DAY_SECONDS)
    matched = match_as_of(
        quotes, quotes, ["id"], day_before, within=_MAX_BASE_AGE_SECONDS
    )
    return matched.filter("match IS NOT NULL").select(
        "id",
        "timestamp",
        col("match.timestamp").alias("base_at"),
        (100 * relative_change("priceUsd", "match.priceUsd")).alias("computed_percent"),
        col("changePercent24Hr").alias("reported_percent"),
    )


def price_grid_fill(
    spark: SparkSession, data_dir: str, step: int = POLL_SECONDS
) -> DataFrame:
    """Resample all assets to a five-minute grid, forward-filling prices less than an hour old.

    Assets are polled at irregular times; the grid makes them comparable row by row. `quoted_at` is
    the source quote's timestamp. There is no look-ahead, and grid points with a stale price are
    omitted.
    """
    return forward_fill_prices(quotes_of(stored_quotes(spark, data_dir)), step)


def cross_rates(
    spark: SparkSession, data_dir: str, base_id: str = LEADER_ID
) -> DataFrame:
    """Convert every quote from USD to units of a base asset.

    The rate uses the latest base quote as of that time, whose timestamp is `base_at`. Both columns
    are null if the base quote is more than one poll interval old.
    """
    return compute_cross_rates(stored_quotes(spark, data_dir), base_id)


def change_24h_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source's reported 24-hour change with one recomputed from stored prices.

    Both are percentages. Each quote is compared with the asset's latest quote 24 to 26 hours
    earlier; unmatched quotes are dropped. A large discrepancy suggests that either price is bad.
    """
    return recompute_change(
        quotes_of(stored_quotes(spark, data_dir), "changePercent24Hr")
    )
