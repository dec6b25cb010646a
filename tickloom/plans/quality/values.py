"""Data quality checks on stored values: rule violations, stale prices and price spikes."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    shiftright,
    size,
    sort_array,
    try_add,
    try_multiply,
    when,
)

from tickloom.functions.numbers import TICKS_PER_UNIT
from tickloom.functions.times import HOUR_SECONDS, interval_seconds
from tickloom.operators.neighbours import with_row_window_columns
from tickloom.operators.runs import equal_runs
from tickloom.plans.quotes import quotes_of
from tickloom.schema import AMOUNT_COLUMNS
from tickloom.sources.datasets import stored_quotes

_NEIGHBOURS_PER_SIDE = 5
_MIN_NEIGHBOURS = 4


def _has_market_cap_mismatch() -> Column:
    """Check whether price times supply differs from the market cap by more than 1%.

    The product has ten decimal places, so it is compared in ticks, or as doubles on overflow.
    """
    price_ticks = f"try_cast(try_multiply(priceUsd, {TICKS_PER_UNIT}) AS decimal(38,0))"
    one_percent_ticks = TICKS_PER_UNIT // 100
    exact_mismatch = expr(
        f"abs(try_multiply({price_ticks}, supply) - try_multiply(marketCapUsd, {TICKS_PER_UNIT}))"
        f" > try_multiply(marketCapUsd, {one_percent_ticks})"
    )
    approx_mismatch = expr("abs(double(priceUsd) * supply / marketCapUsd - 1) > 0.01")
    return when(
        least("priceUsd", "supply", "marketCapUsd") > 0,
        coalesce(exact_mismatch, approx_mismatch),
    )


def standard_rules() -> dict[str, Column]:
    """Return a mapping from rule name to violation condition."""
    non_negative_columns = [
        name for name in AMOUNT_COLUMNS if name != "changePercent24Hr"
    ]
    return {
        "missing_key": expr("id IS NULL OR timestamp IS NULL"),
        "missing_label": expr(
            "trim(coalesce(symbol, '')) = '' OR trim(coalesce(name, '')) = ''"
        ),
        "bad_rank": expr("rank IS NULL OR rank < 1"),
        "no_price": col("priceUsd") == 0,
        "negative_value": least(*non_negative_columns) < 0,
        "supply_over_max": expr("maxSupply > 0 AND supply > maxSupply"),
        "cap_mismatch": _has_market_cap_mismatch(),
    }


def find_rule_violations(store: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Return one row per stored row and violated rule, in a single pass."""
    violations = array(*(when(condition, name) for name, condition in rules.items()))
    return store.select("_id", explode(violations).alias("rule")).filter(
        "rule IS NOT NULL"
    )


def find_stale_prices(
    quotes: DataFrame, min_quotes: int = 6, min_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Return runs of an unchanged price that span at least `min_quotes` and `min_seconds`."""
    meets_min_duration = col("run_end") >= col("run_start") + interval_seconds(
        min_seconds
    )
    runs = equal_runs(
        quotes,
        ["id"],
        ["priceUsd"],
        keep=(col("length") >= min_quotes) & meets_min_duration,
    )
    return runs.select(
        "id",
        "run_start",
        "run_end",
        col("length").alias("quotes"),
        "priceUsd",
        col("is_last").alias("ongoing"),
    )


def find_spikes(quotes: DataFrame) -> DataFrame:
    """Return quotes more than a factor of 1.5 from the median of their five neighbours per side."""

    def build_neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        offsets = range(1, _NEIGHBOURS_PER_SIDE + 1)
        prices = [
            shift("priceUsd", k).over(window) for shift in (lag, lead) for k in offsets
        ]
        return {"around": array(*prices)}

    price = col("priceUsd")
    neighbour_count = size("around")
    windowed_df = (
        with_row_window_columns(
            quotes, ["id"], build_neighbour_columns, reach=_NEIGHBOURS_PER_SIDE
        )
        .withColumn("around", sort_array(array_compact("around")))
        .withColumn("low", get("around", shiftright(neighbour_count - 1, 1)))
        .withColumn("high", get("around", shiftright(neighbour_count, 1)))
    )
    # The median is (low + high) / 2. Both comparisons are rearranged to avoid inexact division.
    twice_deviation = try_add(price - col("low"), price - col("high"))
    too_high = try_multiply(twice_deviation, lit(3)) > try_multiply(price, lit(2))
    too_low = -twice_deviation > price
    median = (col("low").cast("double") + col("high").cast("double")) / 2
    is_approx_spike = greatest(price / median, median / price) > 1.5
    is_spike = (neighbour_count >= _MIN_NEIGHBOURS) & coalesce(
        too_high | too_low, is_approx_spike
    )
    return windowed_df.filter(is_spike).select(
        "id", "timestamp", price, median.alias("neighbour_median")
    )


def quote_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every rule violation in the stored rows.

    Applies `standard_rules`: a missing key or label, an invalid rank, a zero price, a negative
    amount, supply above the maximum, and a market cap inconsistent with price and supply. Valid
    rows produce no output.
    """
    return find_rule_violations(stored_quotes(spark, data_dir), standard_rules())


def frozen_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs in which a price stayed unchanged for at least six quotes and one hour.

    Such a run suggests a stale upstream feed, unless the asset is pegged. Polling gaps do not end
    a run, and it is `ongoing` if it includes the asset's latest quote.
    """
    return find_stale_prices(quotes_of(stored_quotes(spark, data_dir), by_day=True))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report isolated price outliers relative to the preceding and following quotes.

    A quote is a spike if it differs from the median of up to five quotes on each side by more than
    a factor of 1.5. Quotes with fewer than four neighbours are skipped.
    """
    return find_spikes(quotes_of(stored_quotes(spark, data_dir)))
