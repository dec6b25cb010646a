"""Page header metrics and USD conversion, computed for all symbols at once.

The header takes an asset's name from the first selected row and its metrics from the last. Rows are
ordered by timestamp, then id, then `_id`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tickloom.defaults import REPORT_FROM, REPORT_TO
from tickloom.functions.display import fixed_text, percent_text, price_text
from tickloom.functions.numbers import mean_amount, percent_to_fraction
from tickloom.operators.picking import keep_last
from tickloom.plans.page.selection import IS_SELECTABLE, select_days, select_latest_day
from tickloom.sources.datasets import stored_quotes

ROW_ORDER = ("timestamp", "id", "_id")

_MEASURES = ("priceUsd", "supply", "maxSupply", "marketCapUsd", "volumeUsd24Hr")


def aggregate_first_and_last(
    selection: DataFrame, *keys: str, also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate each group into its row count (`rows`), `first_row` and `last_row`.

    Partial aggregates can be merged with sum, min and max respectively. `also` lists additional
    aggregates over the `row` struct.
    """
    row_struct = struct(*ROW_ORDER, "name", "rank", *_MEASURES, "changePercent24Hr")
    return (
        selection.filter(IS_SELECTABLE)
        .select(*keys, row_struct.alias("row"))
        .groupBy(*keys)
        .agg(
            count("*").alias("rows"),
            F.min("row").alias("first_row"),
            F.max("row").alias("last_row"),
            *also,
        )
    )


def aggregate_chart_points(store: DataFrame) -> DataFrame:
    """Compute the row count, mean price and exact header metrics per symbol and timestamp."""
    mean_price = mean_amount(col("row.priceUsd")).alias("mean_price")
    return aggregate_first_and_last(
        store, "symbol", "timestamp", also=[mean_price]
    ).selectExpr(
        "symbol",
        "timestamp",
        "rows AS stored_rows",
        "mean_price",
        *(f"first_row.{name}" for name in ("name", "rank")),
        *(f"last_row.{name}" for name in ("priceUsd", "supply", "marketCapUsd")),
    )


def latest_measures() -> list[Column]:
    """Return the header's metric columns, extracted from `last_row`."""
    return [
        *(col(f"last_row.{name}").cast("double").alias(name) for name in _MEASURES),
        percent_to_fraction(col("last_row.changePercent24Hr")).alias("change_fraction"),
    ]


def compute_header_metrics(selection: DataFrame) -> DataFrame:
    """Return each symbol's earliest name and rank with its latest timestamp and metrics."""
    return aggregate_first_and_last(selection, "symbol").select(
        "symbol",
        "first_row.name",
        "first_row.rank",
        "last_row.timestamp",
        *latest_measures(),
    )


def format_header(metrics: DataFrame, *extra_cols: Column) -> DataFrame:
    """Format the output of `compute_header_metrics` for display."""
    return metrics.select(
        "symbol",
        "name",
        "rank",
        price_text(col("priceUsd")).alias("price_text"),
        percent_text(col("change_fraction")).alias("change_text"),
        fixed_text(col("supply")).alias("supply_text"),
        fixed_text(col("maxSupply")).alias("max_supply_text"),
        fixed_text(col("marketCapUsd")).alias("market_cap_text"),
        fixed_text(col("volumeUsd24Hr")).alias("volume_text"),
        *extra_cols,
    )


def usd_value(amount: Column | float, price_col: str = "priceUsd") -> Column:
    """Return the unrounded USD value of `amount` units at the price in `price_col`."""
    return (col(price_col).cast("double") * amount).alias("usd_value")


def convert_at_latest_price(store: DataFrame, amount: float) -> DataFrame:
    """Return each symbol's latest stored price, unvalidated, and the USD value of `amount` units."""
    prices = store.filter(IS_SELECTABLE).select("symbol", *ROW_ORDER, "priceUsd")
    return keep_last(prices, ["symbol"], ROW_ORDER).select(
        "symbol", "timestamp", col("priceUsd").cast("double"), usd_value(amount)
    )


def kpi_latest(
    spark: SparkSession,
    data_dir: str,
    date_from: date = REPORT_FROM,
    date_to: date = REPORT_TO,
) -> DataFrame:
    """Compute header metrics for every symbol over a date range.

    Name and rank come from the symbol's first row in the range, and all metrics from its last row,
    including zeros. Assets that share a symbol share one header.
    """
    return compute_header_metrics(
        select_days(stored_quotes(spark, data_dir), date_from, date_to)
    )


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted header for every symbol on the store's latest day.

    Numbers have thousands separators and two decimal places; prices of 1 or less have five.
    """
    return format_header(
        compute_header_metrics(select_latest_day(stored_quotes(spark, data_dir)))
    )


def currency_convert(
    spark: SparkSession, data_dir: str, amount: float = 2.5
) -> DataFrame:
    """An amount of every symbol in USD, at its latest stored price.

    The price is taken as it was stored, so an unknown price gives a value of 0.
    """
    return convert_at_latest_price(stored_quotes(spark, data_dir), amount)
