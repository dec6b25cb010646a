"""Process all page requests in one batch, avoiding a range join against the stored quotes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, to_date

from tickloom.functions.times import floor_to_second
from tickloom.operators.asof import join_as_of
from tickloom.operators.picking import keep_last
from tickloom.operators.salting import compute_per_distinct_key
from tickloom.plans.page.header import (
    aggregate_first_and_last,
    latest_measures,
    usd_value,
)
from tickloom.plans.page.selection import IS_SELECTABLE
from tickloom.plans.quotes import HAS_PRICE
from tickloom.sources.datasets import page_requests, stored_quotes
from tickloom.sources.workspace import checkpoint_rows


def _aggregate_range_boundaries(ranges: DataFrame, store: DataFrame) -> DataFrame:
    """Compute each symbol's forward and reverse cumulative aggregates at every range boundary."""
    daily = aggregate_first_and_last(
        store.withColumn("day", to_date("timestamp")), "symbol", "day"
    )
    boundaries = ranges.select(
        "symbol", explode(array("date_from", "date_to")).alias("day")
    )
    asc_window = Window.partitionBy("symbol").orderBy("day")
    desc_window = Window.partitionBy("symbol").orderBy(desc("day"))
    return (
        daily.unionByName(boundaries.distinct(), allowMissingColumns=True)
        .withColumns(
            {
                "rows_up_to": F.sum("rows").over(asc_window),
                "last_row": F.max("last_row").over(asc_window),
                "rows_from": F.sum("rows").over(desc_window),
                "first_row": F.min("first_row").over(desc_window),
                "all_rows": F.sum("rows").over(Window.partitionBy("symbol")),
            }
        )
        .filter("rows IS NULL")
    )


def compute_request_metrics(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Compute header metrics and USD value for each request whose symbol and range match any rows.

    The store is pre-aggregated to one row per symbol and day. Each distinct range is then computed
    once from its two boundaries, regardless of its length, and shared by all requests for it.
    """

    def compute_range_metrics(distinct_ranges: DataFrame) -> DataFrame:
        ranges = checkpoint_rows(distinct_ranges)
        boundaries = checkpoint_rows(_aggregate_range_boundaries(ranges, store))
        starts = boundaries.select(
            "symbol", col("day").alias("date_from"), "first_row", "rows_from"
        )
        ends = boundaries.select(
            "symbol", col("day").alias("date_to"), "last_row", "rows_up_to", "all_rows"
        )
        return (
            ranges.join(starts, ["symbol", "date_from"])
            .join(ends, ["symbol", "date_to"])
            .withColumn("selected_rows", expr("rows_from + rows_up_to - all_rows"))
        )

    valid_requests = requests.filter("symbol IS NOT NULL AND date_from <= date_to")
    with_metrics = compute_per_distinct_key(
        valid_requests,
        ["symbol", "date_from", "date_to"],
        compute_range_metrics,
        "request_id",
    )
    return with_metrics.filter("selected_rows > 0").select(
        "request_id",
        "symbol",
        "selected_rows",
        "first_row.name",
        "first_row.rank",
        *latest_measures(),
        usd_value(col("amount"), "last_row.priceUsd"),
    )


def conversion_columns() -> list[Column]:
    """Return the conversion output columns, derived from the quote in the `match` struct."""
    return [
        col("match.timestamp").alias("quoted_at"),
        col("match.priceUsd").alias("priceUsd"),
        usd_value(col("amount"), "match.priceUsd"),
    ]


def convert_at_request_time(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Convert each request's amount at its symbol's latest positive price as of `requested_at`."""
    priced_quotes = store.filter(f"{IS_SELECTABLE} AND {HAS_PRICE}")
    prices = keep_last(priced_quotes, ["symbol", "timestamp"], ["id", "_id"])
    matched = join_as_of(
        requests,
        prices.select("symbol", "timestamp", "priceUsd"),
        ["symbol"],
        at=floor_to_second("requested_at"),
        spread_by="request_id",
    )
    return matched.select("request_id", *conversion_columns())


def request_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute header metrics and USD conversion for each page request's symbol and date range.

    Requests that match no stored rows, such as those with an incomplete or reversed range, are
    omitted. `selected_rows` is the number of rows each remaining request matches.
    """
    return compute_request_metrics(
        page_requests(spark, data_dir), stored_quotes(spark, data_dir)
    )


def convert_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every requested amount to USD at the price as of the request time.

    Uses the symbol's latest positive price at or before that time, with no staleness limit. Every
    request gets a row, with nulls if there is no such price.
    """
    return convert_at_request_time(
        page_requests(spark, data_dir), stored_quotes(spark, data_dir)
    )
