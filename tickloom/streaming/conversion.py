"""Streaming conversion: price each request at the next quote for its symbol.

Either stream may run arbitrarily far ahead of the other. A stream-stream join would need unbounded
state for both, and would match each request to every quote in its wait window. Instead, both
streams are persisted to tables. A request's result is written immediately, with nulls until it has
a quote, and its hourly partition is recomputed when more requests or quotes arrive for that hour.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import GAP_SECONDS
from tickloom.functions.times import ceil_to_second, epoch_hour, interval_seconds
from tickloom.operators.asof import join_as_of
from tickloom.operators.picking import keep_last
from tickloom.plans.page.requests import conversion_columns
from tickloom.plans.page.selection import IS_SELECTABLE
from tickloom.plans.quotes import HAS_PRICE
from tickloom.schema import AMOUNT_TYPE, REQUEST_SCHEMA, STORE_SCHEMA, build_schema_ddl
from tickloom.sources.datasets import stream_files, table_path
from tickloom.sources.tables import AppendTable, PartitionOverwriteTable
from tickloom.sources.workspace import run_concurrently, resolve_work_folder
from tickloom.streaming.runner import Schedule, make_drain_schedule, start_batches

MAX_WAIT_SECONDS = GAP_SECONDS

_REQUEST_COLUMNS = ("request_id", "requested_at", "symbol", "amount")
_REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, symbol string, amount double"
)
_PRICE_COLUMNS = ("timestamp", "_id", "priceUsd")


def convert_at_next_quote(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Convert each request at its symbol's next price within `MAX_WAIT_SECONDS`.

    Prices with the same symbol and timestamp are deduplicated, keeping the last one stored.
    """
    deduplicated_df = keep_last(
        prices.select("symbol", *_PRICE_COLUMNS), ["symbol", "timestamp"], ["_id"]
    )
    joined_df = join_as_of(
        requests.select(*_REQUEST_COLUMNS),
        deduplicated_df.drop("_id"),
        ["symbol"],
        at=ceil_to_second("requested_at"),
        spread_by="request_id",
        within=MAX_WAIT_SECONDS,
        forward=True,
    )
    is_in_window = col("match.timestamp") <= col("requested_at") + interval_seconds(
        MAX_WAIT_SECONDS
    )
    result_df = joined_df.withColumn("match", when(is_in_window, col("match")))
    return result_df.select(*_REQUEST_COLUMNS, *conversion_columns())


def conversions_table(spark: SparkSession, output_dir: str) -> PartitionOverwriteTable:
    """Return the table of requests and their conversion results, partitioned by request hour."""
    result_ddl = f"quoted_at timestamp_ntz, priceUsd {AMOUNT_TYPE}, usd_value double"
    schema = f"{_REQUEST_SCHEMA}, {result_ddl}, hour int"
    return PartitionOverwriteTable(spark, f"{output_dir}/answers", schema, ["hour"])


def _prices_table(spark: SparkSession, output_dir: str) -> AppendTable:
    schema = f"{build_schema_ddl('symbol', *_PRICE_COLUMNS)}, hour int"
    return AppendTable(spark, f"{output_dir}/prices", schema, ["hour"])


def _get_affected_hours(events: DataFrame) -> set[int]:
    """Collect the events' hours, plus the hours of earlier requests that their prices could match.

    There are at most 24 per day, so the result is small enough for the driver.
    """
    lookback_hour = epoch_hour(col("timestamp") - interval_seconds(MAX_WAIT_SECONDS))
    hour_pairs = events.select("hour", lookback_hour).distinct().collect()
    return {hour for pair in hour_pairs for hour in pair if hour is not None}


def start_converting(
    requests: DataFrame, quotes: DataFrame, output_dir: str, schedule: Schedule
) -> StreamingQuery:
    """Start a query that maintains one row per request in `conversions_table`."""
    prices = _prices_table(requests.sparkSession, output_dir)
    conversions = conversions_table(requests.sparkSession, output_dir)
    is_request = col("request_id").isNotNull()

    def process_batch(batch_df: DataFrame, label: str) -> None:
        hours = _get_affected_hours(batch_df)
        new_prices = batch_df.filter(~is_request)
        stored_requests = conversions.read((hour,) for hour in hours).select(
            *_REQUEST_COLUMNS
        )
        stored_prices = prices.read(
            (hour + offset,) for hour in hours for offset in (0, 1)
        )
        # A retry may read prices that it has already written. Duplicate prices are harmless.
        converted_df = convert_at_next_quote(
            stored_requests.unionByName(
                batch_df.filter(is_request).select(*stored_requests.columns)
            ),
            stored_prices.unionByName(new_prices.select(*stored_prices.columns)),
        ).withColumn("hour", epoch_hour("requested_at"))
        run_concurrently(
            batch_df.sparkSession,
            lambda: prices.append(prices.gathered(new_prices, len(hours)), label),
            lambda: conversions.replace(converted_df, label, parts=len(hours)),
        )

    valid_quotes = quotes.filter(f"{IS_SELECTABLE} AND {HAS_PRICE}").select(
        "symbol", *_PRICE_COLUMNS
    )
    events = requests.select(*_REQUEST_COLUMNS).unionByName(
        valid_quotes, allowMissingColumns=True
    )
    hour = epoch_hour(coalesce("requested_at", "timestamp"))
    return start_batches(events.withColumn("hour", hour), process_batch, schedule)


def stream_convert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join the request and quote streams, pricing each request at the next quote within 600 s.

    Returns one row per request. Its price and value are null if its symbol has no positive price
    in that window. Pending requests are persisted, so they can still be priced after a restart.
    """
    output_dir = resolve_work_folder(spark, "stream_convert", work_dir)
    requests = stream_files(
        spark, table_path(data_dir, "page_requests"), REQUEST_SCHEMA
    )
    quotes = stream_files(spark, table_path(data_dir, "stored_quotes"), STORE_SCHEMA)
    start_converting(
        requests, quotes, output_dir, make_drain_schedule(output_dir)
    ).awaitTermination()
    conversions = conversions_table(spark, output_dir).read()
    return conversions.select("request_id", "quoted_at", "priceUsd", "usd_value")
