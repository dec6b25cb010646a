"""Incremental windowed aggregations over the stream: hourly candles and sliding means.

Each batch is reduced to partial aggregates and merged with the stored results for the same hours.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.numbers import TICKS_PER_UNIT, to_ticks
from tickloom.functions.times import (
    HOUR_SECONDS,
    epoch_hour,
    period_start,
    interval_seconds,
    snapshot_time,
)
from tickloom.plans.ingest.refine import (
    DELIVERY_TYPE,
    flatten_snapshots,
    parse_messages,
    refine_messages,
    extract_snapshot_millis,
    cast_to_store_types,
)
from tickloom.plans.quotes import HAS_KEY, HAS_PRICE
from tickloom.schema import AMOUNT_TYPE, MESSAGE_SCHEMA
from tickloom.sources.tables import AppendTable, PartitionOverwriteTable
from tickloom.sources.topics import retained_topic
from tickloom.sources.workspace import cached, resolve_work_folder
from tickloom.streaming.runner import Schedule, make_drain_schedule, start_batches

SLIDE_SECONDS = 900

_ORDERED_PRICE_TYPE = (
    f"struct<timestamp timestamp_ntz, delivery {DELIVERY_TYPE}, priceUsd {AMOUNT_TYPE}>"
)


def _merge_partial_aggregates(
    table: PartitionOverwriteTable,
    parts: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    label: str,
) -> None:
    """Merge partial aggregates into `table`. `combine` must accept its own output as input."""
    if table.holds(label):
        return
    with cached(combine(parts)) as incoming:
        partitions = table.parts_of(incoming)
        table.replace(
            combine(table.read(partitions).unionByName(incoming)),
            label,
            parts=len(partitions),
        )


def hourly_candles_table(spark: SparkSession, folder: str) -> PartitionOverwriteTable:
    """Return the table of hourly OHLC candles.

    `opening` and `closing` store the sort keys of the open and close prices, so late rows can be
    ordered against them.
    """
    prices_ddl = ", ".join(
        f"{name}_price {AMOUNT_TYPE}" for name in ("open", "high", "low", "close")
    )
    schema = (
        f"id string, hour_start timestamp_ntz, {prices_ddl}, deliveries bigint, "
        f"opening {_ORDERED_PRICE_TYPE}, closing {_ORDERED_PRICE_TYPE}, hour int"
    )
    return PartitionOverwriteTable(spark, f"{folder}/candles", schema, ["hour"])


def _to_single_row_candles(quotes: DataFrame) -> DataFrame:
    ordered_price = struct("timestamp", "delivery", "priceUsd")
    return quotes.select(
        "id",
        period_start("timestamp", HOUR_SECONDS).alias("hour_start"),
        ordered_price.alias("opening"),
        ordered_price.alias("closing"),
        col("priceUsd").alias("high_price"),
        col("priceUsd").alias("low_price"),
        lit(1).alias("deliveries"),
    )


def _combine_candles(parts: DataFrame) -> DataFrame:
    candles = parts.groupBy("id", "hour_start").agg(
        F.min("opening").alias("opening"),
        F.max("closing").alias("closing"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.sum("deliveries").alias("deliveries"),
    )
    return candles.withColumns(
        {
            "open_price": col("opening.priceUsd"),
            "close_price": col("closing.priceUsd"),
            "hour": epoch_hour("hour_start"),
        }
    )


def start_candles(
    messages: DataFrame, folder: str, schedule: Schedule
) -> StreamingQuery:
    """Maintain the `hourly_candles_table` under `folder`, including the hour in progress."""
    candles = hourly_candles_table(messages.sparkSession, folder)

    def merge_batch(batch: DataFrame, label: str) -> None:
        quotes = refine_messages(batch, ("id", "priceUsd")).filter(
            f"{HAS_KEY} AND {HAS_PRICE}"
        )
        _merge_partial_aggregates(
            candles, _to_single_row_candles(quotes), _combine_candles, label
        )

    return start_batches(messages, merge_batch, schedule, spread_by="message_id")


def sliding_means_table(spark: SparkSession, folder: str) -> PartitionOverwriteTable:
    """Return the sliding means table. `total_ticks` stores price sums for incremental updates."""
    schema = (
        "symbol string, window_start timestamp_ntz, deliveries bigint, mean_price double, "
        "total_ticks double, hour int"
    )
    return PartitionOverwriteTable(spark, f"{folder}/means", schema, ["hour"])


def late_messages_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the table of late messages excluded from the sliding means, with their raw bytes."""
    return AppendTable(spark, f"{folder}/late", MESSAGE_SCHEMA)


def _compute_window_totals(quotes: DataFrame) -> DataFrame:
    """Pre-aggregate into 15-minute buckets, so only totals are replicated across four windows."""
    bucket_totals = (
        quotes.filter("symbol IS NOT NULL")
        .groupBy("symbol", period_start("timestamp", SLIDE_SECONDS).alias("quarter"))
        .agg(
            count("*").alias("deliveries"),
            F.sum(to_ticks("priceUsd")).alias("total_ticks"),
        )
    )
    window = F.window("quarter", f"{HOUR_SECONDS} seconds", f"{SLIDE_SECONDS} seconds")
    return bucket_totals.withColumn("window_start", window["start"])


def _combine_means(parts: DataFrame) -> DataFrame:
    return (
        parts.groupBy(
            "symbol", "window_start", epoch_hour("window_start").alias("hour")
        )
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("total_ticks").alias("total_ticks"),
        )
        .withColumn(
            "mean_price", col("total_ticks") / col("deliveries") / TICKS_PER_UNIT
        )
    )


def start_sliding_means(
    messages: DataFrame, folder: str, schedule: Schedule, max_delay: int = HOUR_SECONDS
) -> StreamingQuery:
    """Maintain the `sliding_means_table` and `late_messages_table` under `folder`.

    A message is late if it was received more than `max_delay` seconds after its snapshot. Unlike a
    watermark, this check depends only on the message itself, so replays are deterministic.
    """
    means = sliding_means_table(messages.sparkSession, folder)
    late_messages = late_messages_table(messages.sparkSession, folder)
    is_late = snapshot_time(col("timestamp")) < col("received_at") - interval_seconds(
        max_delay
    )

    def merge_batch(batch: DataFrame, label: str) -> None:
        parsed = parse_messages(batch, ("symbol", "priceUsd")).withColumn(
            "timestamp", coalesce("timestamp", extract_snapshot_millis(col("value")))
        )
        # Cache to parse once for both outputs. Only late messages need their raw bytes.
        with cached(
            parsed.withColumn("value", when(is_late, col("value")))
        ) as cached_messages:
            late_messages.append(cached_messages.filter(is_late), label)
            quotes = cast_to_store_types(
                flatten_snapshots(cached_messages.filter(~is_late))
            )
            _merge_partial_aggregates(
                means, _compute_window_totals(quotes), _combine_means, label
            )

    return start_batches(messages, merge_batch, schedule, spread_by="message_id")


def stream_candles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the topic into hourly open, high, low and close prices per asset.

    Uses all delivered rows with a positive price, regardless of lateness, ordered by snapshot time
    and then by topic position. `deliveries` is the row count, including duplicates and corrections.
    """
    folder = resolve_work_folder(spark, "stream_candles", work_dir)
    messages = retained_topic(spark, data_dir).stream()
    start_candles(messages, folder, make_drain_schedule(folder)).awaitTermination()
    return hourly_candles_table(spark, folder).read().drop("opening", "closing", "hour")


def stream_sliding_mean(
    spark: SparkSession,
    data_dir: str,
    max_delay: int = HOUR_SECONDS,
    work_dir: str | None = None,
) -> DataFrame:
    """Stream the topic into one-hour sliding mean prices, storing late messages separately.

    Returns one row per symbol and window, with a 15-minute slide interval. The mean includes zero
    prices and duplicates, consistent with the page's chart.
    """
    folder = resolve_work_folder(spark, "stream_sliding_mean", work_dir)
    messages = retained_topic(spark, data_dir).stream()
    start_sliding_means(
        messages, folder, make_drain_schedule(folder), max_delay
    ).awaitTermination()
    return sliding_means_table(spark, folder).read().drop("total_ticks", "hour")
