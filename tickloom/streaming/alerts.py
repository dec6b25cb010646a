"""Emit an alert whenever an asset's price has moved by a threshold since its last alert.

Each alert resets the anchor (reference) price for the next, so an asset's rows must be processed
sequentially. This stays cheap for a hot key: its rows are first deduplicated in parallel to one per
second, then streamed without buffering while NumPy searches for the next threshold crossing.
"""

from collections.abc import Iterator
from decimal import Decimal, localcontext
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, last, lit, raise_error, when
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.picking import keep_first, keep_last
from tickloom.plans.ingest.refine import DELIVERY_TYPE, refine_messages
from tickloom.plans.quotes import HAS_KEY, HAS_PRICE
from tickloom.schema import AMOUNT_TYPE, QUOTE_KEY, build_schema_ddl
from tickloom.sources.tables import AppendTable, OverwriteTable
from tickloom.sources.topics import Topic, retained_topic
from tickloom.sources.workspace import cached, resolve_work_folder
from tickloom.streaming.runner import Schedule, make_drain_schedule, start_batches

ALERT_THRESHOLD = Decimal("0.05")

_DECIMAL_PRECISION = 76
# Larger than any floating-point rounding error in a relative price change.
_FLOAT_TOLERANCE = 1e-12
_INITIAL_STRIDE = 64
_PASSTHROUGH_COLUMNS = ["id", "timestamp", "priceUsd", "delivery", "newest", "reached"]


def find_threshold_crossings(
    prices: pa.Array, float_prices: np.ndarray, anchor: Decimal, move: Decimal
) -> Iterator[tuple[int, Decimal]]:
    """Yield the index and price of each alert.

    Candidates are found in `float_prices` and confirmed with exact decimal arithmetic.
    """
    index, stride = 0, _INITIAL_STRIDE
    while index < len(float_prices):
        is_candidate = (
            np.abs(float_prices[index : index + stride] / float(anchor) - 1)
            >= float(move) - _FLOAT_TOLERANCE
        )
        if not is_candidate.any():
            index, stride = index + stride, 2 * stride
            continue
        index += int(is_candidate.argmax())
        price = prices[index].as_py()
        with localcontext(prec=_DECIMAL_PRECISION):
            is_crossing = abs(price - anchor) >= move * anchor
        if is_crossing:
            yield index, price
            anchor = price
        index, stride = index + 1, _INITIAL_STRIDE


def _walk(move: Decimal, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the rows that set an anchor, each with the previous anchor price.

    Input must be sorted by asset and delivery order.
    """
    anchor = None
    for batch in filter(len, batches):
        prices = batch["priceUsd"]
        float_prices = batch["rough"].to_numpy()
        is_first = batch["is_first"].to_numpy(zero_copy_only=False)
        prev_anchors: dict[int, Decimal | None] = {}
        for start, stop in pairwise(
            np.union1d(np.flatnonzero(is_first), [0, len(batch)])
        ):
            if is_first[start]:
                prev_anchors[start], anchor, start = (
                    None,
                    prices[start].as_py(),
                    start + 1,
                )
            for offset, price in find_threshold_crossings(
                prices[start:stop], float_prices[start:stop], anchor, move
            ):
                prev_anchors[start + offset], anchor = anchor, price
        anchor_rows = batch.select(_PASSTHROUGH_COLUMNS).take(
            pa.array(list(prev_anchors), pa.int64())
        )
        yield anchor_rows.append_column(
            "anchor_price", pa.array(prev_anchors.values(), prices.type)
        )


def _compute_anchor_rows(
    anchors: DataFrame, messages: DataFrame, move: Decimal
) -> DataFrame:
    """Return each asset's stored anchor or first row, then its alerts (non-null `anchor_price`)."""
    quotes = refine_messages(messages, ("id", "priceUsd")).filter(
        f"{HAS_KEY} AND {HAS_PRICE}"
    )
    deduplicated_df = keep_first(
        quotes.select(*anchors.columns), QUOTE_KEY, ["delivery"]
    )
    asset_window = Window.partitionBy("id").orderBy("delivery", "is_anchor")
    unbounded_window = asset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prev_max_timestamp = F.max("timestamp").over(
        asset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    out_of_order_error = raise_error(
        concat(lit("the topic's order went backwards for "), "id")
    )
    is_newer = (
        when(col("seen").isNull(), True)
        .when(col("is_anchor"), out_of_order_error)
        .otherwise(col("timestamp") > col("seen"))
    )
    sorted_df = (
        deduplicated_df.unionByName(
            anchors.withColumn("is_anchor", lit(True)), allowMissingColumns=True
        )
        .select(
            "*",
            prev_max_timestamp.alias("seen"),
            F.max("timestamp").over(unbounded_window).alias("newest"),
            last("delivery").over(unbounded_window).alias("reached"),
        )
        .filter(is_newer)
        .sortWithinPartitions("id", "delivery")
        .selectExpr(
            *_PASSTHROUGH_COLUMNS,
            "seen IS NULL AS is_first",
            "double(priceUsd) AS rough",
        )
    )
    schema = sorted_df.select(
        *_PASSTHROUGH_COLUMNS, lit(None).cast(AMOUNT_TYPE).alias("anchor_price")
    ).schema
    return sorted_df.mapInArrow(partial(_walk, move), schema)


class AlertLog:
    """A sink that consumes messages in topic order and records every alert in `alerts`.

    `anchors` has one row per asset: its anchor price, latest timestamp and topic position. An
    asset's first price is its initial anchor, and duplicate or late rows never trigger alerts. A
    batch that precedes an asset's stored position fails, because its alerts would be wrong.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, move: Decimal = ALERT_THRESHOLD
    ):
        key_ddl = build_schema_ddl(*QUOTE_KEY)
        price_ddl = f"priceUsd {AMOUNT_TYPE}, delivery {DELIVERY_TYPE}"
        alert_schema = f"{key_ddl}, anchor_price {AMOUNT_TYPE}, {price_ddl}"
        anchor_schema = f"{key_ddl}, {price_ddl}"
        self.alerts = AppendTable(spark, f"{output_dir}/alerts", alert_schema)
        self.anchors = OverwriteTable(spark, f"{output_dir}/anchors", anchor_schema)
        self._move = move

    def append(self, df: DataFrame, label: str) -> None:
        """Write a batch's alerts. Anchors are committed last, so a retry sees the same state."""
        if self.anchors.holds(label):
            return
        with cached(
            _compute_anchor_rows(self.anchors.read(), df, self._move)
        ) as anchor_rows:
            self.alerts.append(anchor_rows.filter("anchor_price IS NOT NULL"), label)
            updated_anchors = keep_last(anchor_rows, ["id"], ["timestamp"]).selectExpr(
                "id", "newest AS timestamp", "priceUsd", "reached AS delivery"
            )
            self.anchors.replace(updated_anchors, label)


def start_alerts(
    topic: Topic, output_dir: str, schedule: Schedule, move: Decimal = ALERT_THRESHOLD
) -> StreamingQuery:
    """Start a query that streams a topic, in order, into the `AlertLog` in `output_dir`."""
    batches = topic.in_order()
    alert_log = AlertLog(batches.stream.sparkSession, output_dir, move)
    return start_batches(batches, alert_log.append, schedule, spread_by="message_id")


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    move: Decimal = ALERT_THRESHOLD,
    work_dir: str | None = None,
) -> DataFrame:
    """Stream the topic in order, alerting on price changes of at least `move` (5% by default).

    An alert contains the asset, the snapshot time, the previous anchor price and the new price,
    which becomes the next anchor. Prices are compared exactly, and no alert is written twice.
    """
    output_dir = resolve_work_folder(spark, "stream_price_alerts", work_dir)
    start_alerts(
        retained_topic(spark, data_dir),
        output_dir,
        make_drain_schedule(output_dir),
        move,
    ).awaitTermination()
    return AlertLog(spark, output_dir).alerts.read().drop("delivery")
