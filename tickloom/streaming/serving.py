"""Serving tables with the current market state, so the page avoids scanning the full history.

Rows keep their `delivery` as a tiebreaker, which makes merges idempotent and independent of batch
order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import PAGE_SIZE
from tickloom.operators.picking import ascending_nulls_last, keep_last, get_top_rows
from tickloom.plans.ingest.refine import DELIVERY_TYPE, refine_messages
from tickloom.plans.page.ranking import RANK_COLUMNS
from tickloom.plans.page.selection import select_newest_snapshot
from tickloom.plans.quotes import HAS_KEY
from tickloom.schema import ELEMENT_COLUMNS, build_schema_ddl
from tickloom.sources.tables import OverwriteTable
from tickloom.sources.topics import retained_topic
from tickloom.sources.workspace import resolve_work_folder
from tickloom.streaming.runner import Schedule, make_drain_schedule, start_batches


def latest_quotes_table(
    spark: SparkSession, folder: str, fields: Sequence[str] = ELEMENT_COLUMNS
) -> OverwriteTable:
    """Return the table with one row per asset, containing the given fields of its latest quote."""
    schema = f"{build_schema_ddl(*fields, 'timestamp')}, delivery {DELIVERY_TYPE}"
    return OverwriteTable(spark, f"{folder}/latest", schema)


def rank_board_table(spark: SparkSession, folder: str) -> OverwriteTable:
    """Return the table of the latest snapshot's top-ranked assets, numbered by `position`."""
    schema = f"position int, {build_schema_ddl('timestamp', *RANK_COLUMNS)}"
    return OverwriteTable(spark, f"{folder}/board", schema)


def _merge_latest(table: OverwriteTable, messages: DataFrame, label: str) -> None:
    fields = [name for name in table.schema.names if name in ELEMENT_COLUMNS]
    incoming = (
        refine_messages(messages, fields).filter(HAS_KEY).select(*table.schema.names)
    )
    candidates = table.read().unionByName(incoming)
    table.replace(keep_last(candidates, ["id"], ["timestamp", "delivery"]), label)


def start_latest_quotes(
    messages: DataFrame, folder: str, schedule: Schedule
) -> StreamingQuery:
    """Upsert each asset's latest quote into the `latest_quotes_table` under `folder`."""
    latest_quotes = latest_quotes_table(messages.sparkSession, folder)

    def upsert_batch(batch: DataFrame, label: str) -> None:
        _merge_latest(latest_quotes, batch, label)

    return start_batches(messages, upsert_batch, schedule, spread_by="message_id")


def start_rank_board(
    messages: DataFrame, folder: str, schedule: Schedule, size: int = PAGE_SIZE
) -> StreamingQuery:
    """Maintain the latest snapshot's top `size` assets in the `rank_board_table` under `folder`.

    A correction can drop an asset out of the top `size`, so lower-ranked candidates are stored too.
    """
    candidates = latest_quotes_table(
        messages.sparkSession, f"{folder}/contenders", RANK_COLUMNS
    )
    board = rank_board_table(messages.sparkSession, folder)

    def refresh_board(batch: DataFrame, label: str) -> None:
        _merge_latest(candidates, batch, label)
        snapshot = select_newest_snapshot(candidates.read())
        board.replace(
            get_top_rows(snapshot, ascending_nulls_last("rank", "id"), size), label
        )

    return start_batches(messages, refresh_board, schedule, spread_by="message_id")


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the topic into a serving table with each asset's current quote.

    Keeps the entire row with the latest timestamp per asset, breaking ties by last delivery. A
    late-arriving older snapshot never overwrites it, and assets no longer quoted are retained.
    """
    folder = resolve_work_folder(spark, "stream_latest_quotes", work_dir)
    messages = retained_topic(spark, data_dir).stream()
    start_latest_quotes(
        messages, folder, make_drain_schedule(folder)
    ).awaitTermination()
    return latest_quotes_table(spark, folder).read().drop("delivery")


def stream_rank_board(
    spark: SparkSession,
    data_dir: str,
    size: int = PAGE_SIZE,
    work_dir: str | None = None,
) -> DataFrame:
    """Stream the topic into a table of the latest snapshot's top `size` assets (100 by default).

    A snapshot may span several messages. Assets are deduplicated by keeping the last delivery, and
    ordered by rank (nulls last) and then by id.
    """
    folder = resolve_work_folder(spark, "stream_rank_board", work_dir)
    messages = retained_topic(spark, data_dir).stream()
    start_rank_board(
        messages, folder, make_drain_schedule(folder), size
    ).awaitTermination()
    return rank_board_table(spark, folder).read()
