"""Store compaction and retention. These jobs never delete or overwrite their input."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_date

from tickloom.functions.times import HOUR_SECONDS, day_literal, period_start
from tickloom.operators.picking import keep_last
from tickloom.operators.sizing import estimate_sizes
from tickloom.plans.page.selection import get_latest_day, select_days
from tickloom.plans.quotes import HAS_KEY
from tickloom.schema import (
    AUDIT_TYPES,
    QUOTE_COLUMNS,
    QUOTE_KEY,
    QUOTE_VALUE_COLUMNS,
    STORE_COLUMNS,
)
from tickloom.sources.datasets import stored_quotes
from tickloom.sources.sinks import QuoteStore
from tickloom.sources.tables import (
    COMPACTED_PREFIX,
    rebalance_by_day,
    with_day,
    write_new_history_table,
)
from tickloom.sources.workspace import resolve_work_folder

RECENT_DAYS = 7

_log = logging.getLogger(__name__)


def drop_duplicate_quotes(store: DataFrame) -> DataFrame:
    """Deduplicate on all quote columns, keeping the first stored row and a row count in `copies`.

    The single shuffle range-partitions by day and symbol, so the result is ready to write by day.
    """
    keys = ["day", "symbol", "timestamp", "id", "values"]

    def merge_duplicates(df: DataFrame) -> DataFrame:
        first_origin = F.min("origin").alias("origin")
        copy_count = F.sum("copies").alias("copies")
        return df.groupBy(*keys).agg(first_origin, copy_count)

    # Packing the amounts into a struct avoids decoding them during the sorts and the shuffle.
    packed_df = store.select(
        to_date("timestamp").alias("day"),
        "symbol",
        *QUOTE_KEY,
        struct(*(name for name in QUOTE_VALUE_COLUMNS if name not in keys)).alias(
            "values"
        ),
        struct("_id", *AUDIT_TYPES).alias("origin"),
        lit(1).alias("copies"),
    )
    sizes = estimate_sizes(store, QUOTE_KEY)
    deduplicated_df = merge_duplicates(
        sizes.by_range(sizes.reduced(packed_df, merge_duplicates), keys)
    )
    return deduplicated_df.select("*", "values.*", "origin.*").select(
        *STORE_COLUMNS, "copies"
    )


def compact_closed_days(store: QuoteStore, first_open_day: date) -> None:
    """Deduplicate the days before `first_open_day`, and compact all batches into one commit.

    Only days that were appended to or have closed since the last compaction are rewritten. The
    commit replaces them atomically, so an interrupted run loses no data and is safe to retry. The
    refinement stream must be paused during compaction, and then resumes from its checkpoint.
    """
    compaction_labels = [
        label
        for label in store.commits.by_label()
        if label.startswith(COMPACTED_PREFIX)
    ]
    previous_cutoff = (
        compaction_labels[-1].rpartition("before-")[2] if compaction_labels else ""
    )

    def is_newly_closed(partition: tuple) -> bool:
        return (
            partition[0] is not None
            and previous_cutoff <= partition[0] < first_open_day.isoformat()
        )

    def compact(df: DataFrame) -> DataFrame:
        is_closed = (col("day") < day_literal(first_open_day)).eqNullSafe(True)
        deduplicated_df = with_day(
            drop_duplicate_quotes(df.filter(is_closed)).drop("copies")
        )
        combined_df = deduplicated_df.unionByName(
            rebalance_by_day(df.filter(~is_closed))
        )
        return combined_df.sortWithinPartitions("day", "symbol", "timestamp")

    store.fold(compact, is_newly_closed, f"before-{first_open_day}")


def downsample_history(store: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Return the rows to retain, each labelled with its retention `tier`.

    Keeps all rows from the store's last `recent_days` (`recent`) and all with a null id or
    timestamp (`unkeyed`). The rest are downsampled to the last row per asset and clock hour
    (`hourly`). Only those older rows are shuffled.
    """
    cutoff = (get_latest_day(store) or date.max) - timedelta(days=recent_days - 1)
    keyed_df = store.filter(HAS_KEY)
    older_df = select_days(keyed_df, None, cutoff - timedelta(days=1)).select(
        *STORE_COLUMNS, period_start("timestamp", HOUR_SECONDS).alias("hour")
    )
    hourly_df = rebalance_by_day(
        keep_last(older_df, ["id", "hour"], ["timestamp", "_id"])
    )

    def with_tier(df: DataFrame, tier: str) -> DataFrame:
        return df.select(*STORE_COLUMNS, lit(tier).alias("tier"))

    return (
        with_tier(store.filter(f"NOT ({HAS_KEY})"), "unkeyed")
        .unionByName(with_tier(select_days(keyed_df, cutoff, None), "recent"))
        .unionByName(with_tier(hourly_df, "hourly"))
    )


def apply_retention(
    store: DataFrame, path: str, recent_days: int = RECENT_DAYS
) -> tuple[DataFrame, int]:
    """Write the downsampled store to a new path. Return its rows and the number of rows removed."""
    retained_df = write_new_history_table(downsample_history(store, recent_days), path)
    removed_count = store.count() - retained_df.count()
    _log.info("retention removed %d rows", removed_count)
    return retained_df, removed_count


def store_compact(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rewrite the store without the duplicates appended by restarts and retried batches.

    Rows are duplicates if they match on all thirteen quote columns, regardless of `_id` and audit
    columns. Corrections differ in a value, so all are kept. The new table, `quotes` in the work
    folder, is partitioned by day and sorted by symbol. It is a copy for reporting; use
    `compact_closed_days` for in-place compaction of a store that still receives appends.
    """
    path = f"{resolve_work_folder(spark, 'store_compact', work_dir)}/quotes"
    return write_new_history_table(
        drop_duplicate_quotes(stored_quotes(spark, data_dir)), path
    )


def store_retention(
    spark: SparkSession,
    data_dir: str,
    recent_days: int = RECENT_DAYS,
    work_dir: str | None = None,
) -> DataFrame:
    """Rewrite the store with recent days in full and older days at one row per asset and hour.

    The new table, `quotes` in the work folder, keeps all stored columns, and the number of rows
    removed is logged. Each returned row includes its retention `tier`: see `downsample_history`.
    """
    path = f"{resolve_work_folder(spark, 'store_retention', work_dir)}/quotes"
    retained_df, _ = apply_retention(stored_quotes(spark, data_dir), path, recent_days)
    return retained_df.select("_id", *QUOTE_COLUMNS, "tier")
