"""Upserts keyed by asset and timestamp: replays are idempotent and corrections overwrite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, struct, when

from tickloom.operators.picking import keep_last
from tickloom.plans.ingest.refine import refine_messages
from tickloom.plans.quotes import HAS_KEY
from tickloom.schema import (
    QUOTE_KEY,
    QUOTE_SCHEMA,
    QUOTE_VALUE_COLUMNS,
    build_schema_ddl,
)
from tickloom.sources.datasets import stored_quotes, topic_messages
from tickloom.sources.loads import (
    IncrementalLoad,
    is_after_last_load,
    get_incremental_load,
)
from tickloom.sources.tables import AppendTable, PartitionOverwriteTable, with_day
from tickloom.sources.workspace import cached, resolve_work_folder


def upsert(target_df: DataFrame, incoming_df: DataFrame, source: str) -> DataFrame:
    """Upsert rows from the source `store` or `topic`. Both inputs must have one row per key.

    The topic's row takes precedence, and `action` records how it compares with the store's. An
    updated key keeps the store's row in `replaced`, so the sources can be loaded in any order.
    """
    values = struct(*QUOTE_VALUE_COLUMNS)
    previous_action = col("action")
    by_source_df = target_df.select(
        *QUOTE_KEY,
        when(previous_action != "inserted", coalesce("replaced", values)).alias(
            "store"
        ),
        when(previous_action != "kept", values).alias("topic"),
    )
    joined_df = by_source_df.join(
        incoming_df.select(*QUOTE_KEY, values.alias("new")), list(QUOTE_KEY), "full"
    )
    store_values = col("store")
    topic_values = col("topic")
    action = (
        when(store_values.isNull(), "inserted")
        .when(topic_values.isNull(), "kept")
        .when(store_values == topic_values, "unchanged")
        .otherwise("updated")
    )
    merged_df = joined_df.withColumn(source, coalesce("new", source)).select(
        *QUOTE_KEY,
        coalesce(topic_values, store_values).alias("row"),
        action.alias("action"),
        when(store_values != topic_values, store_values).alias("replaced"),
    )
    return merged_df.select(*QUOTE_KEY, "row.*", "action", "replaced")


class KeyedStore:
    """A store with one row per id and timestamp in `quotes`, and null-key rows in `unkeyed`.

    Loads are incremental. Each reads and overwrites only the affected day partitions and commits
    atomically, so an interrupted load is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        replaced_ddl = f"replaced struct<{build_schema_ddl(*QUOTE_VALUE_COLUMNS)}>"
        schema = f"{QUOTE_SCHEMA}, action string, {replaced_ddl}, day date"
        self.quotes = PartitionOverwriteTable(
            spark, f"{folder}/quotes", schema, ["day"]
        )
        self.unkeyed = AppendTable(spark, f"{folder}/unkeyed", QUOTE_SCHEMA)

    def adopt(self, store: DataFrame) -> None:
        """Import an append-only store, keeping the last stored row per key."""
        if load := get_incremental_load(store, "_id", self.quotes.commits, "store"):
            self._take(load, "store", "_id", order="_id")

    def merge(self, messages: DataFrame) -> None:
        """Refine and upsert topic messages, keeping the latest delivery per key."""
        if load := get_incremental_load(
            messages, "message_id", self.quotes.commits, "topic"
        ):
            with cached(refine_messages(load.rows)) as refined_df:
                self._take(
                    IncrementalLoad(refined_df, load.label),
                    "topic",
                    "delivery.message_id",
                    order="delivery",
                )

    def _take(
        self, load: IncrementalLoad, source: str, offset_column: str, order: str
    ) -> None:
        # An interrupted load may already have appended some of these rows to `unkeyed`.
        is_new = is_after_last_load(col(offset_column), self.unkeyed.commits, source)
        self.unkeyed.append(load.rows.filter(is_new & ~expr(HAS_KEY)), load.label)
        keyed_df = with_day(load.rows.filter(HAS_KEY))
        target_df = self.quotes.read(self.quotes.parts_of(keyed_df))
        merged_df = upsert(target_df, keep_last(keyed_df, QUOTE_KEY, [order]), source)
        self.quotes.replace(with_day(merged_df), load.label)


def store_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the topic's quotes into a keyed copy of the store, and report each row's action.

    `action` is `inserted` for keys only in the topic and `kept` for keys only in the store. Matched
    keys are `unchanged` or `updated`; the incoming row takes precedence even with zeros or nulls.
    The input store is not modified. A rerun on the same folder loads new rows from either source.
    """
    keyed_store = KeyedStore(spark, resolve_work_folder(spark, "store_merge", work_dir))
    keyed_store.adopt(stored_quotes(spark, data_dir))
    keyed_store.merge(topic_messages(spark, data_dir))
    return keyed_store.quotes.read().drop("replaced", "day")
