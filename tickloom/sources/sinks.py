"""Sinks for refined quotes: the Parquet store or any Spark connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, lpad, substring, to_date, zeroifnull

from tickloom.schema import REFINED_COLUMNS, STORE_SCHEMA
from tickloom.sources.loads import get_last_load_state, get_incremental_load
from tickloom.sources.tables import AppendTable, rebalance_by_day

_ADOPTED_LABEL = "adopted"


class Sink(Protocol):
    """A destination for batches of rows, such as a store, a topic or another table."""

    def append(self, df: DataFrame, label: str) -> None:
        """Append one batch. A retry passes the same rows with the same label."""


def _sortable_hex(value: Column, bits: int) -> Column:
    """Encode a signed integer as an order-preserving hex string. Nulls sort first."""
    sign_flipped = value.cast("bigint").bitwiseXOR(-(2 ** (bits - 1)))
    hex_digits = lpad(F.hex(zeroifnull(sign_flipped)), 16, "0")
    return substring(hex_digits, -(bits // 4), bits // 4)


def _delivery_id() -> Column:
    """Build a string ID that sorts like `delivery`: by message ID, part number, element number."""
    bit_widths = {"message_id": 64, "part_no": 32, "element_no": 32}
    hex_fields = [
        _sortable_hex(col("delivery")[name], bits) for name, bits in bit_widths.items()
    ]
    return concat(*hex_fields)


class QuoteStore(AppendTable):
    """The system of record: append-only, partitioned by day, each batch stored exactly once.

    Every row gets a unique `_id` that sorts by batch, then message, then position in the message.
    Reports rely on that order so that a correction supersedes the original row.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, f"{STORE_SCHEMA}, day date", ["day"])
        self._id_prefix: tuple[str | None, str] = None, ""

    def adopt(self, source_df: DataFrame) -> None:
        """Import another store's rows unchanged, exactly once. Later appends sort after them."""
        if load := get_incremental_load(source_df, "_id", self.commits, _ADOPTED_LABEL):
            # Clustering rows by asset makes later shuffles of the store compress much better.
            sorted_df = rebalance_by_day(load.rows).sortWithinPartitions(
                "day", "symbol", "timestamp"
            )
            super().append(sorted_df, load.label)

    def append(self, df: DataFrame, label: str) -> None:
        """Append refined, timestamped rows, which must include the `delivery` column."""
        cached_commit, prefix = self._id_prefix
        if (latest_commit := self.commits.newest()) is None and self.folder.find(
            "day=*"
        ):
            raise ValueError(
                f"{self.folder.path} is a plain copy; `adopt` it into a new store"
            )
        if cached_commit != latest_commit:
            prefix = get_last_load_state(self.commits, _ADOPTED_LABEL)[1] or ""
        row_id = concat(
            lit(f"{prefix}{self.commits.next_number():08X}"), _delivery_id()
        )
        super().append(
            df.withColumns({"_id": row_id, "day": to_date("timestamp")}), label
        )
        self._id_prefix = self.commits.newest(), prefix


@dataclass(frozen=True)
class ConnectorSink:
    """A sink that writes to a Spark data source format, such as `mongodb`, `jdbc` or `console`.

    Every row gets an `_id` that increases in topic order. Delivery is at-least-once, but a retried
    batch has the same IDs, so writes are idempotent if the target is keyed by `_id`.
    Options may contain credentials and are excluded from `repr`.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def append(self, df: DataFrame, label: str) -> None:
        """Write `_id` and the refined columns with the format's batch writer."""
        writer = df.select(_delivery_id().alias("_id"), *REFINED_COLUMNS).write
        writer.format(self.format).options(**self.options).mode("append").save()
