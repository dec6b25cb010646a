"""Parse, flatten and cast snapshot messages into typed quote rows.

A message is UTF-8 JSON of the form `{"data": [element, ...], "timestamp": epoch milliseconds}`. All
steps work on both batch and streaming DataFrames, require no shuffle and never fail on bad input.
"""

import getpass
import socket
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    is_valid_utf8,
    lit,
    posexplode,
    struct,
    when,
)

from tickloom.functions.numbers import parse_amount, parse_whole_number
from tickloom.functions.strict_json import (
    variant_to_long,
    parse_object,
    with_pushdown_barrier,
    quote_fractions,
    decode_utf8,
)
from tickloom.functions.times import snapshot_time, timestamp_literal, utc_now
from tickloom.schema import (
    AMOUNT_TYPE,
    AMOUNT_COLUMNS,
    ELEMENT_COLUMNS,
    EXPLORER_PLACEHOLDER,
)

# A row's source position in the topic. Higher values were delivered later.
DELIVERY_TYPE = "struct<message_id bigint, part_no int, element_no int>"


@dataclass(frozen=True)
class Audit:
    """Audit metadata shared by all rows of a load: who ran it and when it started."""

    actor: str = field(
        default_factory=lambda: f"{getpass.getuser()}@{socket.gethostname()}"
    )
    at: datetime = field(default_factory=utc_now)

    def stamp(self, df: DataFrame, *stages: str) -> DataFrame:
        """Add `<stage>By` and `<stage>At` audit columns for each stage."""
        values = {"By": lit(self.actor), "At": timestamp_literal(self.at)}
        return df.withColumns(
            {stage + suffix: values[suffix] for stage in stages for suffix in values}
        )


def parse_messages(
    messages: DataFrame, fields: Sequence[str] = ELEMENT_COLUMNS
) -> DataFrame:
    """Parse each message into a `snapshot` column and add its `timestamp` in epoch milliseconds.

    `snapshot` is null unless the value is a single complete JSON object whose `data`, if present,
    is an array of objects or nulls. `timestamp` is null unless it is a JSON integer. Keys are
    case-sensitive, and the parser skips element keys that are not in `fields`.
    """
    element_schema = ", ".join(f"{name} string" for name in fields)
    payload = col("value").cast("string")
    json_text = when(is_valid_utf8(payload), quote_fractions(payload))
    snapshot = parse_object(
        json_text, f"data array<struct<{element_schema}>>, timestamp variant"
    )
    parsed = messages.withColumn("snapshot", with_pushdown_barrier(snapshot))
    return parsed.withColumn("timestamp", variant_to_long(col("snapshot.timestamp")))


def extract_snapshot_millis(payload: Column) -> Column:
    """Extract `timestamp` from a payload that is a single JSON object, ignoring its `data`."""
    return variant_to_long(
        parse_object(decode_utf8(payload), "timestamp variant")["timestamp"]
    )


def flatten_snapshots(parsed: DataFrame) -> DataFrame:
    """Explode `parse_messages` output into one row per element, with string fields and `delivery`.

    A null element produces a row of nulls. Malformed messages and empty snapshots produce no rows.
    """
    elements = parsed.select(
        "*", posexplode("snapshot.data").alias("element_no", "element")
    )
    return elements.select(
        "element.*",
        "timestamp",
        struct("message_id", "part_no", "element_no").alias("delivery"),
        "received_at",
    )


def cast_to_store_types(flattened: DataFrame) -> DataFrame:
    """Cast the output of `flatten_snapshots` to the store's schema and apply defaults.

    Amounts are rounded to five decimal places, ranks are truncated to integers and timestamps to
    seconds. A missing, unparseable or overflowing amount becomes 0, so a stored 0 may mean
    "unknown" yet still count in the dashboard's averages. `number_loss_profile` reports how often
    this happens.
    """
    return flattened.select(
        *(_cast_column(name).alias(name) for name in flattened.columns)
    )


def refine_messages(
    messages: DataFrame, fields: Sequence[str] = ELEMENT_COLUMNS
) -> DataFrame:
    """Parse, flatten and cast messages to one row per element, reading only keys in `fields`."""
    return cast_to_store_types(flatten_snapshots(parse_messages(messages, fields)))


def _cast_column(name: str) -> Column:
    value = col(name)
    if name in AMOUNT_COLUMNS:
        return coalesce(parse_amount(value), lit(0).cast(AMOUNT_TYPE))
    if name == "rank":
        return parse_whole_number(value)
    if name == "explorer":
        return coalesce(value, lit(EXPLORER_PLACEHOLDER))
    if name == "timestamp":
        return snapshot_time(value)
    return value
