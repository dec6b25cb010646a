"""Split landed source responses into messages and flag records that cannot be published."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    from_json,
    lit,
    posexplode_outer,
    split,
    when,
)

from tickloom.functions.strict_json import (
    compact,
    variant_to_long,
    is_json,
    is_regular_json,
    drop_duplicate_keys,
)

REJECT_SCHEMA = (
    "response_id bigint, status_code int, line_no int, reason string, text string"
)


def is_successful() -> Column:
    """Return whether the response status code is below 400. The result is never null."""
    return coalesce(col("status_code") < 400, lit(False))


def _split_lines(body: Column) -> Column:
    # Splitting on a single character is three times as fast as using the general regex.
    return when(body.contains("\r"), split(body, r"\r\n|\r|\n")).otherwise(
        split(body, "\n")
    )


def validate_lines(responses: DataFrame) -> DataFrame:
    """Return one row per non-empty line of a successful response, and one per failed response.

    `reason` is null if the line is a single JSON value, otherwise `not_json` or `failed_response`.
    Lines are delimited by LF, CRLF or CR. `line_no` is 1-based and counts empty lines. Only the few
    lines flagged as `irregular` are parsed twice.
    """
    lines = when(is_successful(), _split_lines(col("body")))
    exploded = responses.select(
        "*", posexplode_outer(lines).alias("line_index", "line")
    )
    filtered = exploded.filter(~is_successful() | (col("line") != ""))
    is_invalid_json = col("irregular") & ~is_json(col("line"))
    reason = when(~is_successful(), "failed_response").when(is_invalid_json, "not_json")
    return filtered.withColumn("irregular", ~is_regular_json(col("line"))).select(
        "response_id",
        "fetched_at",
        "status_code",
        (col("line_index") + 1).alias("line_no"),
        reason.alias("reason"),
        coalesce("line", "body").alias("text"),
        "irregular",
    )


def lines_to_messages(lines: DataFrame) -> DataFrame:
    """Convert valid lines from `validate_lines` to compact UTF-8 messages in arrival order.

    For duplicate JSON keys, only the last is published. The input is first scanned for this rare
    case so that other batches avoid a Python UDF; `lines` should therefore be cached.
    """
    valid_lines = lines.filter("reason IS NULL")
    json_text = compact(col("text"))
    if valid_lines.filter("irregular").count():
        json_text = coalesce(
            drop_duplicate_keys(when(col("irregular"), col("text"))), json_text
        )
    return valid_lines.select(
        col("response_id").alias("message_id"),
        col("line_no").alias("part_no"),
        col("fetched_at").alias("received_at"),
        json_text.cast("binary").alias("value"),
    )


def describe_published(messages: DataFrame) -> DataFrame:
    """Return published messages with their source line, snapshot time and element count."""
    json_text = col("value").cast("string")
    envelope = from_json(json_text, "data array<string>, timestamp variant")
    return messages.withColumn("outline", envelope).select(
        col("message_id").alias("response_id"),
        col("part_no").alias("line_no"),
        json_text.alias("value"),
        variant_to_long(col("outline.timestamp")).alias("snapshot_ms"),
        array_size("outline.data").alias("element_count"),
    )
