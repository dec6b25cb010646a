"""Checks for what refinement silently discards: invalid messages, numbers and unknown keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    from_json,
    inline,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    octet_length,
    posexplode,
    reverse,
    size,
    substr,
    transform,
    when,
)

from tickloom.functions.numbers import parse_amount
from tickloom.functions.strict_json import (
    STRING_MAP_TYPE,
    is_json,
    tag_strings,
    get_tagged_type,
    parse_string_map,
    with_pushdown_barrier,
    decode_utf8,
)
from tickloom.functions.times import snapshot_time
from tickloom.plans.ingest.refine import flatten_snapshots, parse_messages
from tickloom.schema import AMOUNT_COLUMNS, ELEMENT_COLUMNS
from tickloom.sources.datasets import topic_messages
from tickloom.sources.tables import write_new_table
from tickloom.sources.workspace import cached, resolve_work_folder

_OUT_OF_RANGE = "time_out_of_range"
_ZERO_PATTERN = r"^\s*[+-]?(0+\.?0*|\.0+)([eE][+-]?\d+)?\s*\z"
_NUMBER_KINDS = ("missing", "unreadable", "true_zero", "rounded_to_zero", "kept")


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return messages that yield no rows or null timestamps, with `reason` and `size_bytes`.

    Valid messages are parsed once. Only invalid ones are inspected again to determine the reason.
    """
    payload = decode_utf8(col("value"))
    snapshot = col("snapshot")
    size_bytes = coalesce(octet_length("value"), lit(0)).cast("bigint")
    snapshot_error = (
        when(snapshot["data"].isNull(), "no_data")
        .when(size(snapshot["data"]) == 0, "empty_data")
        .when(col("timestamp").isNull(), "bad_timestamp")
        .when(snapshot_time(col("timestamp")).isNull(), _OUT_OF_RANGE)
    )
    reason = (
        when(snapshot.isNotNull(), snapshot_error)
        .when(size_bytes == 0, "empty")
        .when(~is_json(payload), "not_json")
        .when(~payload.rlike(r"^\s*\{"), "not_object")
        .otherwise("bad_data")
    )
    return (
        parse_messages(messages, ("id",))
        .select(
            *messages.columns, reason.alias("reason"), size_bytes.alias("size_bytes")
        )
        .filter("reason IS NOT NULL")
    )


def split_invalid_messages(invalid_df: DataFrame) -> dict[str, DataFrame]:
    """Split `find_invalid_messages` output into out-of-range timestamps and malformed messages."""
    is_out_of_range = col("reason") == _OUT_OF_RANGE
    return {
        "undatable": invalid_df.filter(is_out_of_range),
        "quarantine": invalid_df.filter(~is_out_of_range),
    }


def profile_numbers(messages: DataFrame) -> DataFrame:
    """Count, per amount field, the source values that become 0 (by cause) and those that do not."""
    elements = flatten_snapshots(parse_messages(messages, AMOUNT_COLUMNS))
    # Avoid `unpivot`: on Spark 4.1, the generated code for the subsequent parse fails to compile.
    field_value_pairs = arrays_zip(lit(list(AMOUNT_COLUMNS)), array(*AMOUNT_COLUMNS))
    unpivoted_df = elements.select(inline(field_value_pairs).alias("field", "text"))
    text, amount = col("text"), col("amount")
    category = (
        when(amount != 0, "kept")
        .when(text.isNull(), "missing")
        .when(text.rlike(_ZERO_PATTERN), "true_zero")
        .when(amount.isNull(), "unreadable")
        .otherwise("rounded_to_zero")
    )
    classified_df = unpivoted_df.withColumn("amount", parse_amount(text)).select(
        "field", category.alias("kind")
    )
    all_fields_df = messages.sparkSession.range(1).select(
        explode(lit(list(AMOUNT_COLUMNS))).alias("field")
    )
    return (
        classified_df.unionByName(all_fields_df, allowMissingColumns=True)
        .groupBy("field")
        .agg(*(count_if(col("kind") == name).alias(name) for name in _NUMBER_KINDS))
    )


def _deduplicate_object_keys(object_map: Column) -> Column:
    """Return the entries of a parsed JSON object, keeping the last occurrence of each key."""
    keys = map_keys(object_map)
    entries = map_entries(object_map)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return array_position(reverse(keys), entry["key"]) == size(keys) - index

    all_distinct = size(array_distinct(keys)) == size(keys)
    return when(all_distinct, entries).otherwise(F.filter(entries, is_last_occurrence))


def _parse_object_array(tagged_json: Column) -> Column:
    """Parse a JSON array into maps, null for non-objects. Only mixed arrays are parsed twice."""
    items = from_json(tagged_json, "array<string>")
    parsed_items = transform(items, lambda item: from_json(item, STRING_MAP_TYPE))
    return coalesce(
        from_json(tagged_json, f"array<{STRING_MAP_TYPE}>"), parsed_items, array()
    )


def profile_json_keys(messages: DataFrame) -> DataFrame:
    """Profile the keys and JSON types in messages and their elements, flagging declared keys."""
    message = with_pushdown_barrier(
        parse_string_map(tag_strings(decode_utf8(col("value"))))
    )
    data = map_from_entries(_deduplicate_object_keys(col("message")))["sdata"]
    objects = messages.select("received_at", message.alias("message")).select(
        "received_at",
        posexplode(concat(array("message"), _parse_object_array(data))).alias(
            "place", "object"
        ),
    )
    entries_df = objects.select(
        "received_at",
        when(col("place") == 0, "message").otherwise("element").alias("scope"),
        inline(_deduplicate_object_keys(col("object"))),
    )
    field = col("field")
    is_declared = when(col("scope") == "message", field.isin("data", "timestamp"))
    return (
        entries_df.groupBy(
            "scope",
            substr("key", lit(2)).alias("field"),
            get_tagged_type(col("value")).alias("json_type"),
        )
        .agg(
            count("*").alias("occurrences"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("declared", is_declared.otherwise(field.isin(*ELEMENT_COLUMNS)))
    )


def message_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine messages that refinement drops or cannot timestamp, with raw bytes and a reason.

    The reason is the first match among `empty`, `not_json`, `not_object`, `no_data`, `bad_data`
    (not an array of objects), `empty_data` and `bad_timestamp` (not a JSON integer). Only the last
    still yields rows. Messages are written to `quarantine` in the work folder. Those with a
    timestamp outside the years 1 to 9999, such as one in microseconds, go to `undatable` instead.
    """
    folder = resolve_work_folder(spark, "message_quarantine", work_dir)
    with cached(find_invalid_messages(topic_messages(spark, data_dir))) as invalid_df:
        tables = split_invalid_messages(invalid_df).items()
        written_tables = {
            name: write_new_table(df, f"{folder}/{name}") for name, df in tables
        }
    return written_tables["quarantine"].select("message_id", "reason", "size_bytes")


def number_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down zero amounts by cause: missing, unparseable, true zero or rounded to zero.

    Refinement stores all four as 0, so they can only be distinguished in the topic. Returns one row
    per amount field, whose five counts sum to the number of elements. Values that overflow count
    as `unreadable`.
    """
    return profile_numbers(topic_messages(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types observed in the source against the declared schema.

    Refinement ignores unknown keys, so a renamed field silently turns into zeros. Here it appears
    as a row with `declared` false, along with the times it was first and last received.
    """
    return profile_json_keys(topic_messages(spark, data_dir))
