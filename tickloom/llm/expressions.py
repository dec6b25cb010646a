"""Text column expressions shared across operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    split,
    transform,
    translate,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark would otherwise re-evaluate it for every element of an array that `body` iterates over.
    """
    return transform(array(value), lambda x: body(x))[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case only ASCII letters, so that results do not depend on the Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null gives an empty array."""
    return array_remove(split(null_to_empty(text), r"\s"), "")


def quoted(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Expand a struct into columns, replacing any of the same name. The struct is evaluated once."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, struct_expr)
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)
