"""Strict `from_json` parsing: input is valid only if it is exactly one standard JSON value.

Spark stops reading after the first value, so `{"a":1} junk` would pass. Here the input is parsed as
the first element of a two-element array. The parser reaches the trailing sentinel only if the input
is one complete value, so validation needs no second pass. The sentinel is randomly generated so
that it cannot collide with the input.
"""

import json
import re
import secrets

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exists,
    explode,
    from_json,
    get,
    lit,
    pandas_udf,
    regexp_replace,
    schema_of_variant,
    size,
    substring,
    transform,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
)

STRING_MAP_TYPE = "map<string, string>"

_ITEMS, _FAULT, _SEAL_KEY = (
    f"{name}_{secrets.token_hex(8)}" for name in ("items", "fault", "end")
)
_SENTINEL = f'{{"{_SEAL_KEY}":true}}'
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _FAULT,
}

# Possessive quantifiers keep matching linear and avoid stack overflows on input of any length.
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_STRING = f'"{_STRING_BODY}"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NEXT_SPACE = rf'\G((?:{_STRING}|[^"\s]++)*+)\s++'
# Spark preserves the text of every integer except -0. A timestamp of -0 must still stay numeric.
_INTEGER = r'(?:"timestamp"\s*+:\s*+-0|(?!-0)-?\d++)(?![.eE])'
_NEXT_FRACTION = rf'\G((?:{_INTEGER}|{_STRING}|[^"\d-]++)*+)({_NUMBER})(?=\s*+[,}}\]])'
_ANY_FRACTION = r":\s*+(?:-0|-?\d++[.eE])"
_TOKEN = rf'{_STRING}|[{{}}\[\]]|[^\s,:{{}}\[\]"]++'


def decode_utf8(payload: Column) -> Column:
    """Decode a binary or string payload as UTF-8; null if invalid."""
    return try_validate_utf8(payload.cast("string"))


def _parse_with_sentinel(text: Column, item_type: str) -> Column:
    """Parse with a sentinel into a one-element array, so a lambda can reuse it without reparsing."""
    wrapped = concat(lit(f'{{"{_ITEMS}":['), text, lit(f",{_SENTINEL}]}}"))
    return array(
        from_json(
            wrapped, f"{_ITEMS} array<{item_type}>, {_FAULT} string", _JSON_OPTIONS
        )
    )


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one JSON value of any type. Never null."""

    def has_sentinel(parsed: Column) -> Column:
        items = parsed[_ITEMS]
        return (size(items) == 2) & (get(items, 1) == _SENTINEL)

    return coalesce(
        exists(_parse_with_sentinel(text, "string"), has_sentinel), lit(False)
    )


def _unwrap_if_valid(parsed: Column) -> Column:
    items = parsed[_ITEMS]
    has_sentinel = (size(items) == 2) & get(items, 1)[_SEAL_KEY].isNotNull()
    return when(parsed[_FAULT].isNull() & has_sentinel, get(items, 0))


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse into a struct with the given DDL fields; null unless the text is one matching object."""
    return transform(
        _parse_with_sentinel(text, f"struct<{fields_ddl}, {_SEAL_KEY} boolean>"),
        _unwrap_if_valid,
    )[0]


def parse_string_map(text: Column) -> Column:
    """Parse into a string-to-string map; null unless the text is exactly one JSON object."""
    return transform(_parse_with_sentinel(text, STRING_MAP_TYPE), _unwrap_if_valid)[0]


def with_pushdown_barrier(parse_expr: Column) -> Column:
    """Wrap an expression to block predicate pushdown without changing its value.

    Spark would otherwise inline the whole parse expression into every filter on its result.
    """
    return explode(array(parse_expr))


def variant_to_long(variant: Column) -> Column:
    """Extract a JSON integer that fits in 64 bits; null otherwise, including for quoted numbers."""
    return when(schema_of_variant(variant) == "BIGINT", variant.try_cast("bigint"))


def quote_fractions(text: Column) -> Column:
    """Quote -0 and unquoted numbers with a fraction or exponent to preserve their original text."""
    quoted = regexp_replace(text, _NEXT_FRACTION, '$1"$2"')
    return when(text.rlike(_ANY_FRACTION), quoted).otherwise(text)


def compact(text: Column) -> Column:
    """Minify valid JSON by removing whitespace between tokens, preserving every key and digit."""
    return regexp_replace(text, _NEXT_SPACE, "$1")


def is_regular_json(text: Column) -> Column:
    """Like `is_json`, but false for duplicate object keys or oversized input. Never null."""
    items = try_parse_json(concat(lit("["), text, lit(f",{_SENTINEL}]")))
    return try_variant_get(items, f"$[1].{_SEAL_KEY}", "boolean").isNotNull()


def _deduplicate_keys(text: str) -> str:
    stack: list[list[str]] = [[]]
    for token in re.findall(_TOKEN, text):
        if token in ("{", "["):
            stack.append([])
            continue
        if token == "]":
            token = f"[{','.join(stack.pop())}]"
        elif token == "}":
            items = stack.pop()
            last_by_key = {
                json.loads(key): f"{key}:{value}"
                for key, value in zip(items[::2], items[1::2])
            }
            token = f"{{{','.join(last_by_key.values())}}}"
        stack[-1].append(token)
    return stack[0][0]


def drop_duplicate_keys(text: Column) -> Column:
    """Like `compact`, but keep only the last value of each duplicate key. Runs as a pandas UDF."""

    @pandas_udf("string")
    def deduplicate_keys_udf(texts: pd.Series) -> pd.Series:
        return texts.map(_deduplicate_keys, na_action="ignore")

    return deduplicate_keys_udf(text)


def tag_strings(text: Column) -> Column:
    """Prefix every key and string value with `s`, so types can be recovered after parsing as text."""
    return regexp_replace(text, f'\\G([^"]*+)"({_STRING_BODY})"', '$1"s$2"')


def get_tagged_type(value: Column) -> Column:
    """Return the JSON type of a value that was parsed as text after `tag_strings`."""
    first_char = substring(value, 1, 1)
    return (
        when(value.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
