"""Helpers for comparing query results, ignoring row order."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ("stored_quotes", "topic_messages", "feed_responses", "page_requests")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-13)
    return actual == expected


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows in place of {len(expected_rows)}"


def assert_same_result(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    expected_columns = (
        expected.columns if isinstance(expected, DataFrame) else expected.column_names
    )
    assert actual.columns == expected_columns, f"{actual.columns} != {expected_columns}"
    assert_rows_equal(actual, collect_rows(expected))
