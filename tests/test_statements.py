"""Tests that each job with a reference SQL statement returns the same result as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal, collect_rows, run_sql
from tickloom.jobs import JOBS
from tickloom.statements import SQL_JOBS, load_statement

MAX_CONCURRENT_JOBS = 4


def kind_of(column: pa.DataType) -> str:
    """Return the type name, ignoring integer width. DuckDB returns integer sums as decimal(38, 0)."""
    if pa.types.is_list(column):
        return f"list of {kind_of(column.value_type)}"
    return (
        "integer"
        if pa.types.is_integer(column) or column == pa.decimal128(38)
        else str(column)
    )


@pytest.fixture(scope="module")
def runs(spark, request):
    """Yield futures for the selected tests' jobs, keyed by job name and dataset.

    Jobs run concurrently because a single job this small leaves most cores idle.
    """

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        (name, data): pool.submit(run_job, name, request.getfixturevalue(data))
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_reference_sql(runs, request, name, data):
    expected = run_sql(request.getfixturevalue(data), load_statement(name))
    result = runs[name, data].result()
    assert len(expected) > 0
    assert result.column_names == expected.column_names
    assert [*map(kind_of, result.schema.types)] == [
        *map(kind_of, expected.schema.types)
    ]
    assert_rows_equal(result, collect_rows(expected))


@pytest.mark.parametrize("data", ["empty_data"])
@pytest.mark.parametrize("name", JOBS)
def test_job_accepts_empty_tables(runs, name, data):
    rows = collect_rows(runs[name, data].result())
    if name == "number_loss_profile":
        assert [row[1:] for row in rows] == [(0, 0, 0, 0, 0)] * 7
    else:
        assert rows == []
