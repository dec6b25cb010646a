"""Tests that task size stays bounded as the store grows and partitioning never affects results."""

import gzip
import re
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests.building import at, make_quote, write_data
from tests.comparing import assert_same_result, run_sql
from tests.test_plans import get_plan_nodes, get_plan
from tickloom.jobs import JOBS
from tickloom.operators import sizing
from tickloom.plans.assets import history
from tickloom.plans.ingest.republish import paginate_snapshots
from tickloom.plans.quality import values
from tickloom.plans.store.upkeep import compact_closed_days
from tickloom.sources.datasets import stored_quotes
from tickloom.sources.sinks import QuoteStore
from tickloom.statements import load_statement


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 20)


@pytest.fixture
def tasks(spark):
    return spark.sparkContext.defaultParallelism + 9


@pytest.fixture
def even_rows(tasks):
    """Return enough rows to fill exactly `tasks` tasks, in snapshots of five assets."""
    return [
        make_quote(
            f"a{n % 5}",
            at(n // 5 * 20_000),
            1 + n * n % 7,
            name=f"Name {n // 70}",
            rank=n % 3,
        )
        for n in range(20 * tasks)
    ]


@pytest.fixture
def skewed_data(tmp_path, even_rows):
    """Write skewed data: a heavily duplicated and corrected quote, a hot asset-day, and null keys."""
    duplicates = [make_quote("a1", at(), 50)] * 60 + [
        make_quote("a1", at(), 9),
        make_quote("a1", at(), 0),
    ]
    hot_key_rows = [make_quote("a2", at(300 * n), 8 - n // 30) for n in range(1, 60)]
    null_key_rows = [make_quote(None, None, n % 2) for n in range(30)]
    return write_data(
        tmp_path, stored_quotes=even_rows + duplicates + hot_key_rows + null_key_rows
    )


def test_only_groups_larger_than_a_task_are_pre_aggregated(spark):
    df = spark.range(100).selectExpr("if(id < 70, null, id % 3) AS key")
    sizes = sizing.estimate_sizes(df, ["key"])
    assert sizes.rows == 100
    assert sizes.reduced(df, lambda skewed_df: skewed_df.distinct()).count() == 31


def test_drawdown_partition_count_scales_with_row_count(
    spark, tmp_path, tasks, even_rows
):
    plan = get_plan(
        JOBS["max_drawdown"](spark, write_data(tmp_path, stored_quotes=even_rows))
    )
    assert set(re.findall(r"hashpartitioning\(.*timestamp.*, (\d+)\)", plan)) == {
        str(tasks)
    }


def test_drawdown_is_exact_on_skewed_data(spark, skewed_data):
    expected = run_sql(skewed_data, load_statement("max_drawdown"))
    assert_same_result(JOBS["max_drawdown"](spark, skewed_data), expected)


@pytest.mark.parametrize(
    "name, module", [("asset_history", history), ("frozen_prices", values)]
)
def test_run_detection_partition_count_scales_with_row_count(
    spark, tmp_path, monkeypatch, tasks, even_rows, name, module
):
    equal_runs = module.equal_runs
    monkeypatch.setattr(module, "equal_runs", spy := Mock(wraps=equal_runs))
    JOBS[name](spark, write_data(tmp_path, stored_quotes=even_rows))
    plan = get_plan(equal_runs(*spy.call_args.args))
    assert re.findall(r"hashpartitioning\(.*(?:timestamp|_day).*, (\d+)\)", plan) == [
        str(tasks)
    ]


@pytest.mark.parametrize("name", ["asset_history", "frozen_prices"])
def test_run_detection_is_exact_on_skewed_data(spark, skewed_data, name):
    expected = run_sql(skewed_data, load_statement(name))
    assert len(expected) > 0
    assert_same_result(JOBS[name](spark, skewed_data), expected)


def test_compaction_limits_rows_per_task(spark, tmp_path):
    rows = [make_quote(f"a{n % 5}", at(n)) for n in range(200)]
    JOBS["store_compact"](
        spark, write_data(tmp_path, stored_quotes=rows), work_dir=str(tmp_path)
    )
    rows_per_file = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("quotes/day=*/part-*")
    ]
    assert sum(rows_per_file) == 200 and max(rows_per_file) <= 25


def test_compaction_is_exact_on_skewed_data(spark, skewed_data):
    expected = run_sql(skewed_data, load_statement("store_compact"))
    assert_same_result(JOBS["store_compact"](spark, skewed_data), expected)


def test_imported_store_is_sorted_and_compacted_in_one_shuffle(
    spark, tmp_path, even_rows
):
    store = QuoteStore(spark, f"{tmp_path}/store")
    store.adopt(stored_quotes(spark, write_data(tmp_path, stored_quotes=even_rows)))
    file_tables = [
        pq.read_table(path) for path in tmp_path.glob("store/*/day=*/part-*")
    ]
    sort_keys = [("symbol", "ascending"), ("timestamp", "ascending")]
    assert file_tables and all(
        table == table.sort_by(sort_keys) for table in file_tables
    )

    store.fold = Mock()
    compact_closed_days(store, at(days=3).date())
    nodes = get_plan_nodes(store.fold.call_args.args[0](store.read()))
    assert (
        nodes.count("Exchange") == 2 and "Exchange" not in nodes[nodes.index("Union") :]
    )


def test_snapshots_are_paginated_and_sorted_in_one_shuffle(spark, tmp_path, even_rows):
    store_df = stored_quotes(spark, write_data(tmp_path, stored_quotes=even_rows))
    assert get_plan_nodes(paginate_snapshots(store_df)).count("Exchange") == 1


@pytest.mark.parametrize("crowd", [0, 250])
def test_republished_files_are_compressed_and_in_topic_order(
    spark, tmp_path, even_rows, crowd
):
    def republish(rows):
        data = write_data(tmp_path, stored_quotes=rows)
        pages_df = JOBS["snapshot_republish"](spark, data, work_dir=str(tmp_path))
        files = sorted(max(tmp_path.glob("topic/commit=*")).glob("part-*"))
        text = b"".join(gzip.decompress(path.read_bytes()) for path in files).decode()
        return sorted(pages_df.collect()), text.splitlines()

    rows = even_rows[::-1] + [make_quote(f"b{n}", at(1), rank=-n) for n in range(crowd)]
    pages, lines = republish(rows)
    assert lines == [page.value for page in pages]
    assert sum(page.element_count for page in pages) == len(rows)

    changed_times = [at(400_000), at(1), at(100_000)]
    pages, lines = republish(rows + [make_quote("c", time) for time in changed_times])
    assert lines == [page.value for page in pages if page.timestamp in changed_times]
