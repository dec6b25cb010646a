"""Check physical plans for scalability properties that query results alone cannot verify."""

import io
import re
from contextlib import redirect_stdout
from datetime import date

import pytest

from tickloom.jobs import JOBS
from tickloom.plans.ingest.refine import refine_messages
from tickloom.plans.page.ranking import rank_table
from tickloom.plans.page.selection import (
    select_listed_days,
    select_newest_snapshot,
    select_symbol,
)
from tickloom.plans.quotes import closes_of, quotes_of
from tickloom.sources.datasets import read_store, stored_quotes, repartition_small_scan
from tickloom.sources.tables import write_new_history_table
from tickloom.sources.topics import retained_topic

DAY = date(2025, 3, 22)


def get_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_plan_nodes(df) -> list[str]:
    """Return the physical plan's operator names, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", get_plan(df), re.MULTILINE)


def get_scanned_columns(df) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_plan(df))
    return set(re.findall(r"(\w+):", ",".join(schemas)))


@pytest.fixture
def store(spark, small_data):
    return stored_quotes(spark, small_data)


def test_refine_parses_each_message_once_without_shuffle(spark, small_data):
    refined_df = refine_messages(retained_topic(spark, small_data).read()).where(
        "priceUsd > 0"
    )
    assert set(get_plan_nodes(refined_df)) <= {
        "Scan",
        "ColumnarToRow",
        "Generate",
        "Filter",
        "Project",
    }
    assert get_plan(refined_df).count("from_json") == 1


def test_only_underpartitioned_input_is_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    parallel_df, single_partition_df = (
        spark.range(100, numPartitions=count) for count in (parallelism, 1)
    )
    assert repartition_small_scan(parallel_df, "id") is parallel_df
    assert (
        repartition_small_scan(single_partition_df, "id").rdd.getNumPartitions()
        == parallelism
    )


@pytest.mark.parametrize(
    "name, columns",
    [
        ("currency_convert", {"_id", "id", "symbol", "timestamp", "priceUsd"}),
        ("daily_returns", {"_id", "id", "timestamp", "priceUsd"}),
        ("price_repair", {"_id", "id", "timestamp", "priceUsd"}),
        ("quote_gaps", {"id", "timestamp"}),
        ("poll_health", {"response_id", "fetched_at", "status_code"}),
    ],
)
def test_job_prunes_unused_columns(spark, small_data, name, columns):
    assert get_scanned_columns(JOBS[name](spark, small_data)) == columns


def test_selections_prune_day_partitions(spark, store, tmp_path):
    write_new_history_table(store, f"{tmp_path}/store")
    partitioned_df = read_store(spark, f"{tmp_path}/store")
    for select in (
        lambda df: select_symbol(df, "VORL", DAY, DAY),
        lambda df: select_listed_days(df, [DAY]),
        select_newest_snapshot,
    ):
        assert re.search(
            r"PartitionFilters: \[.*day#\d+ >?= 2025", get_plan(select(partitioned_df))
        )
        assert select(partitioned_df).count() == select(store).count() > 0
    assert "EqualTo(symbol,VORL)" in get_plan(
        select_symbol(partitioned_df, "VORL", DAY, DAY)
    )


def test_rank_table_uses_top_k_instead_of_full_sort(store):
    assert "TakeOrderedAndProject" in get_plan_nodes(rank_table(store))
    assert "Sort" not in get_plan_nodes(rank_table(store))


@pytest.mark.parametrize("view", [quotes_of, closes_of])
def test_map_side_deduplication_precedes_single_shuffle(store, view):
    nodes = get_plan_nodes(view(store))
    assert nodes.count("Exchange") == 1
    assert nodes.index("WindowGroupLimit") < nodes.index("Exchange")


@pytest.mark.parametrize(
    "name",
    [
        "change_24h_check",
        "convert_asof",
        "cross_rates",
        "max_drawdown",
        "moving_average",
        "price_spikes",
        "request_kpis",
        "request_outcomes",
        "symbol_suggestions",
    ],
)
def test_plans_avoid_broadcast_cartesian_product_single_partition_and_python_udfs(
    spark, as_on_a_cluster, small_data, name
):
    plan = get_plan(JOBS[name](spark, small_data))
    assert not re.findall(
        "Broadcast|CartesianProduct|SinglePartition|Python|Pandas", plan
    )
