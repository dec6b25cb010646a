"""Tests for output tables and store maintenance jobs."""

import random
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    explode,
    input_file_name,
    lit,
    regexp_extract,
    when,
)

from tests.building import (
    amount,
    at,
    make_message,
    make_quote,
    make_snapshot,
    write_data,
)
from tests.comparing import assert_rows_equal, assert_same_result, collect_rows
from tests.expected import select
from tickloom.plans.store.audit import compute_control_totals, topic_store_reconcile
from tickloom.plans.store.candles import daily_candles_refresh
from tickloom.plans.store.merge import KeyedStore, store_merge
from tickloom.plans.store.upkeep import (
    apply_retention,
    drop_duplicate_quotes,
    store_compact,
)
from tickloom.sources.datasets import read_store, stored_quotes, topic_messages
from tickloom.sources.tables import (
    AppendTable,
    OverwriteTable,
    PartitionOverwriteTable,
    write_new_table,
)
from tickloom.sources.workspace import shared_folder, resolve_work_folder

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (3, 4, 5))
SCHEMA = "n int, day date"


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = AppendTable(spark, tmp_path, SCHEMA, ["day"])
    for n, day, label in [
        (1, MONDAY, "x_a"),
        (2, None, "a"),
        (3, MONDAY, "a"),
        (4, TUESDAY, "b"),
    ]:
        table.append(spark.createDataFrame([(n, day)], SCHEMA), label)
    assert_rows_equal(table.read(), [(1, MONDAY), (2, None), (4, TUESDAY)])
    assert_rows_equal(table.read([(None,), (TUESDAY,)]), [(2, None), (4, TUESDAY)])
    for label in ("../elsewhere", "*"):
        with pytest.raises(ValueError, match="label"):
            table.append(table.read(), label)


def test_failed_write_commits_no_rows(spark, tmp_path):
    table = AppendTable(spark, tmp_path, "id bigint")
    failing_df = spark.range(100).filter(
        assert_true(col("id") < 99, "planned failure").isNull()
    )
    with pytest.raises(Exception, match="planned failure"):
        table.append(failing_df, "load")
    assert table.read().isEmpty()
    table.append(spark.range(3), "load")
    assert table.read().count() == 3


def test_task_retries_do_not_duplicate_rows(spark, set_conf, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("planned failure")

    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    table = AppendTable(spark, tmp_path, "id bigint")
    table.append(
        spark.range(0, 200, 1, 2).mapInArrow(fail_on_first_attempt, "id bigint"), "load"
    )
    assert_rows_equal(table.read(), [(row_id,) for row_id in range(200)])


def test_replace_overwrites_only_written_and_specified_partitions(spark, tmp_path):
    table = PartitionOverwriteTable(spark, tmp_path, SCHEMA, ["day"])
    initial_df = spark.createDataFrame(
        [(1, MONDAY), (2, TUESDAY), (3, WEDNESDAY)], SCHEMA
    )
    table.replace(initial_df, "first")
    table.replace(
        spark.createDataFrame([(4, TUESDAY)], SCHEMA), "second", [(WEDNESDAY,)]
    )
    table.replace(initial_df, "first")
    assert_rows_equal(table.read(), [(1, MONDAY), (4, TUESDAY)])
    assert_rows_equal(table.read([(WEDNESDAY,)]), [])


def test_backlog_write_uses_all_tasks_and_splits_skewed_partition(spark, tmp_path):
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = PartitionOverwriteTable(spark, tmp_path, "id bigint, hour int", ["hour"])
    hour = when(col("id") % 2 == 0, 0).otherwise(col("id") % (6 * num_tasks))
    df = spark.range(600 * num_tasks).withColumn("hour", hour.cast("int"))
    table.replace(df, "backlog", parts=3 * num_tasks)
    assert_same_result(table.read(), df)

    task_id = regexp_extract(input_file_name(), r"part-(\d+)", 1)
    rows_per_task = [
        count for _, count in table.read().groupBy(task_id).count().collect()
    ]
    assert len(rows_per_task) == num_tasks and max(rows_per_task) < 1200
    assert len(table.read().inputFiles()) <= 4 * num_tasks


def test_writer_expires_only_its_own_old_versions(spark, tmp_path):
    OverwriteTable(spark, tmp_path, "id bigint").replace(spark.range(1), "earlier-run")
    table, reader = (OverwriteTable(spark, tmp_path, "id bigint") for _ in range(2))
    for version in range(15):
        table.replace(spark.range(version, version + 1, numPartitions=1), f"v{version}")
        if version in (0, 14):
            assert_rows_equal(reader.read(), [(version,)])
    assert_rows_equal(table.read(), [(14,)])
    retained_labels = [
        path.parent.name.split("_")[1] for path in sorted(tmp_path.glob("*/part=all"))
    ]
    assert retained_labels == [
        "earlier-run",
        *(f"v{version}" for version in range(3, 15)),
    ]


def test_expiring_old_partition_versions_does_not_affect_reads(spark, tmp_path):
    rng, latest_versions, partitions_written = random.Random(0), {}, 0
    table = PartitionOverwriteTable(spark, tmp_path, SCHEMA, ["day"])
    for version in range(18):
        days = [MONDAY, TUESDAY] if version == 0 else [rng.choice([TUESDAY, WEDNESDAY])]
        df = spark.range(1).select(
            lit(version).alias("n"), explode(lit(days)).alias("day")
        )
        table.replace(df, f"v{version}")
        latest_versions |= dict.fromkeys(days, version)
        partitions_written += len(days)
        assert_rows_equal(
            table.read(), [(n, day) for day, n in latest_versions.items()]
        )
    assert len(list(tmp_path.glob("*/day=*"))) < partitions_written


def test_control_totals_include_duplicates_and_null_keys(spark, tmp_path):
    rows = [
        make_quote("a", at(), 2),
        make_quote("a", at(), 2),
        make_quote(None, at(), 1),
        make_quote("a", None, 7),
    ]
    totals_df = compute_control_totals(
        stored_quotes(spark, write_data(tmp_path, stored_quotes=rows))
    )
    assert_rows_equal(totals_df, [(at(), 3, 1, amount(5)), (None, 1, 1, amount(7))])


def test_write_new_table_rejects_existing_path(spark, tmp_path):
    write_new_table(spark.range(1), f"{tmp_path}/table")
    with pytest.raises(AnalysisException, match="already exists"):
        write_new_table(spark.range(2), f"{tmp_path}/table")


def test_work_folder_uses_shared_folder_and_requires_config_on_cluster(spark):
    assert resolve_work_folder(spark, "job").startswith(shared_folder(spark) + "/job-")
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_merge_is_idempotent(spark, awkward_data, tmp_path):
    merged_rows = collect_rows(store_merge(spark, awkward_data, str(tmp_path)))
    assert {row[-1] for row in merged_rows} == {
        "inserted",
        "kept",
        "unchanged",
        "updated",
    }
    assert_rows_equal(store_merge(spark, awkward_data, str(tmp_path)), merged_rows)

    keyed_store = KeyedStore(spark, str(tmp_path))
    null_key_query = """FROM (SELECT * EXCLUDE (_id) FROM stored UNION ALL FROM refined)
                 WHERE id IS NULL OR timestamp IS NULL"""
    assert_rows_equal(keyed_store.unkeyed.read(), select(awkward_data, null_key_query))
    replay_message_id = col("message_id") + 1_000_000
    keyed_store.merge(
        topic_messages(spark, awkward_data).withColumn("message_id", replay_message_id)
    )
    assert_rows_equal(keyed_store.quotes.read().drop("replaced", "day"), merged_rows)


def test_compaction_accounts_for_every_row_and_is_idempotent(spark, awkward_data):
    compacted_df = store_compact(spark, awkward_data)
    assert (
        compacted_df.agg(F.sum("copies")).first()[0]
        == stored_quotes(spark, awkward_data).count()
    )
    assert_same_result(
        drop_duplicate_quotes(compacted_df).drop("copies"), compacted_df.drop("copies")
    )


def test_retention_reports_removed_count_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    store_df = stored_quotes(spark, awkward_data)
    retained_df, removed_count = apply_retention(store_df, f"{tmp_path}/once")
    assert 0 < removed_count == store_df.count() - retained_df.count()
    assert retained_df.columns == [*store_df.columns, "tier"]
    assert (
        apply_retention(read_store(spark, f"{tmp_path}/once"), f"{tmp_path}/twice")[1]
        == 0
    )


def test_candle_refresh_rewrites_only_affected_days_and_can_lower_high_price(
    spark, tmp_path
):
    early_ingest = {"ingestAt": at(days=-9)}
    rows = [
        make_quote("a", at(0, -3), 5, **early_ingest),
        make_quote("a", at(0, -2), 99, **early_ingest),
    ]
    data = write_data(tmp_path, stored_quotes=[*rows, make_quote("a", at(0, -2), 7)])
    for _ in range(2):
        candles_df = daily_candles_refresh(spark, data, work_dir=str(tmp_path))
        assert_rows_equal(
            candles_df.select("high_price", "quotes"), [(amount(5), 1), (amount(7), 1)]
        )
    [rewritten_partition] = tmp_path.glob("candles/*second-load*/day=*")
    assert rewritten_partition.name == "day=2025-03-18"


def test_reconciles_snapshots_at_calendar_boundaries(spark, tmp_path):
    times = [datetime(1, 1, 1), datetime(1582, 10, 10), datetime(9999, 12, 31)]
    data = write_data(
        tmp_path,
        stored_quotes=[make_quote("stored", time) for time in times],
        topic_messages=[
            make_message(n, make_snapshot(time, {"id": "sent"}))
            for n, time in enumerate(times)
        ],
    )
    assert_rows_equal(
        topic_store_reconcile(spark, data), [(time.date(), 0, 1, 1) for time in times]
    )
    assert_rows_equal(
        daily_candles_refresh(spark, data).select("day"), [(t.date(),) for t in times]
    )
