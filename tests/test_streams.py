"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

import json
import os
import random
from collections import Counter
from contextlib import contextmanager
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from tests import expected
from tests.building import (
    amount,
    at,
    make_message,
    make_quote,
    read_rows,
    make_response,
    make_snapshot,
    write_data,
    write_rows,
)
from tests.comparing import assert_rows_equal, assert_same_result, collect_rows, run_sql
from tests.expected import INVALID_JSON
from tickloom.jobs import JOBS
from tickloom.plans.ingest.refine import Audit
from tickloom.plans.page.build import READY, PageFolder, build_page
from tickloom.schema import QUOTE_COLUMNS, STORE_COLUMNS
from tickloom.sources.datasets import read_store
from tickloom.sources.folders import Folder
from tickloom.sources.sinks import ConnectorSink, QuoteStore
from tickloom.sources.topics import (
    KafkaTopic,
    ParquetTopic,
    TextTopic,
    to_kafka_records,
    from_kafka_records,
    retained_topic,
)
from tickloom.statements import load_statement
from tickloom.streaming import alerts, publish
from tickloom.streaming.refine import start_refining
from tickloom.streaming.runner import Schedule, make_drain_schedule


@contextmanager
def stopped_at_first_commit(after: bool):
    """Inject a failure into the enclosed job just before or just after its first commit."""
    original_rename = Folder.rename_to

    def fail_commit(folder, target):
        if after:
            original_rename(folder, target)
        raise OSError("planned stop")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "rename_to", fail_commit)
        with pytest.raises(StreamingQueryException, match="planned stop"):
            yield


@contextmanager
def captured_console(spark):
    """Capture JVM console output."""
    jvm = spark.sparkContext._jvm
    console = getattr(getattr(jvm.scala, "Console$"), "MODULE$")
    original_stream = console.out()
    output = jvm.java.io.ByteArrayOutputStream()
    console.setOutDirect(jvm.java.io.PrintStream(output))
    try:
        yield output
    finally:
        console.setOutDirect(original_stream)


def run_with_restarts(spark, name, source_dir, tables, tmp_path):
    """Run the job on three randomly ordered batches, injecting a failure in each of the first two."""
    input_dir = tmp_path / "data"
    work_dir = str(tmp_path / "work")
    rows_by_table = {table: read_rows(source_dir, table) for table in tables}
    for table in tables:
        random.Random(0).shuffle(rows_by_table[table])

    def run_batch(batch):
        for table in tables:
            write_rows(
                input_dir / f"{table}.parquet" / f"{batch}.parquet",
                table,
                rows_by_table[table][batch::3],
            )
        return JOBS[name](spark, str(input_dir), work_dir=work_dir)

    with stopped_at_first_commit(after=True):
        run_batch(0)
    with stopped_at_first_commit(after=False):
        run_batch(1)
    return run_batch(2)


def publish_message(topic_dir, message_id, *assets, time=at()):
    value = make_snapshot(time, *({"id": asset, "priceUsd": "1"} for asset in assets))
    write_rows(
        topic_dir / f"{message_id}.parquet",
        "topic_messages",
        [make_message(message_id, value)],
    )


def read_stored_ids(store):
    return sorted(row.id for row in store.read().collect())


@pytest.mark.parametrize(
    "name, tables",
    [
        ("stream_dedupe", ["topic_messages"]),
        ("stream_latest_quotes", ["topic_messages"]),
        ("stream_rank_board", ["topic_messages"]),
        ("stream_candles", ["topic_messages"]),
        ("stream_sliding_mean", ["topic_messages"]),
        ("stream_coverage_sessions", ["topic_messages"]),
        ("stream_convert", ["page_requests", "stored_quotes"]),
        ("feed_to_rank_report", ["feed_responses"]),
    ],
)
def test_restarts_and_out_of_order_input_do_not_change_result(
    spark, awkward_data, tmp_path, name, tables
):
    result_df = run_with_restarts(spark, name, awkward_data, tables, tmp_path)
    assert_same_result(result_df, run_sql(awkward_data, load_statement(name)))


def test_refine_stores_messages_exactly_once_across_restarts(spark, data_dir, tmp_path):
    store_df = run_with_restarts(
        spark, "stream_refine", data_dir, ["topic_messages"], tmp_path
    )
    stamped_df = store_df.filter("ingestBy = refinedBy AND ingestAt = refinedAt")
    assert_rows_equal(
        stamped_df.select(*QUOTE_COLUMNS), expected.select(data_dir, "FROM refined")
    )


def test_publish_sends_lines_exactly_once_across_restarts(
    spark, awkward_data, tmp_path
):
    published_df = run_with_restarts(
        spark, "publish_normalize", awkward_data, ["feed_responses"], tmp_path
    )
    assert_same_result(published_df, publish.publish_normalize(spark, awkward_data))


def test_invalid_messages_are_quarantined_exactly_once_across_restarts(
    spark, awkward_data, tmp_path
):
    quarantined_df = run_with_restarts(
        spark, "stream_quarantine", awkward_data, ["topic_messages"], tmp_path
    )
    assert_same_result(
        quarantined_df, run_sql(awkward_data, load_statement("message_quarantine"))
    )


def test_alerts_match_sequential_reference_implementation(spark, data_dir):
    assert_rows_equal(
        alerts.stream_price_alerts(spark, data_dir), expected.alerts(data_dir)
    )


def test_alerts_do_not_depend_on_arrow_batch_size(spark, set_conf, awkward_data):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    assert_rows_equal(
        alerts.stream_price_alerts(spark, awkward_data), expected.alerts(awkward_data)
    )


def test_alert_anchor_prices_persist_across_restarts(spark, awkward_data, tmp_path):
    topic = ParquetTopic(spark, tmp_path / "topic", {"maxFilesPerTrigger": "1"})
    messages_df = retained_topic(spark, awkward_data).read()
    for batch in range(3):
        topic.append(
            messages_df.filter(f"message_id div 900 = {batch}").repartition(3),
            f"part-{batch}",
        )

    def run_alerts():
        alerts.start_alerts(
            topic, str(tmp_path), make_drain_schedule(tmp_path)
        ).awaitTermination()

    for after_commit in (True, False):
        with stopped_at_first_commit(after_commit):
            run_alerts()
    run_alerts()
    table = alerts.AlertLog(spark, str(tmp_path)).alerts
    assert len(table.folder.find("commit=*")) == 3
    assert_rows_equal(table.read().drop("delivery"), expected.alerts(awkward_data))


def test_alerts_fail_on_out_of_order_message_ids(spark, tmp_path):
    publish_message(tmp_path / "topic_messages.parquet", 5, "a")
    alerts.stream_price_alerts(spark, str(tmp_path), work_dir=str(tmp_path))
    publish_message(tmp_path / "topic_messages.parquet", 4, "a")
    with pytest.raises(StreamingQueryException, match="went backwards for a"):
        alerts.stream_price_alerts(spark, str(tmp_path), work_dir=str(tmp_path))


def test_threshold_crossings_are_exact_beyond_double_precision():
    threshold_price = 105 * 10**28
    prices = pa.array(
        [amount(10**30)] * 200 + [amount(threshold_price - 1), amount(threshold_price)]
    )
    float_prices = np.array(prices.to_pylist(), float)
    crossings = alerts.find_threshold_crossings(
        prices, float_prices, amount(10**30), alerts.ALERT_THRESHOLD
    )
    assert list(crossings) == [(201, threshold_price)]


def test_published_messages_arrive_in_order_with_their_alerts(
    spark, sample_data, tmp_path
):
    rows = sorted(
        read_rows(sample_data, "feed_responses"), key=lambda row: row["response_id"]
    )
    for run, responses in enumerate([rows[:100], rows[100:]]):
        for part in range(2):
            path = tmp_path / "feed_responses.parquet" / f"{run}-{part}.parquet"
            write_rows(path, "feed_responses", responses[::-1][part::2])
        delivered_df = JOBS["publish_in_order"](spark, str(tmp_path), str(tmp_path))

    lines = sorted(
        line
        for line in expected.iter_response_lines(sample_data)
        if line[2] is not INVALID_JSON
    )
    messages = [
        make_message(position, json.dumps(line[2], default=str))
        for position, line in enumerate(lines, 1)
    ]
    alert_counts = Counter(
        expected.expected_alert_message_ids(
            write_data(tmp_path / "flat", topic_messages=messages)
        )
    )
    assert alert_counts
    assert_rows_equal(
        delivered_df,
        [
            (position, *line[:2], alert_counts[position])
            for position, line in enumerate(lines, 1)
        ],
    )


def test_text_topic_preserves_message_order(spark, tmp_path):
    topic = TextTopic(spark, tmp_path)
    for start in (0, 2500):
        ids_df = spark.range(start, start + 2500).repartition(4)
        topic.append(
            ids_df.selectExpr("id AS message_id", "string(id) AS value"),
            f"from-{start}",
        )
    values = topic.read().orderBy("message_id", "part_no").select("value").collect()
    assert [int(value) for (value,) in values] == list(range(5000))


def test_to_kafka_records_orders_batch_under_single_key(spark):
    ids_df = spark.range(200).repartition(4)
    messages_df = ids_df.selectExpr(
        "id div 2 AS message_id", "id % 2 AS part_no", "string(id) AS value"
    )
    records_df = to_kafka_records(messages_df, "key")
    assert records_df.rdd.getNumPartitions() == 1
    assert collect_rows(records_df) == [
        ("key", b"%d" % number) for number in range(200)
    ]


def test_starting_from_latest_skips_only_initial_backlog(spark, tmp_path):
    topic = ParquetTopic(spark, tmp_path / "topic")
    store = QuoteStore(spark, tmp_path / "store")
    for message_id, asset in enumerate(
        ["backlog", "during-first-stop", "during-second-stop"]
    ):
        publish_message(tmp_path / "topic", message_id, asset)
        start_refining(
            topic, store, make_drain_schedule(tmp_path), start="latest"
        ).awaitTermination()
    assert read_stored_ids(store) == ["during-first-stop", "during-second-stop"]
    with pytest.raises(ValueError, match="start must be"):
        start_refining(topic, store, make_drain_schedule(tmp_path), start="middle")


def test_new_checkpoint_appends_and_existing_checkpoint_adds_no_rows(spark, tmp_path):
    store = QuoteStore(spark, tmp_path / "store")
    for name in ("first", "second"):
        publish_message(tmp_path / name / "topic", 0, name)
    for name in ("first", "second", "first"):
        topic = ParquetTopic(spark, tmp_path / name / "topic")
        start_refining(
            topic, store, make_drain_schedule(tmp_path / name)
        ).awaitTermination()
    assert read_stored_ids(store) == ["first", "second"]


def test_running_stream_processes_messages_on_arrival(spark, tmp_path):
    topic = TextTopic(spark, tmp_path / "topic")
    store = QuoteStore(spark, tmp_path / "store")
    topic.create()
    audit = Audit("tester", at())
    query = start_refining(
        topic, store, Schedule(f"{tmp_path}/progress", 1), audit=audit
    )
    try:
        for asset in ("a", "b"):
            message_df = spark.createDataFrame(
                [(make_snapshot(at(), {"id": asset}),)], "value string"
            )
            topic.append(message_df, asset)
            query.processAllAvailable()
    finally:
        query.stop()
    result_df = store.read().select("id", "refinedBy", "refinedAt")
    assert_rows_equal(result_df, [("a", "tester", at()), ("b", "tester", at())])


@pytest.mark.parametrize("sink_format", ["json", "console"])
def test_connector_sink_supports_spark_formats(spark, tmp_path, sink_format):
    publish_message(tmp_path / "topic", 0, "first-asset", "second-asset")
    sink = ConnectorSink(
        sink_format, {"path": f"{tmp_path}/out", "ignoreNullFields": "false"}
    )
    with captured_console(spark) as output:
        query = start_refining(
            ParquetTopic(spark, tmp_path / "topic"), sink, make_drain_schedule(tmp_path)
        )
        query.awaitTermination()
    assert query.lastProgress["numInputRows"] >= 1 and "path" not in repr(sink)
    if sink_format == "json":
        written_df = spark.read.json(f"{tmp_path}/out")
        assert (written_df.count(), set(written_df.columns)) == (2, set(STORE_COLUMNS))
    else:
        assert all(
            text in output.toString()
            for text in ("first-asset", "second-asset", "1.00000")
        )


def test_page_is_identical_for_json_and_parquet_stores(spark, awkward_data, tmp_path):
    JOBS["connector_page"](spark, awkward_data, work_dir=f"{tmp_path}/json")
    JOBS["stream_refine"](spark, awkward_data, work_dir=f"{tmp_path}/parquet")
    json_page = PageFolder(spark, f"{tmp_path}/json/page").read()
    parquet_page = build_page(
        read_store(spark, f"{tmp_path}/parquet/quotes"), f"{tmp_path}/page"
    )
    assert json_page.status == READY
    for table in ("symbols", "header", "series", "ranking"):
        assert_same_result(getattr(json_page, table), getattr(parquet_page, table))


def test_converts_kafka_records_to_messages(spark):
    records_df = spark.sql(
        "SELECT 9L AS offset, 2 AS partition, "
        "TIMESTAMP '2025-03-20T00:00:00Z' AS timestamp, X'31' AS value"
    )
    assert collect_rows(from_kafka_records(records_df)) == [(9, 2, at(), b"1")]


def test_kafka_stream_passes_topic_starting_offsets_and_custom_options(spark):
    session = Mock()
    KafkaTopic(
        session, "quotes", "broker.example", {"maxOffsetsPerTrigger": "9"}
    ).stream("latest")
    format_call, options_call, load_call, *_ = session.readStream.mock_calls
    assert (format_call.args, load_call.kwargs) == (("kafka",), {"subscribe": "quotes"})
    assert options_call.kwargs == {
        "kafka.bootstrap.servers": "broker.example",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "9",
    }


def test_landed_json_files_are_published_in_arrival_order(spark, tmp_path):
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    # Synthetic files, one with a deliberately corrupted line.
    bodies = {"a.json": "[3]", "b.json": '{"a": 1}\r\n\noops\n2'}
    for age, (name, body) in enumerate(bodies.items()):
        (landing_dir / name).write_text(body)
        os.utime(landing_dir / name, (0, 1_800_000_000 - age))
    topic = publish.publish_landed(
        publish.stream_landed_files(spark, str(landing_dir)), str(tmp_path)
    )
    ordered_df = (
        topic.read().orderBy("message_id", "part_no").select("part_no", "value")
    )
    assert collect_rows(ordered_df) == [(1, b'{"a":1}'), (4, b"2"), (1, b"[3]")]


def test_late_row_merges_two_sessions_across_midnight(spark, tmp_path):
    for message_id, seconds in enumerate([-600, 600, 0]):
        publish_message(
            tmp_path / "topic_messages.parquet", message_id, "a", time=at(seconds)
        )
        sessions_df = JOBS["stream_coverage_sessions"](
            spark, str(tmp_path), work_dir=str(tmp_path)
        )
    assert_rows_equal(sessions_df, [("a", at(-600), at(600), 3)])


def test_pending_request_matches_first_quote_of_next_day(spark, tmp_path):
    request_times = {1: at(-7200), 2: at(-599.5)}
    requests = [
        {"request_id": request_id, "requested_at": time, "symbol": "A", "amount": 2.0}
        for request_id, time in request_times.items()
    ]
    write_rows(tmp_path / "page_requests.parquet", "page_requests", requests)

    def add_quote_and_convert(batch, quote):
        path = tmp_path / "stored_quotes.parquet" / f"{batch}.parquet"
        write_rows(path, "stored_quotes", [quote])
        conversions_df = JOBS["stream_convert"](
            spark, str(tmp_path), work_dir=str(tmp_path)
        )
        return conversions_df.select("request_id", "usd_value")

    assert_rows_equal(
        add_quote_and_convert(0, make_quote("a", at(-7200), 3)), [(1, 6.0), (2, None)]
    )
    assert_rows_equal(
        add_quote_and_convert(1, make_quote("a", at(0), 5)), [(1, 6.0), (2, 10.0)]
    )


def test_late_messages_are_routed_to_side_output(spark, awkward_data, tmp_path):
    JOBS["stream_sliding_mean"](spark, awkward_data, work_dir=str(tmp_path))
    late_messages_query = """SELECT message_id FROM snapshots
              WHERE origin = 'topic' AND epoch_ms(received_at) - millis // 1000 * 1000 > 3600000"""
    late_df = spark.read.parquet(f"{tmp_path}/late").select("message_id")
    assert_rows_equal(late_df, expected.select(awkward_data, late_messages_query))


def test_end_to_end_pipeline_is_idempotent(spark, tmp_path):
    body = make_snapshot(at(), {"id": "a", "rank": "2"}, {"id": "b", "rank": "1"})
    write_rows(
        tmp_path / "feed_responses.parquet", "feed_responses", [make_response(1, body)]
    )
    for _ in range(2):
        report_df = JOBS["feed_to_rank_report"](spark, str(tmp_path), str(tmp_path))
        assert_rows_equal(report_df.select("position", "id"), [(1, "b"), (2, "a")])
    assert ParquetTopic(spark, tmp_path / "published" / "topic").read().count() == 1
