"""Tests for publish, refine, backfill and republish, using synthetic valid and malformed messages."""

import json
from collections import Counter
from datetime import datetime

import pytest

from tests.building import (
    amount,
    at,
    make_message,
    make_quote,
    read_rows,
    make_response,
    make_snapshot,
    write_data,
)
from tests.comparing import assert_rows_equal, collect_rows
from tests.expected import INVALID_JSON, iter_response_lines, select, parse_strict_json
from tickloom.plans.ingest.backfill import ingest_flatten, ingest_refine, load_messages
from tickloom.plans.ingest.refine import Audit, refine_messages
from tickloom.plans.ingest.republish import snapshot_republish
from tickloom.plans.quality.messages import (
    message_quarantine,
    number_loss_profile,
    schema_drift,
)
from tickloom.plans.quotes import quotes_of
from tickloom.schema import MESSAGE_SCHEMA, QUOTE_COLUMNS
from tickloom.sources.datasets import read_store
from tickloom.sources.sinks import QuoteStore
from tickloom.sources.topics import TextTopic
from tickloom.streaming.end_to_end import feed_to_rank_report
from tickloom.streaming.publish import publish_normalize, rejects_table
from tickloom.streaming.quarantine import stream_quarantine


def write_messages(directory, *payloads):
    return write_data(
        directory, topic_messages=[make_message(*args) for args in enumerate(payloads)]
    )


def test_refine_fills_missing_values_with_defaults(spark, tmp_path):
    input_dir = write_messages(
        tmp_path,
        '{"data":[null],"timestamp":1670000000999}',
        '{"timestamp":"1",'
        '"data":[{"id":" a ","rank":2,"priceUsd":1.5,"Supply":"3","explorer":""}]}',
    )
    refined_df = ingest_refine(spark, input_dir)
    assert_rows_equal(
        refined_df.select("id", "rank", "priceUsd", "supply", "explorer", "timestamp"),
        [
            (
                None,
                None,
                amount(0),
                amount(0),
                "N/D",
                datetime(2022, 12, 2, 16, 53, 20),
            ),
            (" a ", 2, amount(1.5), amount(0), "", None),
        ],
    )


def test_unquoted_json_values_keep_original_text(spark, tmp_path):
    element = '{"id":true,"rank":7,"supply":1234567890123456789.123450,"priceUsd":-1E+3,"name":"\\u00e9"}'
    input_dir = write_messages(tmp_path, f'{{"data":[{element}]}}')
    flattened_df = ingest_flatten(spark, input_dir).select(
        "id", "rank", "supply", "priceUsd", "name"
    )
    assert_rows_equal(
        flattened_df, [("true", "7", "1234567890123456789.123450", "-1E+3", "é")]
    )
    refined_df = ingest_refine(spark, input_dir)
    assert_rows_equal(
        refined_df.select("supply"), [(amount("1234567890123456789.12345"),)]
    )


def test_backfill_is_idempotent(spark, small_data, tmp_path):
    first_run_rows = collect_rows(
        ingest_refine(spark, small_data, work_dir=str(tmp_path))
    )
    assert_rows_equal(
        ingest_refine(spark, small_data, work_dir=str(tmp_path)), first_run_rows
    )


def test_store_deduplicates_to_last_delivered_quote(spark, tmp_path):
    def make_payload(*prices):
        return make_snapshot(
            at(), *({"id": "a", "priceUsd": price} for price in prices)
        )

    messages = [
        make_message(5, make_payload("3", "4")),
        make_message(-1, make_payload("1")),
        make_message(2, make_payload("2")),
    ]
    ingest_refine(
        spark, write_data(tmp_path, topic_messages=messages), work_dir=str(tmp_path)
    )
    store_df = read_store(spark, f"{tmp_path}/quotes")
    assert [row.priceUsd for row in store_df.orderBy("_id").collect()] == [1, 2, 3, 4]
    assert_rows_equal(quotes_of(store_df), [("a", at(), amount(4))])


def test_publish_emits_valid_json_lines_and_records_rejects(spark, data_dir, tmp_path):
    lines = list(iter_response_lines(data_dir))
    expected = {}
    for response_id, line_no, content in lines:
        if content is not INVALID_JSON:
            fields = content if isinstance(content, dict) else {}
            timestamp = fields.get("timestamp")
            data = fields.get("data")
            expected[response_id, line_no] = (
                content,
                timestamp if type(timestamp) is int else None,
                len(data) if isinstance(data, list) else None,
            )
    published = collect_rows(publish_normalize(spark, data_dir, str(tmp_path)))
    assert len(published) == len(expected)
    assert {
        row[:2]: (parse_strict_json(row[2]), *row[3:]) for row in published
    } == expected

    status_codes = [row["status_code"] for row in read_rows(data_dir, "feed_responses")]
    rejects = rejects_table(spark, f"{tmp_path}/rejects").read().collect()
    assert Counter(row.reason for row in rejects) == {
        "failed_response": sum(code is None or code >= 400 for code in status_codes),
        "not_json": len(lines) - len(expected),
    }


def test_duplicate_json_key_uses_last_value(spark, tmp_path):
    payload = (
        '{"timestamp": 1, "data": [], "data": [{"id": 1, "id": "a"}], "timestamp": 2}'
    )
    input_dir = write_data(
        tmp_path,
        feed_responses=[make_response(1, payload)],
        topic_messages=[make_message(1, payload)],
    )
    [published] = publish_normalize(spark, input_dir).collect()
    assert published[2:] == ('{"timestamp":2,"data":[{"id":"a"}]}', 2, 1)
    assert_rows_equal(
        ingest_flatten(spark, input_dir).select("id", "timestamp"), [("a", 2)]
    )
    assert_rows_equal(
        schema_drift(spark, input_dir).select("field", "json_type", "occurrences"),
        [("timestamp", "number", 1), ("data", "array", 1), ("id", "string", 1)],
    )


def test_json_key_deduplication_preserves_rows_and_precision(spark, tmp_path):
    payload = r'{"data":5,"d\u0061ta":[{"id":"a","name":"}\",","supply":1.50E+400}],"timestamp":1000}'
    input_dir = write_data(
        tmp_path, feed_responses=[make_response(1, f"{payload}\n[1, 2]")]
    )
    expected_rows = [(payload.replace('"data":5,', ""),), ("[1,2]",)]
    assert_rows_equal(
        publish_normalize(spark, input_dir).select("value"), expected_rows
    )
    assert_rows_equal(feed_to_rank_report(spark, input_dir).select("id"), [("a",)])


def test_payload_cannot_spoof_parser_end_sentinel(spark, tmp_path):
    spoofed_payload = (
        '{"data":[{"id":"forged"}],"timestamp":1000},{"_sealed_end":true}]} junk'
    )
    valid_payload = '{"data":[{"id":"sound"}],"timestamp":1000,"_sealed_end":"x"}'
    input_dir = write_data(
        tmp_path,
        feed_responses=[
            make_response(0, spoofed_payload),
            make_response(1, valid_payload),
        ],
        topic_messages=[
            make_message(0, spoofed_payload),
            make_message(1, valid_payload),
        ],
    )
    assert_rows_equal(
        publish_normalize(spark, input_dir).select("value"), [(valid_payload,)]
    )
    assert_rows_equal(ingest_flatten(spark, input_dir).select("id"), [("sound",)])
    assert_rows_equal(
        message_quarantine(spark, input_dir).select("message_id", "reason"),
        [(0, "not_json")],
    )


def test_unquoted_negative_zero_keeps_sign(spark, tmp_path):
    input_dir = write_messages(
        tmp_path, '{"data":[{"supply":-0,"rank": -0 ,"id":-10}],"timestamp":-0}'
    )
    flattened_df = ingest_flatten(spark, input_dir).select(
        "supply", "rank", "id", "timestamp"
    )
    assert_rows_equal(flattened_df, [("-0", "-0", "-10", 0)])


@pytest.mark.parametrize("job", [message_quarantine, stream_quarantine])
def test_out_of_range_timestamps_are_reported_but_not_quarantined(spark, tmp_path, job):
    microsecond_payload = '{"data":[{}],"timestamp":1742428800000000}'
    input_dir = write_messages(tmp_path, make_snapshot(at(), {}), microsecond_payload)
    assert job(spark, input_dir, str(tmp_path)).isEmpty()
    out_of_range_df = spark.read.parquet(f"{tmp_path}/undatable").select(
        "message_id", "reason"
    )
    assert_rows_equal(out_of_range_df, [(1, "time_out_of_range")])


def test_row_ids_follow_message_part_order_regardless_of_input_order(spark, tmp_path):
    parts = [
        (1, n, at(), make_snapshot(at(), {"id": "a", "priceUsd": n}).encode())
        for n in (2, None, 1)
    ]
    store = QuoteStore(spark, str(tmp_path))
    load_messages(spark.createDataFrame(parts, MESSAGE_SCHEMA), store, Audit(), "load")
    assert [row.priceUsd for row in store.read().orderBy("_id").collect()] == [0, 1, 2]


def test_quarantine_preserves_original_bytes(spark, tmp_path):
    overflow_payload = b'{"data":[{}],"timestamp":9223372036854775808}'
    input_dir = write_messages(
        tmp_path, b"\xfe\xff", overflow_payload, make_snapshot(at(), {})
    )
    message_quarantine(spark, input_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "value", "reason"
    )
    assert_rows_equal(
        quarantined_df, [(b"\xfe\xff", "not_json"), (overflow_payload, "bad_timestamp")]
    )


def test_number_loss_profile_distinguishes_zero_from_underflow_at_any_exponent(
    spark, tmp_path
):
    raw_values = ["0e50", "-0.0", "1e-999", "0.0000049", "0.000005", "1e33", None]
    input_dir = write_messages(
        tmp_path, make_snapshot(at(), *({"supply": value} for value in raw_values))
    )
    profile_df = number_loss_profile(spark, input_dir)
    assert_rows_equal(
        profile_df.filter("field = 'supply'"), [("supply", 1, 1, 2, 2, 1)]
    )


def test_republished_messages_round_trip_to_stored_rows(spark, data_dir, tmp_path):
    deduplicated_sql = """SELECT * EXCLUDE (_id) FROM stored WHERE id IS NOT NULL AND timestamp IS NOT NULL
              QUALIFY _id = max(_id) OVER (PARTITION BY id, timestamp)"""
    pages_df = snapshot_republish(spark, data_dir, str(tmp_path))
    messages_df = TextTopic(spark, f"{tmp_path}/topic").read()
    assert_rows_equal(
        refine_messages(messages_df).select(*QUOTE_COLUMNS),
        select(data_dir, deduplicated_sql),
    )
    assert_rows_equal(
        messages_df.selectExpr("string(value)"), collect_rows(pages_df.select("value"))
    )

    paginated_sql = f"""
        SELECT timestamp, (place - 1) // 100 + 1 AS page_no, list(id ORDER BY place)
        FROM (SELECT *, row_number() OVER (PARTITION BY timestamp ORDER BY rank, id) AS place
              FROM ({deduplicated_sql}))
        GROUP BY timestamp, page_no
    """
    expected = {
        (timestamp, page_no): ids
        for timestamp, page_no, ids in select(data_dir, paginated_sql)
    }
    for timestamp, page_no, count, first_id, last_id, value in collect_rows(pages_df):
        ids = expected.pop((timestamp, page_no))
        assert [element["id"] for element in json.loads(value)["data"]] == ids
        assert (count, first_id, last_id) == (len(ids), ids[0], ids[-1])
    assert not expected


@pytest.mark.parametrize("ansi", [True, False])
def test_republished_amounts_use_fixed_point_with_five_decimals(
    spark, set_conf, tmp_path, ansi
):
    set_conf("spark.sql.ansi.enabled", ansi)
    quote = make_quote("a", at(), 0.00001, supply=0, maxSupply=10**30)
    input_dir = write_data(tmp_path, stored_quotes=[quote])
    [element] = json.loads(snapshot_republish(spark, input_dir).first().value)["data"]
    assert (element["priceUsd"], element["supply"]) == ("0.00001", "0.00000")
    assert element["maxSupply"] == f"{10**30}.00000"
