"""Tests that jobs rerun in the same work directory process only new data, with incremental I/O."""

from datetime import date, datetime
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests.building import (
    amount,
    at,
    make_message,
    make_quote,
    make_snapshot,
    write_data,
    write_rows,
)
from tests.comparing import assert_rows_equal, assert_same_result, collect_rows
from tickloom.cli import main
from tickloom.jobs import JOBS
from tickloom.operators.picking import keep_last
from tickloom.plans.ingest.backfill import load_messages
from tickloom.plans.ingest.refine import Audit, refine_messages
from tickloom.plans.quotes import quotes_of
from tickloom.schema import QUOTE_COLUMNS, QUOTE_KEY
from tickloom.sources import tables
from tickloom.sources.datasets import read_store, stored_quotes, topic_messages
from tickloom.sources.folders import Folder
from tickloom.sources.sinks import QuoteStore
from tickloom.sources.topics import TextTopic

ASSETS = ("a", "b", "c")


def make_price_message(message_id, time, price, assets=("a",)):
    elements = [
        {"id": asset, "symbol": asset, "priceUsd": str(price)} for asset in assets
    ]
    return make_message(message_id, make_snapshot(time, *elements), received_at=time)


def list_data_files(folder):
    return set(folder.rglob("part-*"))


@pytest.mark.parametrize(
    "name",
    ["store_merge", "daily_candles_refresh", "ingest_refine", "snapshot_republish"],
)
def test_rerun_applies_new_rows_and_corrections_idempotently(spark, tmp_path, name):
    def run_job(work_dir):
        result_df = JOBS[name](spark, data, work_dir=str(work_dir))
        if name != "snapshot_republish":
            return result_df
        delivered_df = refine_messages(TextTopic(spark, work_dir / "topic").read())
        return keep_last(delivered_df, QUOTE_KEY, ["delivery"]).select(*QUOTE_COLUMNS)

    early_ingest = {"ingestAt": at(days=-9)}
    quotes = [
        make_quote("a", at(), 1, **early_ingest),
        make_quote("b", at(), 1),
        make_quote("b", at(days=1), 1),
    ]
    messages = [make_price_message(9, at(), 2)]
    data = write_data(tmp_path, stored_quotes=quotes, topic_messages=messages)
    initial_rows = collect_rows(run_job(tmp_path / "work"))

    quotes += [
        make_quote("a", at(), 7),
        make_quote("b", at(), 50),
        make_quote("c", at(days=2), 3, **early_ingest),
    ]
    messages += [
        make_price_message(10, at(), 9),
        make_price_message(11, at(days=3), 4, ["new"]),
    ]
    write_data(tmp_path, stored_quotes=quotes, topic_messages=messages)
    full_load_df = run_job(tmp_path / "fresh")
    assert full_load_df.count() > len(initial_rows)
    assert_same_result(run_job(tmp_path / "work"), full_load_df)

    files = list_data_files(tmp_path / "work")
    assert_same_result(run_job(tmp_path / "work"), full_load_df)
    assert list_data_files(tmp_path / "work") == files


def test_rejects_new_input_below_high_water_mark(spark, tmp_path):
    data = write_data(tmp_path, topic_messages=[make_price_message(5, at(), 1)])
    JOBS["ingest_refine"](spark, data, work_dir=data)
    write_data(
        tmp_path,
        topic_messages=[make_price_message(5, at(), 1), make_price_message(4, at(), 1)],
    )
    with pytest.raises(ValueError, match="at or before message_id 5"):
        JOBS["ingest_refine"](spark, data, work_dir=data)


def test_refill_appends_missing_rows_after_existing_rows(spark, tmp_path):
    zero_fields = dict.fromkeys(
        ["supply", "maxSupply", "marketCapUsd", "volumeUsd24Hr", "vwap24Hr"], 0
    )
    message_fields = zero_fields | {
        "changePercent24Hr": 0,
        "rank": None,
        "symbol": "a",
        "name": None,
    }
    quotes = [make_quote("a", at(), 1, _id="f" * 24, **message_fields)]
    messages = [make_price_message(message_id, at(), 1) for message_id in range(3)]
    corrections = [make_price_message(4, at(), 3), make_price_message(3, at(), 2)]
    for new_messages, expected_prices in [
        ([], [1, 1]),
        ([], []),
        (corrections, [2, 3]),
    ]:
        data = write_data(
            tmp_path, stored_quotes=quotes, topic_messages=messages + new_messages
        )
        refilled_df = JOBS["store_refill"](spark, data, work_dir=data)
        assert sorted(row.priceUsd for row in refilled_df.collect()) == expected_prices

    store_df = read_store(spark, f"{data}/quotes").drop("day")
    assert [row.priceUsd for row in store_df.orderBy("_id").collect()] == [
        1,
        1,
        1,
        2,
        3,
    ]
    assert store_df.orderBy("_id").first() == stored_quotes(spark, data).first()


def test_refine_and_compact_can_alternate_on_same_store(spark, tmp_path, monkeypatch):
    def publish_and_refine(*messages):
        path = tmp_path / "topic" / f"{messages[0]['message_id']}.parquet"
        write_rows(path, "topic_messages", messages)
        main(
            f"refine --topic {tmp_path}/topic {store_option} --checkpoint {tmp_path}/done --drain".split()
        )

    def read_prices():
        rows = read_store(spark, f"{tmp_path}/store").orderBy("_id").collect()
        return [row.priceUsd for row in rows]

    store_option = f"--store {tmp_path}/store"
    publish_and_refine(
        *(make_price_message(n, at(days=n // 2), 1 + n // 2) for n in range(4)),
        make_message(4, '{"data":[{}]}'),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="planned stop"):
        patch.setattr(Folder, "rename_to", Mock(side_effect=OSError("planned stop")))
        main(f"compact {store_option} --before 2025-03-21".split())
    assert read_prices() == [1, 1, 2, 2, 0]

    main(f"compact {store_option} --before 2025-03-21".split())
    publish_and_refine(make_price_message(5, at(), 1), make_price_message(6, at(), 9))
    assert read_prices() == [1, 2, 2, 0, 1, 9]
    main(f"compact {store_option} --before 2025-03-22".split())
    assert read_prices() == [1, 2, 0, 9]
    quotes_df = quotes_of(read_store(spark, f"{tmp_path}/store"))
    assert_rows_equal(quotes_df, [("a", at(), amount(9)), ("a", at(days=1), amount(2))])


def test_fold_fails_on_concurrent_append_without_data_loss(spark, tmp_path):
    messages_df = topic_messages(
        spark, write_data(tmp_path, topic_messages=[make_price_message(1, at(), 1)])
    )
    store, concurrent_writer = (QuoteStore(spark, tmp_path / "store") for _ in range(2))
    load_messages(messages_df, concurrent_writer, Audit(), "before")

    def append_during_fold(df):
        load_messages(messages_df, concurrent_writer, Audit(), "meanwhile")
        return df

    with pytest.raises(OSError, match="appended to"):
        store.fold(append_during_fold, lambda partition: False, "all")
    assert store.read().count() == 2


def test_writer_caches_commit_listing(spark, tmp_path, monkeypatch):
    for commit_id in range(300):
        (
            tmp_path / f"store/commit={commit_id:010}_old-{commit_id}/day=2020-01-01"
        ).mkdir(parents=True)
    messages_df = topic_messages(
        spark, write_data(tmp_path, topic_messages=[make_price_message(1, at(), 1)])
    )
    store = QuoteStore(spark, tmp_path / "store")
    partitions = [(date(2025, 3, 20),)]
    assert store.read(partitions).isEmpty()

    listed_paths, original_find = [], Folder.find
    monkeypatch.setattr(
        Folder,
        "find",
        lambda folder, glob: listed_paths.append(folder.path)
        or original_find(folder, glob),
    )
    for label in ("first", "second", "first"):
        load_messages(messages_df, store, Audit(), label)
    assert store.read(partitions).count() == 2
    assert all("_attempt" in path for path in listed_paths)

    load_messages(
        messages_df, QuoteStore(spark, tmp_path / "store"), Audit(), "by-another-writer"
    )
    assert store.holds("by-another-writer") and store.read(partitions).count() == 3


@pytest.mark.parametrize(
    "name, most_rows",
    [
        ("stream_candles", 3),
        ("stream_sliding_mean", 24),
        ("stream_coverage_sessions", 6),
        ("stream_dedupe", 4),
        ("stream_convert", 16),
    ],
)
def test_small_batch_reads_and_writes_only_affected_hourly_partitions(
    spark, tmp_path, monkeypatch, name, most_rows
):
    def run_batch(start_id, times, assets):
        pairs = [(time, asset) for time in times for asset in assets]
        rows_by_table = {
            "topic_messages": [
                make_price_message(start_id + n, t, start_id, assets)
                for n, t in enumerate(times)
            ],
            "stored_quotes": [
                make_quote(asset, time, symbol=asset) for time, asset in pairs
            ],
            "page_requests": [
                {"request_id": start_id + n, "requested_at": time, "symbol": asset}
                for n, (time, asset) in enumerate(pairs)
            ],
        }
        for table, rows in rows_by_table.items():
            write_rows(
                tmp_path / f"{table}.parquet" / f"{start_id}.parquet", table, rows
            )
        JOBS[name](spark, str(tmp_path), work_dir=f"{tmp_path}/work")

    def count_rows(files):
        return sum(
            pq.read_metadata(str(file).removeprefix("file:")).num_rows for file in files
        )

    run_batch(1, [at(3600 * hour + 1800) for hour in range(30)], ASSETS)
    loaded_dfs = []
    original_load = tables._CommittedTable._load
    monkeypatch.setattr(
        tables._CommittedTable,
        "_load",
        lambda *args: loaded_dfs.append(original_load(*args)) or loaded_dfs[-1],
    )
    for start_id, time in {
        1000: at(3600 * 20 + 1860),
        2000: datetime(1970, 1, 1),
    }.items():
        loaded_dfs.clear()
        files_before = list_data_files(tmp_path / "work")
        run_batch(start_id, [time], ["a"])
        # Exclude the last read, which loads the full table as the job's result.
        assert sum(count_rows(df.inputFiles()) for df in loaded_dfs[:-1]) <= most_rows
        assert (
            0
            < count_rows(list_data_files(tmp_path / "work") - files_before)
            <= most_rows
        )
