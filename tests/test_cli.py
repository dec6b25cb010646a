"""Tests for the CLI, from ingesting raw feed responses to building the market page."""

import re
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.building import at, make_quote, write_rows
from tests.comparing import assert_rows_equal, assert_same_result
from tickloom.cli import main
from tickloom.jobs import JOBS
from tickloom.plans.page.build import PageFolder
from tickloom.streaming import publish
from tickloom.streaming.runner import Schedule


def test_pipeline_stages_run_end_to_end(spark, small_data, tmp_path, capsys):
    topic_args = f"--topic {tmp_path}/topic"
    for command in [
        f"publish --responses {small_data}/feed_responses.parquet --rejects {tmp_path}/rejects "
        f"{topic_args} --checkpoint {tmp_path}/published --drain",
        f"refine {topic_args} --store {tmp_path}/store --checkpoint {tmp_path}/refined --drain",
        f"backfill {topic_args} --store {tmp_path}/copy --actor tester",
        f"backfill {topic_args} --store {tmp_path}/copy --actor tester",
        f"refill {topic_args} --store {tmp_path}/copy",
        f"page --store {tmp_path}/store --output {tmp_path}/page --amount 2",
    ]:
        main(command.split())
    assert "refill: 0 rows\npage: ready" in capsys.readouterr().out
    store_df, backfill_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("store", "copy")
    )
    assert store_df.count() == backfill_df.filter("ingestBy = 'tester'").count() > 0


def test_alerts_are_independent_of_micro_batch_size(spark, sample_data, tmp_path):
    topic_args = f"--topic {tmp_path}/topic --drain"
    feed_args = (
        f"--responses {sample_data}/feed_responses.parquet --rejects {tmp_path}/rejects"
    )
    main(f"publish {feed_args} {topic_args} --checkpoint {tmp_path}/published".split())
    for name, option in {
        "whole": "",
        "single": "--topic-option maxFilesPerTrigger=1",
    }.items():
        output_args = (
            f"--output {tmp_path}/{name} --checkpoint {tmp_path}/{name}/progress"
        )
        main(f"follow alerts {topic_args} {option} {output_args}".split())
    per_file_df, all_files_df = (
        spark.read.parquet(str(path)) for path in sorted(tmp_path.glob("*/alerts"))
    )
    assert not all_files_df.isEmpty()
    assert_same_result(per_file_df.drop("commit"), all_files_df.drop("commit"))


def test_page_rerun_updates_output_to_latest_snapshot(spark, tmp_path):
    for price in (1, 2):
        write_rows(
            tmp_path / "store" / f"{price}.parquet",
            "stored_quotes",
            [make_quote("a", at(price), price)],
        )
        main(f"page --store {tmp_path}/store --output {tmp_path}/page".split())
        header_df = PageFolder(spark, f"{tmp_path}/page").read().header
        assert_rows_equal(header_df.select("current_price"), [(float(price),)])


def test_publish_trigger_interval_defaults_to_five_minutes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(publish, "start_batches", mock_start := Mock())
    main(f"publish --responses {tmp_path} --rejects r --topic t --checkpoint c".split())
    assert (
        mock_start.call_args.args[2] == Schedule("c") == Schedule("c", 300, drain=False)
    )


def test_follow_output_matches_batch_job_after_rerun(spark, awkward_data, tmp_path):
    command = (
        f"follow quarantine --topic {awkward_data}/topic_messages.parquet --output {tmp_path} "
        f"--checkpoint {tmp_path}/progress --drain"
    )
    for _ in range(2):
        main(command.split())
    expected_df = JOBS["message_quarantine"](spark, awkward_data)
    actual_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_same_result(actual_df.select(*expected_df.columns), expected_df)


def test_run_applies_job_options_and_rejects_unknown_ones(spark, small_data, tmp_path):
    main(
        f"run rank_report --data {small_data} --set size=3 --output {tmp_path}/out".split()
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3
    with pytest.raises(SystemExit, match="has no choice colour"):
        main(f"run rank_report --data {small_data} --set colour=red".split())


def test_run_exits_with_message_on_missing_input_or_existing_output(
    spark, small_data, tmp_path
):
    with pytest.raises(SystemExit, match="stored_quotes.parquet does not exist"):
        main(f"run day_select --data {tmp_path}".split())
    with pytest.raises(SystemExit, match="nothing is overwritten"):
        main(f"run day_select --data {small_data} --output {tmp_path}".split())


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_describe_prints_job_description_and_options(capsys):
    main(["describe", "currency_convert"])
    output = capsys.readouterr().out
    assert (
        "latest stored price" in output and "--set amount=...  (default: 2.5)" in output
    )


def test_docs_list_every_job():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert sorted(re.findall(r"^\| \[`(\w+)`\]", text, re.MULTILINE)) == sorted(JOBS)
