"""Tests for processing multiple groups per task, as happens on a large corpus."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from tests.comparing import assert_rows_equal, assert_same_result
from tests.llm.corpora import make_documents_df, reference_components, prose
from tickloom.llm import groups
from tickloom.llm.bpe import get_tokenizer_path
from tickloom.llm.queries import BYTE_TOKENIZER
from tickloom.llm.sharding import write_shuffled_shards
from tickloom.llm.simhash import find_near_duplicate_edges
from tickloom.llm.training_order import write_training_shards


@pytest.mark.parametrize(("max_tasks", "per_task"), [(1, 10), (3, 4), (10, 1)])
def test_each_group_is_processed_once_with_all_rows(
    spark, set_conf, monkeypatch, max_tasks, per_task
):
    def summarize_group(group_id, batches):
        ids = np.concatenate([batch["id"] for batch in batches])
        partition_id = TaskContext.get().partitionId()
        yield pa.record_batch(
            {"number": [group_id], "task": [partition_id], "ids": [np.sort(ids)]}
        )

    monkeypatch.setattr(groups, "MAX_TASKS", max_tasks)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = spark.range(100).filter("id % 10 != 5")
    schema = "number long, task long, ids array<long>"
    summary_df = groups.GroupPartitioner(10).map(
        df, col("id") % 10, summarize_group, schema
    )
    expected = [
        (n, n // per_task, list(range(n, 100, 10))) for n in range(10) if n != 5
    ]
    assert_rows_equal(summary_df, expected)


def test_shuffled_shards_are_independent_of_task_count(spark, tmp_path, monkeypatch):
    docs = make_documents_df(spark, ["text"] * 2000)
    expected = write_shuffled_shards(docs, f"{tmp_path}/many", 3, bucket_bytes=2000)
    monkeypatch.setattr(groups, "MAX_TASKS", 5)
    assert_same_result(
        write_shuffled_shards(docs, f"{tmp_path}/few", 3, bucket_bytes=2000), expected
    )


def test_training_shards_are_independent_of_task_count(spark, tmp_path, monkeypatch):
    docs = make_documents_df(spark, map(prose, range(5)))

    def write_and_read_shards(output_dir):
        write_training_shards(
            docs, str(output_dir), get_tokenizer_path(BYTE_TOKENIZER), 16, 9
        )
        return {file.name: file.read_bytes() for file in output_dir.glob("shard-*")}

    expected = write_and_read_shards(tmp_path / "many")
    monkeypatch.setattr(groups, "MAX_TASKS", 3)
    assert len(expected) > 9 and write_and_read_shards(tmp_path / "few") == expected


def test_finds_near_duplicates_with_multiple_groups_per_task(spark, monkeypatch):
    monkeypatch.setattr(groups, "MAX_TASKS", 3)
    base_fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 60).tolist()
    pairs = [
        (base, base ^ 0b111 << shift) for shift, base in enumerate(base_fingerprints)
    ]
    fingerprints = [value for pair in pairs for value in pair]
    edges = find_near_duplicate_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint long")
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, pairs
    )
