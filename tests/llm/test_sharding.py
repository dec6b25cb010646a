import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import expr, input_file_name

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    make_documents_df,
    fail_first_task_attempt,
    make_df,
    read_texts,
    with_conflicting_columns,
)
from tickloom.llm.queries import SHARDS, shuffled_shards
from tickloom.llm.sharding import fisher_yates_permutation, write_shuffled_shards


def collect_ordered_ids(shards_df):
    return [row.doc_id for row in shards_df.orderBy("shard", "slot").collect()]


def test_documents_get_unique_contiguous_slots_in_balanced_shards(spark, corpus_dir):
    assignments = shuffled_shards(spark, corpus_dir).toArrow()
    encoded = {doc_id: text.encode() for doc_id, text in read_texts(corpus_dir).items()}
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded.items()
    ]
    assert_rows_equal(assignments.select(["doc_id", "size", "text_crc32"]), expected)

    shard_sizes = np.bincount(assignments["shard"], minlength=SHARDS)
    assert len(shard_sizes) == SHARDS and np.ptp(shard_sizes) <= 1
    expected_slots = [
        (shard, slot) for shard, size in enumerate(shard_sizes) for slot in range(size)
    ]
    assert_rows_equal(assignments.select(["shard", "slot"]), expected_slots)


def test_fisher_yates_permutations_are_uniform():
    counts = Counter(tuple(fisher_yates_permutation(4, seed)) for seed in range(12_000))
    assert (
        len(counts) == 24 and 420 < min(counts.values()) <= max(counts.values()) < 580
    )


def test_order_depends_on_seed_not_partitioning_or_retries(spark, tmp_path):
    docs = make_documents_df(spark, ["text"] * 2000)

    def write_and_collect_ids(df, seed, name):
        return collect_ordered_ids(
            write_shuffled_shards(df, f"{tmp_path}/{name}", 3, seed, bucket_bytes=3000)
        )

    baseline_ids = write_and_collect_ids(docs, 1, "first")
    assert (
        baseline_ids
        == write_and_collect_ids(docs.repartition(5), 1, "dealt")
        != write_and_collect_ids(docs, 2, "other")
    )
    assert baseline_ids == write_and_collect_ids(
        fail_first_task_attempt(docs), 1, "retried"
    )
    assert abs(np.corrcoef(baseline_ids, range(2000))[0, 1]) < 0.08
    for shard_dir in Path(tmp_path, "first").glob("shard=*"):
        slots_per_file = [
            pq.read_table(file)["slot"] for file in sorted(shard_dir.glob("part-*"))
        ]
        assert (np.diff(np.concatenate(slots_per_file)) == 1).all()


def test_heavily_duplicated_record_does_not_skew_buckets(spark, tmp_path):
    rows = (
        [(7, "copy")] * 9000 + [(None, f"{n:04}") for n in range(6000)] + [(8, "text")]
    )
    shards_df = write_shuffled_shards(
        make_df(spark, "documents", rows), f"{tmp_path}/s", 1, bucket_bytes=18_000
    )
    assert_rows_equal(shards_df.select("doc_id", "text"), rows)
    buckets = shards_df.groupBy(input_file_name()).count().collect()
    assert max(bucket["count"] for bucket in buckets) < 1700


def test_other_columns_are_written_unchanged(spark, tmp_path):
    docs = with_conflicting_columns(make_documents_df(spark, ["a"])).withColumn(
        "tags", expr("map('k', 1)")
    )
    output_row = write_shuffled_shards(docs, f"{tmp_path}/shards", 1).first().asDict()
    assert output_row == docs.first().asDict() | {"shard": 0, "slot": 0}
