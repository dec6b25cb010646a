"""Tests common to all queries: output schema, empty tables and duplicate rows."""

import pytest

from tests.llm.corpora import BENCHMARK_ITEM, prose, write_corpus
from tickloom.llm import queries
from tickloom.llm.__main__ import main

PREDICTION_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
EXPECTED_SCHEMAS = {
    queries.shuffled_shards: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,"
    "slot:bigint,grown_shard:int",
    queries.training_sequences: "slot:bigint,shard:int,byte_offset:bigint,sequence:bigint,"
    "n_tokens:int,ids_xxhash64:bigint",
    queries.language_model_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double",
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.quality_rule_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,"
    "n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean,"
    "failed_rules:string",
    queries.quality_scores: PREDICTION_SCHEMA,
    queries.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.toxicity_scores: PREDICTION_SCHEMA,
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string,"
    "inherited_rule:string",
    queries.benchmark_overlap: "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,"
    "items_sha256:string,contaminated:boolean",
}


@pytest.mark.parametrize("query", queries.QUERIES)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_corpus, query):
    result = query(spark, empty_corpus)
    assert result.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
    assert result.collect() == []


@pytest.mark.parametrize(
    "query", [q for q in EXPECTED_SCHEMAS if q is not queries.training_sequences]
)
def test_preserves_duplicate_rows_and_null_ids(spark, tmp_path, query):
    rows = [
        (1, prose(1)),
        (1, prose(1)),
        (1, BENCHMARK_ITEM),
        (None, prose(2)),
        (None, None),
        (None, None),
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=rows,
        labels=[(1, 1, 0), (1, 1, 0), (None, None, None)],
        benchmark=[(None, BENCHMARK_ITEM), (None, BENCHMARK_ITEM)],
        pages=[(page_id, text and "http://a.net/es/", text) for page_id, text in rows],
    )
    ids = [row[0] for row in query(spark, data_dir).collect()]
    assert (ids.count(1), ids.count(None)) == (3, 3)


def test_query_runs_from_cli(spark, small_data, tmp_path):
    output_args = f"--output {tmp_path}/shards --report {tmp_path}/report"
    main(f"shuffled_shards --data {small_data} {output_args}".split())
    paths = [
        f"{tmp_path}/shards",
        f"{tmp_path}/report",
        f"{small_data}/documents.parquet",
    ]
    assert len({spark.read.parquet(path).count() for path in paths}) == 1
