"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import pytest

import corpus_pipeline
from tests.comparing import assert_same_result
from tests.llm.corpora import (
    BENCHMARK_ITEM,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tickloom.llm.corpus import read_table, staged

CLEAN_DOCS = {n: prose(n, 20 + n if n < 20 else 30 * n) for n in range(60)}
LOW_QUALITY_DOCS = {n: prose(n).replace(" ", "### ") for n in range(60, 80)}
DUPLICATE_AND_CONTAMINATED_DOCS = {
    100: CLEAN_DOCS[59],
    101: CLEAN_DOCS[58] + " more",
    102: f"{prose(102, 400)} {BENCHMARK_ITEM}",
}


@pytest.fixture(scope="module")
def planted_corpus(tmp_path_factory):
    texts = [
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_AND_CONTAMINATED_DOCS).items(),
        (30, CLEAN_DOCS[30]),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[(doc_id, text, "en", len(text)) for doc_id, text in texts],
        labels=[
            (doc_id, int(doc_id in CLEAN_DOCS))
            for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
        ],
        benchmark=[(0, BENCHMARK_ITEM)],
    )


def test_each_stage_removes_only_targeted_content(spark, planted_corpus):
    docs = with_conflicting_columns(read_table(spark, planted_corpus, "documents"))
    input_dtypes = docs.dtypes
    long_doc_ids = list(range(20, 60))
    expected_ids_by_stage = [
        [*CLEAN_DOCS, 30, *DUPLICATE_AND_CONTAMINATED_DOCS],
        [*long_doc_ids, 30, *DUPLICATE_AND_CONTAMINATED_DOCS],
        [*long_doc_ids, 102],
        [*long_doc_ids, 102],
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        docs = staged(stage(spark, docs, planted_corpus), name)
        rows = docs.collect()
        assert docs.dtypes == input_dtypes and sorted(
            row.doc_id for row in rows
        ) == sorted(expected_ids)

    expected_texts = CLEAN_DOCS | {102: f"{prose(102, 400)} \n"}
    assert all(
        (row.text, row.n_chars) == (expected_texts[row.doc_id], len(row.text))
        for row in rows
    )
    encoded_df = corpus_pipeline.encode_and_decode(spark, docs, planted_corpus)
    assert_same_result(corpus_pipeline.run(spark, planted_corpus), encoded_df)


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, prose(7)), (None, None)] * 2
    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    # Document 11 is not a duplicate of 9 because only ASCII letters are lowercased.
    assert sorted(str(row.doc_id) for row in result) == ["11", "12", "13", "9", "None"]


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
