"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the previous stage's output and a data directory containing the `labels` and
`benchmark` tables. All stages except the last preserve the input columns. Null and empty texts
are dropped no later than the quality rules stage, and duplicate rows are dropped during
near-deduplication. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.corpus import read_table, staged
from tickloom.llm.decontamination import Benchmark
from tickloom.llm.quality_classifier import fit_quality_model
from tickloom.llm.quality_rules import filter_by_rules
from tickloom.llm.queries import QUALITY_HOLD_OUT, token_digests, read_training_labels
from tickloom.llm.simhash import drop_near_duplicates


def keep_likely_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality score of at least 0.5. Without labels, all are kept."""
    model = fit_quality_model(
        docs, read_training_labels(spark, sf_dir, QUALITY_HOLD_OUT)
    )
    return docs.filter(model.score() >= 0.5)


def keep_rule_abiding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules."""
    return filter_by_rules(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of benchmark text."""
    return Benchmark(read_table(spark, sf_dir, "benchmark")).remove_from(docs)


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return token_digests(docs)


STAGES = [
    ("quality_classifier", keep_likely_good),
    ("quality_rules", keep_rule_abiding),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("bpe_encoding", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
