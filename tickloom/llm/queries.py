"""Queries that run each operator on a full table in a data directory, using production settings.

Each query returns a report with one compact row per document, page or sequence. Texts and token
ids are reported as digests, so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    size,
    xxhash64,
)

from tickloom.llm import bpe
from tickloom.llm.corpus import in_fold, read_table
from tickloom.llm.decontamination import Benchmark
from tickloom.llm.expressions import null_to_empty
from tickloom.llm.language_model import train_language_model
from tickloom.llm.quality_classifier import fit_quality_model
from tickloom.llm.quality_rules import BASE_RULES, apply_rules
from tickloom.llm.sharding import document_size, write_shuffled_shards
from tickloom.llm.simhash import near_duplicate_groups
from tickloom.llm.toxicity import fit_toxicity_model
from tickloom.llm.training_order import read_sequences, write_training_shards
from tickloom.llm.url_filter import UrlRule, classify_urls
from tickloom.sources.workspace import resolve_work_folder

SHARDS = 24
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

# The fold held out from each model's training data, as (fold index, number of folds).
LANGUAGE_HOLD_OUT = 0, 10
QUALITY_HOLD_OUT = 1, 3
TOXICITY_HOLD_OUT = 0, 5


def shuffled_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write documents to shuffled shards of equal row count and return each one's shard and slot."""
    docs = read_table(spark, data_dir, "documents")
    sharded_df = write_shuffled_shards(
        docs, resolve_work_folder(spark, "shards", output), SHARDS
    )
    return sharded_df.select(
        "doc_id",
        document_size().alias("size"),
        crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def training_sequences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write documents as token sequences in training order and return one row per sequence."""
    docs = read_table(spark, data_dir, "documents")
    path = resolve_work_folder(spark, "sequences", output)
    write_training_shards(docs, path, bpe.get_tokenizer_path(BYTE_TOKENIZER))
    sequences = read_sequences(spark, path)
    return sequences.withColumn("ids_xxhash64", xxhash64("token_ids")).drop("token_ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_HOLD_OUT)
    model = train_language_model(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest `doc_id` in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text statistics and the quality rules it fails."""
    base_rules = lit([rule.name for rule in BASE_RULES])
    return apply_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def read_training_labels(
    spark: SparkSession, data_dir: str, hold_out: tuple[int, int]
) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_table(spark, data_dir, "labels").filter(~in_fold(*hold_out))


def _predictions(
    docs: DataFrame, score: Column, hold_out: tuple[int, int]
) -> DataFrame:
    scored_df = docs.select(
        "doc_id", in_fold(*hold_out).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 2/3 of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_training_labels(spark, data_dir, QUALITY_HOLD_OUT)
    )
    return _predictions(docs, model.score(), QUALITY_HOLD_OUT)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability using weak supervision and 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_training_labels(spark, data_dir, TOXICITY_HOLD_OUT)
    )
    return _predictions(docs, model.score(), TOXICITY_HOLD_OUT)


def token_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode documents, returning token counts and digests of the ids and decoded text."""
    return bpe.round_trip(docs, bpe.get_tokenizer_path(WORD_TOKENIZER)).select(
        "doc_id",
        expr("length(packed_ids) div 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return token_digests(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, by a direct rule match or through an alias."""
    classified_df = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "inherited_rule"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    benchmark = Benchmark(read_table(spark, data_dir, "benchmark"))
    return benchmark.find_in(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


QUERIES = (
    url_verdicts,
    quality_rule_verdicts,
    quality_scores,
    toxicity_scores,
    language_model_scores,
    simhash_groups,
    benchmark_overlap,
    bpe_round_trip,
    shuffled_shards,
    training_sequences,
)
