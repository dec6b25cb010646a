"""Train a maximum-entropy language model on a full corpus and score documents with it.

Text is split on ASCII whitespace, ASCII letters are lowercased, and an end-of-text token is added.
Each word is predicted from n-gram and skip-gram features of the preceding words. Feature weights
live in a distributed table that grows with the corpus; each slice joins only the weights it needs.

These weights refine a small, broadcast class-based model that serves as the backoff for unseen
contexts. Its outputs are the most frequent words, plus classes that bucket the rest by their first
two bytes. Each class reserves mass for unseen words, so the distribution is properly normalized.

Counts for a bounded number of frequent tokens are also broadcast. The remaining counts are looked
up with a join, which avoids skew because the hot keys are all in the broadcast vocabulary.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    substring,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tickloom.llm import batches
from tickloom.llm.corpus import staged
from tickloom.llm.maxent import NUM_OUTPUTS, FactoredSoftmax, order_by_context
from tickloom.llm.packing import Columns
from tickloom.llm.weight_table import (
    BLOCK_SCHEMA,
    GRADIENT_DTYPES,
    WEIGHT_DTYPES,
    WeightTable,
    serialize_blocks,
    assign_slices,
    checkpoint_and_clean_shuffle,
)
from tickloom.llm.word_features import (
    LEAVES_PER_OUTPUT,
    WordFeatures,
    assign_leaves,
    compute_weight_updates,
    hash_words,
)

#: Additive smoothing constant applied to every token count.
SMOOTHING = 0.1

_SHARED_OUTPUTS = 512
_DEDICATED_OUTPUTS = NUM_OUTPUTS - _SHARED_OUTPUTS
# Outputs are clustered by their co-occurrence with this many of the most frequent tokens.
_LANDMARKS = 128
_PARTIAL_SCORES_SCHEMA = (
    "n_tokens long, log_counts double, log_context double, uncommon array<binary>"
)
# Each token adds up to 24 weights. Sized so a shard, and a slice with its weights, fit in memory.
_SHARD_TOKENS = 200_000
_SLICE_WAYS = 4


def tokenize_texts(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return tokens and per-text offsets. The empty string, never a word, marks end of text."""
    words = batches.split_words(texts, batches.WHITE_SPACE)
    data, byte_offsets = batches.flatten_strings(words.values)
    byte_offsets = np.insert(
        byte_offsets, words.bounds[1:], byte_offsets[words.bounds[1:]]
    )
    return batches.to_binary_array(data, byte_offsets), words.bounds + np.arange(
        len(words.bounds)
    )


def _hash_to_shared_outputs(tokens: pa.Array) -> np.ndarray:
    data, offsets = batches.flatten_strings(tokens)
    byte_values = np.frombuffer(data + b"\0\0", np.uint8)
    lengths = np.diff(offsets)
    first, second = (
        np.where(lengths > i, byte_values[offsets[:-1] + i], 0) for i in (0, 1)
    )
    hashes = batches.splitmix64(first.astype(np.int64) << 8 | second)
    return _DEDICATED_OUTPUTS + (hashes % _SHARED_OUTPUTS).astype(np.int64)


@dataclass(frozen=True)
class _Vocabulary:
    """Frequent tokens in descending count order. The first `own` have dedicated outputs.

    `places` maps each output to its index in the softmax.
    """

    tokens: pa.BinaryArray
    counts: np.ndarray
    own: int
    places: np.ndarray

    def own_outputs_only(self) -> "_Vocabulary":
        tokens = pa.concat_arrays([self.tokens[: self.own]])
        return replace(self, tokens=tokens, counts=self.counts[: self.own])

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's rank (the vocabulary size if not found) and output index."""
        ranks = batches.lookup_vocabulary_indices(self.tokens, tokens)
        is_shared = ranks >= self.own
        outputs = ranks.copy()
        outputs[is_shared] = _hash_to_shared_outputs(tokens.filter(is_shared))
        return ranks, self.places[outputs]

    def outputs_in(
        self, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches.split_text_batches(record_batches):
            tokens, offsets = tokenize_texts(batch["text"])
            yield self.look_up(tokens)[1], offsets

    def features_in(self, table: pa.Table) -> WordFeatures:
        tokens, offsets = tokenize_texts(table["text"].combine_chunks())
        ranks, outputs = self.look_up(tokens)
        return WordFeatures(hash_words(tokens), outputs, ranks >= self.own, offsets)

    def needed_rows(self, table: pa.Table) -> np.ndarray:
        return self.features_in(table).needed_rows()


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. `counts` holds every training `token` and its `count`."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    vocabulary: _Vocabulary
    leaf_masses: np.ndarray
    softmax: FactoredSoftmax
    weights: WeightTable

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each document.

        `score` is the text's log10 probability under the model; `base_score` uses smoothed unigram
        counts only. `n_known` counts the tokens seen in training. Null or empty text has only the
        end-of-text token. Rows with null or duplicate IDs are scored like any other.
        """
        components = self.vocabulary, self.leaf_masses, self.softmax
        model_bc = batches.broadcast_model(docs.sparkSession, components)
        output_vocabulary = self.vocabulary.own_outputs_only()

        def compute_partial_scores(table: pa.Table, weights: Columns) -> pa.Table:
            vocabulary, leaf_masses, softmax = model_bc.value
            tokens, offsets = tokenize_texts(table["text"].combine_chunks())
            ranks = batches.lookup_vocabulary_indices(vocabulary.tokens, tokens)
            rare_indices = np.flatnonzero(ranks == len(vocabulary.tokens))
            log_counts = np.log10(np.append(vocabulary.counts + SMOOTHING, 1))[ranks]
            log_context = output_vocabulary.features_in(table).log10_per_count(
                softmax, leaf_masses, weights
            )
            scores = batches.to_struct_array(
                doc_id=table["doc_id"].combine_chunks(),
                n_tokens=np.diff(offsets),
                log_counts=batches.segment_sums(log_counts, offsets),
                log_context=batches.segment_sums(log_context, offsets),
                uncommon=batches.to_list_array(
                    tokens.take(rare_indices), np.searchsorted(rare_indices, offsets)
                ),
            )
            return pa.Table.from_struct_array(scores)

        sliced_docs = assign_slices(docs.select("doc_id", "text"), _SLICE_WAYS)
        schema = StructType(
            [sliced_docs.schema["doc_id"], *StructType.fromDDL(_PARTIAL_SCORES_SCHEMA)]
        )

        def score_batch(batch_index: int) -> DataFrame:
            batch = sliced_docs.filter(col("slice") % _SLICE_WAYS == batch_index)
            batch_scores = self.weights.map(
                batch, output_vocabulary.needed_rows, compute_partial_scores, schema
            )
            row_id = monotonically_increasing_id() * _SLICE_WAYS + batch_index
            return checkpoint_and_clean_shuffle(batch_scores.withColumn("row", row_id))

        # Score batches sequentially so only one batch's weights are shuffled at a time.
        partial_scores = reduce(DataFrame.union, map(score_batch, range(_SLICE_WAYS)))
        rare_token_scores = (
            partial_scores.select("row", explode("uncommon").alias("token"))
            .join(self.counts, "token", "left")
            .groupBy("row")
            .agg(
                F.sum(log10(zeroifnull("count") + SMOOTHING)).alias("log_rest"),
                count_if(col("count").isNull()).alias("n_unseen"),
            )
        )
        log_counts = col("log_counts") + zeroifnull("log_rest")
        log_total = math.log10(
            self.train_tokens + SMOOTHING * (self.distinct_tokens + 1)
        )
        return partial_scores.join(rare_token_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - zeroifnull("n_unseen")).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + col("log_context")).alias("score"),
        )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            tokens = [
                tokenize_texts(chunk["text"])[0]
                for chunk in batches.split_text_batches([batch])
            ]
            batch_counts = pc.value_counts(pa.chunked_array(tokens, pa.binary()))
            yield pa.record_batch(batch_counts.flatten(), names=["token", "count"])

    partial_counts = texts.mapInArrow(count_partition, "token binary, count long")
    return staged(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        "token-counts",
    )


def _build_vocabulary(counts: DataFrame, max_size: int) -> tuple[_Vocabulary, int, int]:
    """Return the vocabulary, the total token count and the distinct token count.

    The vocabulary uses the lowest frequency cutoff that keeps at most `max_size` tokens.
    """
    histogram = (
        counts.groupBy("count")
        .agg(count("*"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    frequencies, bin_sizes = (column.to_numpy() for column in histogram.columns)
    cutoff = int(frequencies[np.cumsum(bin_sizes) > max_size].max(initial=0))
    frequent_tokens = counts.filter(col("count") > cutoff).toArrow()
    frequent_tokens = frequent_tokens.sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    vocabulary = _Vocabulary(
        tokens=frequent_tokens["token"].combine_chunks(),
        counts=frequent_tokens["count"].to_numpy(),
        own=int(bin_sizes[np.cumsum(bin_sizes) <= _DEDICATED_OUTPUTS].sum()),
        places=np.arange(NUM_OUTPUTS, dtype=np.uint32),
    )
    return vocabulary, int(frequencies @ bin_sizes), int(bin_sizes.sum())


def _output_masses(counts: DataFrame, vocabulary: _Vocabulary) -> np.ndarray:
    """Sum the smoothed token counts for each output."""
    prefix_stats = (
        counts.groupBy(substring("token", 1, 2))
        .agg(F.sum("count"), count("*"))
        .toArrow()
    )
    prefixes, totals, n_distinct = (
        column.combine_chunks() for column in prefix_stats.columns
    )
    dedicated_masses = vocabulary.counts[: vocabulary.own] + SMOOTHING
    masses = np.zeros(NUM_OUTPUTS)
    masses[: len(dedicated_masses)], masses[_DEDICATED_OUTPUTS:] = (
        dedicated_masses,
        SMOOTHING,
    )
    np.add.at(
        masses,
        _hash_to_shared_outputs(prefixes),
        totals.to_numpy() + SMOOTHING * n_distinct.to_numpy(),
    )
    np.subtract.at(
        masses,
        _hash_to_shared_outputs(vocabulary.tokens[: len(dedicated_masses)]),
        dedicated_masses,
    )
    return masses


def _count_cooccurrences(texts: DataFrame, vocabulary: _Vocabulary) -> np.ndarray:
    """Count how often each output occurs within three tokens of each landmark token."""

    def count_partition(record_batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(NUM_OUTPUTS * (_LANDMARKS + 1))
        for outputs, offsets in vocabulary.outputs_in(record_batches):
            row_offsets = outputs * np.uint32(_LANDMARKS + 1)
            for shift, boundaries in ((1, offsets[:-1]), (-1, offsets[1:] - 1)):
                neighbors = np.minimum(outputs, _LANDMARKS)
                for _ in range(3):
                    neighbors = np.roll(neighbors, shift)
                    neighbors[boundaries] = _LANDMARKS
                    counts += np.bincount(
                        row_offsets + neighbors, minlength=len(counts)
                    )
        return counts.reshape(NUM_OUTPUTS, -1)[:, :_LANDMARKS]

    return batches.sum_partition_arrays(
        texts, count_partition, (NUM_OUTPUTS, _LANDMARKS), np.float32
    )


def _gradient_counts(
    texts: DataFrame, vocabulary: _Vocabulary, softmax: FactoredSoftmax
) -> np.ndarray:
    softmax_bc = batches.broadcast_model(texts.sparkSession, softmax)
    shape = 2, *softmax.weights.shape

    def count_partition(record_batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(shape)
        for outputs, offsets in vocabulary.outputs_in(record_batches):
            softmax_bc.value.add_counts(counts, outputs, offsets)
        return counts

    total_counts = batches.sum_partition_arrays(
        texts, count_partition, shape, np.float32
    )
    softmax_bc.destroy()
    return total_counts


def _leaf_masses(counts: DataFrame, vocabulary: _Vocabulary) -> np.ndarray:
    """Sum the smoothed token counts for each leaf."""

    def sum_partition(record_batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        masses = np.zeros(NUM_OUTPUTS * LEAVES_PER_OUTPUT)
        for batch in record_batches:
            ranks, outputs = vocabulary.look_up(batch["token"])
            leaves = assign_leaves(
                hash_words(batch["token"]), outputs, ranks >= vocabulary.own
            )
            np.add.at(masses, leaves, batch["count"].to_numpy() + SMOOTHING)
        return masses

    masses = batches.sum_partition_arrays(
        counts, sum_partition, (NUM_OUTPUTS * LEAVES_PER_OUTPUT,)
    )
    masses[vocabulary.places[_DEDICATED_OUTPUTS:] * LEAVES_PER_OUTPUT] = SMOOTHING
    return masses


def _init_weights(counts: DataFrame, n_shards: int) -> WeightTable:
    """Create an untrained weight table with one row per word, holding its smoothed count."""

    def build_blocks(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            row_keys = hash_words(batch["token"])
            masses = batch["count"].to_numpy() + SMOOTHING
            order = np.argsort(row_keys)
            zeros = np.zeros(len(batch))
            columns = row_keys[order], zeros, masses[order], zeros
            yield from serialize_blocks(columns, WEIGHT_DTYPES, n_shards).to_batches()

    return WeightTable.of(counts.mapInArrow(build_blocks, BLOCK_SCHEMA), n_shards)


def _update_weights(
    model: LanguageModel, sliced_texts: DataFrame, damping: float
) -> WeightTable:
    model_bc = batches.broadcast_model(
        sliced_texts.sparkSession, (model.softmax, model.leaf_masses)
    )
    output_vocabulary = model.vocabulary.own_outputs_only()
    n_shards = model.weights.shards

    def compute_gradient(table: pa.Table, weights: Columns) -> pa.Table:
        columns = output_vocabulary.features_in(table).gradient(
            *model_bc.value, weights
        )
        return serialize_blocks(columns, GRADIENT_DTYPES, n_shards)

    gradients = model.weights.map(
        sliced_texts, output_vocabulary.needed_rows, compute_gradient, BLOCK_SCHEMA
    )
    weights = model.weights.updated(
        gradients, lambda total: compute_weight_updates(total, damping)
    )
    model_bc.destroy()
    return weights


def train_language_model(
    docs: DataFrame,
    updates: int = 5,
    hash_bits: int = 13,
    damping: float = 3.0,
    broadcast_tokens: int = 500_000,
) -> LanguageModel:
    """Train a language model on the `text` column, without deduplicating it.

    Texts are hashed into `updates` mini-batches. For each batch, tasks compute partial gradients,
    executors aggregate them, and the weights are updated once. The result is therefore independent
    of input partitioning, up to rounding. The class-based model is trained first, with
    `2 ** hash_bits` weight rows per tree level and feature, followed by the word-level weights,
    whose number is unbounded. With no documents, all words are equally likely.
    """
    texts = docs.select("text")
    counts = _count_tokens(texts)
    vocabulary, n_tokens, n_distinct = _build_vocabulary(
        counts, max(broadcast_tokens, NUM_OUTPUTS)
    )
    order = order_by_context(_count_cooccurrences(texts, vocabulary.own_outputs_only()))
    masses = _output_masses(counts, vocabulary)[order]
    vocabulary = replace(vocabulary, places=np.argsort(order).astype(np.uint32))

    softmax = FactoredSoftmax.untrained(masses, hash_bits)
    # Coalesce splits so each task still processes about one split's worth of text per mini-batch.
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, texts.rdd.getNumPartitions() // updates)
    hash_bucket = pmod(xxhash64("text"), lit(updates))
    for batch_index in range(updates):
        batch = texts.filter(hash_bucket == batch_index).coalesce(n_partitions)
        gradient = _gradient_counts(batch, vocabulary.own_outputs_only(), softmax)
        softmax = softmax.updated(gradient, damping)

    leaf_masses = _leaf_masses(counts, vocabulary.own_outputs_only())
    weights = _init_weights(counts, max(parallelism, n_tokens // _SHARD_TOKENS))
    model = LanguageModel(
        counts, n_tokens, n_distinct, vocabulary, leaf_masses, softmax, weights
    )
    sliced_texts = assign_slices(texts, math.ceil(_SLICE_WAYS / updates))
    for batch_index in range(updates):
        weights = _update_weights(
            model, sliced_texts.filter(hash_bucket == batch_index), damping
        )
        model = replace(model, weights=weights)
    return model
