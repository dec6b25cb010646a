import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    make_documents_df,
    prose,
    read_texts,
    with_conflicting_columns,
)
from tickloom.llm.language_model import train_language_model
from tickloom.llm.maxent import NUM_OUTPUTS, FactoredSoftmax
from tickloom.llm.queries import language_model_scores
from tickloom.llm.weight_table import sum_entries
from tickloom.llm.word_features import LEAVES_PER_OUTPUT, WordFeatures, assign_leaves


def reference_unigram_scores(texts, train_texts):
    """Yield each text's token count, known token count, training token total and unigram score."""

    def tokenize(text):
        return [*text.encode().lower().split(), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    for tokens in map(tokenize, texts):
        score = math.fsum(math.log10((counts[token] + 0.1) / total) for token in tokens)
        yield len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), score


def random_softmax():
    rng = np.random.default_rng(0)
    softmax = FactoredSoftmax.untrained(rng.random(NUM_OUTPUTS) + 0.01, hash_bits=4)
    softmax.weights[:] = rng.normal(0, 0.5, softmax.weights.shape)
    return softmax


def test_counts_and_base_scores_match_reference(spark, corpus_dir):
    texts = read_texts(corpus_dir)
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in texts}
    scores = reference_unigram_scores(
        texts.values(), [texts[n] for n in texts if not held_out[n]]
    )
    result = language_model_scores(spark, corpus_dir).toArrow()
    assert_rows_equal(
        result.drop("score"),
        [(*item, *score) for item, score in zip(held_out.items(), scores)],
    )
    assert np.isfinite(result["score"]).all() and (result["score"].to_numpy() < 0).all()


def test_model_beats_unigram_baseline_on_held_out_texts(spark, sample_data):
    held_out = language_model_scores(spark, sample_data).where("held_out").toPandas()
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.3
    assert (held_out.score > held_out.base_score).mean() > 0.95


def test_scores_are_independent_of_partitioning_and_broadcast_limit(spark):
    texts = [prose(seed, 400) for seed in range(60)]
    docs = with_conflicting_columns(make_documents_df(spark, texts))
    train_df = docs.where("doc_id < 50")
    broadcast_model = train_language_model(train_df, updates=2)
    join_model = train_language_model(
        train_df.repartition(3), updates=2, broadcast_tokens=NUM_OUTPUTS
    )
    assert (
        len(join_model.vocabulary.tokens)
        < len(broadcast_model.vocabulary.tokens)
        == broadcast_model.distinct_tokens
    )

    broadcast_scores, join_scores = (
        model.score(docs).orderBy("doc_id").toPandas()
        for model in (broadcast_model, join_model)
    )
    np.testing.assert_allclose(broadcast_scores, join_scores, rtol=1e-5)
    np.testing.assert_allclose(
        join_scores.base_score,
        [row[3] for row in reference_unigram_scores(texts, texts[:50])],
    )


def test_model_learns_word_order(spark):
    words = [f"w{i}" for i in range(200)]
    shuffled = random.Random(0).sample(words, len(words))
    texts = [" ".join(words[start:] + words[:start]) for start in range(200)]
    model = train_language_model(make_documents_df(spark, texts))
    scores_df = model.score(
        make_documents_df(spark, [" ".join(words), " ".join(shuffled)])
    )
    ordered_row, shuffled_row = scores_df.orderBy("doc_id").collect()
    assert ordered_row.base_score == pytest.approx(shuffled_row.base_score)
    assert (
        ordered_row.score > ordered_row.base_score / 4
        and shuffled_row.score < shuffled_row.base_score
    )


def test_softmax_conditional_probabilities_sum_to_one():
    texts = np.column_stack(
        [np.tile([7, 900, 33], (NUM_OUTPUTS, 1)), np.arange(NUM_OUTPUTS)]
    )
    offsets = 4 * np.arange(NUM_OUTPUTS + 1)
    scores = random_softmax().log10_probabilities(
        texts.astype(np.uint32).ravel(), offsets
    )
    assert (10 ** scores[3::4]).sum() == pytest.approx(1, abs=1e-5)


def test_softmax_gradient_matches_finite_difference():
    softmax = random_softmax()
    rng = np.random.default_rng(1)
    batch = rng.integers(NUM_OUTPUTS, size=5000, dtype=np.uint32), np.array(
        [0, 1, 70, 5000]
    )
    counts = np.zeros((2, *softmax.weights.shape))
    softmax.add_counts(counts, *batch)
    perturbation = rng.normal(0, 0.003, softmax.weights.shape).astype(np.float32)
    loglik_plus, loglik_minus = (
        FactoredSoftmax(softmax.shares, softmax.weights + step)
        .log10_probabilities(*batch)
        .sum()
        for step in (perturbation, -perturbation)
    )
    finite_diff = (loglik_plus - loglik_minus) / 2 * math.log(10)
    assert ((counts[0] - counts[1]) * perturbation).sum() == pytest.approx(
        finite_diff, rel=0.01
    )


@pytest.fixture(scope="module")
def rare_pairs(spark):
    """Return a model trained on 3,584 common words and rarer synthetic pairs, and its vocabulary."""
    common = [f"c{i}" for i in range(3584)]
    pairs = [f"zzfirst{i} zzsecond{i}" for i in range(300)]
    texts = [
        " ".join(random.Random(seed).sample(common, len(common))) for seed in range(22)
    ]
    texts += [f"{pair} c{i}" for pair in pairs for i in range(20)]
    return train_language_model(make_documents_df(spark, texts)), sorted(
        set(" ".join(texts).split())
    )


def test_distinguishes_rare_words_with_shared_prefix_as_target_and_context(
    spark, rare_pairs
):
    texts = ["zzfirst1 zzsecond1", "zzfirst1 zzsecond2", "zzfirst2 zzsecond1"]
    seen_pair, *unseen_pairs = (
        rare_pairs[0].score(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    )
    for unseen_pair in unseen_pairs:
        assert seen_pair.base_score == pytest.approx(unseen_pair.base_score)
        assert seen_pair.score > unseen_pair.score + 1


def test_weight_table_grows_with_corpus_size(spark):
    def get_weight_bytes(num_docs):
        model = train_language_model(
            make_documents_df(spark, map(prose, range(num_docs))), updates=1
        )
        return model.weights.blocks.selectExpr("sum(length(block))").first()[0]

    assert get_weight_bytes(500) > 4 * get_weight_bytes(100)


def random_word_model():
    """Build a random model where 1,000 words share output 0 and every other output has one word."""
    rng = np.random.default_rng(2)
    outputs = np.append(np.zeros(1000), np.arange(1, NUM_OUTPUTS)).astype(np.uint32)
    words = rng.integers(2**64, size=len(outputs), dtype=np.uint64)
    # Word 0 represents out-of-vocabulary words.
    in_vocab = np.arange(len(words)) > 0
    masses = rng.random(len(words), np.float32) + 1
    leaf_masses = np.zeros(NUM_OUTPUTS * LEAVES_PER_OUTPUT)
    np.add.at(
        leaf_masses, assign_leaves(words, outputs, in_vocab & (outputs == 0)), masses
    )

    def make_features(texts):
        tokens = texts.ravel()
        offsets = texts.shape[1] * np.arange(len(texts) + 1)
        return WordFeatures(
            words[tokens], outputs[tokens], outputs[tokens] == 0, offsets
        )

    features = make_features(
        np.column_stack([np.tile([7, 9], (2000, 1)), rng.integers(1, 1200, 2000)])
    )
    zeros = np.zeros(len(words) - 1, np.uint32)
    model = (random_softmax(), leaf_masses)
    counts = sum_entries(
        [words[in_vocab], zeros, masses[in_vocab], zeros.astype(float)]
    )
    events = features.gradient(*model, counts)[:3]
    values = rng.normal(0, 0.5, len(events[0]))
    return (
        make_features,
        features,
        masses,
        model,
        sum_entries(list(map(np.append, counts, [*events, values]))),
    )


def test_word_probabilities_sum_to_one():
    make_features, _, masses, model, weights = random_word_model()
    texts = np.column_stack([np.tile([7, 9], (len(masses), 1)), np.arange(len(masses))])
    scores = make_features(texts).log10_per_count(*model, weights)
    assert 10 ** scores[2::3] @ masses == pytest.approx(1, abs=1e-5)


def test_sparse_gradient_matches_finite_difference():
    _, features, _, model, weights = random_word_model()
    row_keys, _, _, observed, expected, _ = features.gradient(*model, weights)
    perturbation = np.random.default_rng(3).normal(0, 0.003, len(weights[0]))
    loglik_plus, loglik_minus = (
        features.log10_per_count(*model, [*weights[:3], weights[3] + step]).sum()
        for step in (perturbation, -perturbation)
    )
    finite_diff = (loglik_plus - loglik_minus) / 2 * math.log(10)
    active_perturbation = perturbation[np.isin(weights[0], row_keys)]
    assert (observed - expected) @ active_perturbation == pytest.approx(
        finite_diff, rel=0.01
    )
