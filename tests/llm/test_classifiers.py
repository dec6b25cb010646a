"""Tests for the quality and toxicity classifiers. All toxic and low-quality text is synthetic."""

import os

import numpy as np
import pytest

from tests.comparing import assert_same_result
from tests.llm.corpora import (
    make_documents_df,
    make_df,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tickloom.llm.label_model import fit_label_model
from tickloom.llm.quality_classifier import QualityModel, fit_quality_model
from tickloom.llm.queries import quality_scores, toxicity_scores
from tickloom.llm.toxicity import fit_toxicity_model

LABEL_COLUMN_BY_QUERY = {quality_scores: "quality", toxicity_scores: "toxic"}


def collect_scores(spark, model, texts):
    scored_df = make_documents_df(spark, texts).select("doc_id", model.score())
    return np.array([score for _, score in sorted(scored_df.collect())])


@pytest.mark.parametrize("query", LABEL_COLUMN_BY_QUERY)
def test_held_out_precision_and_recall_exceed_threshold(spark, query):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    pdf = query(spark, data_dir).where("held_out").join(labels, "doc_id").toPandas()
    is_correct = pdf.predicted == pdf[LABEL_COLUMN_BY_QUERY[query]]
    assert is_correct.groupby(pdf[LABEL_COLUMN_BY_QUERY[query]]).mean().min() > 0.9
    assert is_correct.groupby(pdf.predicted).mean().min() > 0.9


@pytest.mark.parametrize("query", LABEL_COLUMN_BY_QUERY)
def test_edge_case_texts_get_valid_probabilities(spark, odd_corpus, query):
    pdf = query(spark, odd_corpus).toPandas().set_index("doc_id")
    assert pdf.score.between(0, 1).all() and (pdf.predicted == (pdf.score >= 0.5)).all()
    assert pdf.score[0] == pdf.score[1]


@pytest.mark.parametrize("query", LABEL_COLUMN_BY_QUERY)
def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory, query):
    texts = [(n, prose(n, 40) + " zorp## zorp##" * (n % 2)) for n in range(40)]

    def compute_scores(flipped_ids):
        labels = [(n, *[(n + (n in flipped_ids)) % 2] * 2) for n, _ in texts]
        return query(
            spark,
            write_corpus(
                tmp_path_factory.mktemp("data"), documents=texts, labels=labels
            ),
        )

    baseline_df = compute_scores(flipped_ids=[])
    held_out_ids = [row.doc_id for row in baseline_df.where("held_out").collect()]
    assert held_out_ids
    assert_same_result(compute_scores(flipped_ids=held_out_ids), baseline_df)


def test_discriminant_scores_match_gaussian_posteriors():
    rng = np.random.default_rng(0)
    class_samples = [
        rng.normal(size=(n, 3)) @ rng.normal(0, 30, (3, 3)) + 9 for n in (299, 699)
    ]
    design_matrices = [
        np.column_stack([np.ones(len(points)), points]) for points in class_samples
    ]
    model = QualityModel.from_moments(
        np.array([matrix.T @ matrix for matrix in design_matrices]), 0, 0
    )

    def weighted_density(samples, points):
        covariance = np.cov(samples.T, bias=True)
        centred = points - samples.mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        return (
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    negative, positive = (
        weighted_density(samples, class_samples[0]) for samples in class_samples
    )
    np.testing.assert_allclose(
        model.scores(class_samples[0]), positive / (negative + positive), atol=1e-4
    )


def test_quality_model_learns_from_bounded_sample(spark):
    def make_text(doc_id):
        return prose(doc_id) if doc_id % 3 else prose(doc_id).replace(" ", "$$ ")

    docs = with_conflicting_columns(
        make_documents_df(spark, map(make_text, range(200)))
    )
    labels = make_df(spark, "labels", [(n, int(n % 3 > 0)) for n in range(200)])
    model = fit_quality_model(docs, labels, max_labels=30)
    scores = collect_scores(spark, model, map(make_text, range(300, 306)))
    assert list(scores > 0.5) == [False, True, True] * 2


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 1), (1, 1), (2, None)], 0.75)]
)
def test_quality_score_falls_back_to_prior_when_a_class_is_missing(
    spark, labels, score
):
    texts = [prose(1), prose(2), None]
    model = fit_quality_model(
        make_documents_df(spark, texts), make_df(spark, "labels", labels)
    )
    assert collect_scores(spark, model, texts) == pytest.approx(score)


def test_label_model_estimates_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(100_000) < 0.2
    vote_rates = np.where(
        y_true[:, None], [0.8, 0.7, 0.6, 0.7, 0.3], [0.01, 0.02, 0.01, 0.03, 0.1]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack([votes, votes[:, 4], votes[:, 4]]).astype(np.int64)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))

    np.testing.assert_allclose(
        model.accuracies, y_true @ votes / votes.sum(axis=0), atol=0.04
    )
    assert model.dependence[4, 5] > 20 * model.dependence[0, 1]
    assert model.posteriors(np.array([[0, 0, 0, 0, 1, 1, 1]])) < 0.1
    assert ((model.posteriors(votes) > 0.5) == y_true).mean() > 0.97


def test_weak_supervision_learns_new_toxic_terms_without_labels(spark):
    insults = [" you stupid idiot", " pathetic scum", " worthless clown"]
    texts = [
        prose(n, 60) + (insults[n % 3] + " zorp" * 3) * (n % 5 == 0) for n in range(400)
    ]
    docs = with_conflicting_columns(make_documents_df(spark, texts))
    model = fit_toxicity_model(docs, make_df(spark, "labels", []))
    scores = collect_scores(
        spark, model, [prose(500) + " Zorp, zorp zorp!", prose(500, 20_000), None]
    )
    assert list(scores > 0.5) == [True, False, False]


def test_heavily_duplicated_long_toxic_text_does_not_mask_other_insults(spark):
    insults = [" you stupid idiot", " pathetic scum", " worthless clown"]
    rows = [
        (prose(n, 60) + insults[n % 3] * (n % 5 == 0), int(n % 5 == 0))
        for n in range(400)
    ]
    rows += [(prose(999, 9000) + " connard" * 30, 1)] * 200
    labels = make_df(
        spark, "labels", [(n, 1, toxic) for n, (_, toxic) in enumerate(rows)]
    )
    model = fit_toxicity_model(
        make_documents_df(spark, [text for text, _ in rows]), labels
    )
    toxic_texts = [*(prose(500, 60) + insult for insult in insults), rows[-1][0]]
    benign_texts = [prose(n, 60) for n in range(500, 520)]
    assert (
        list(collect_scores(spark, model, toxic_texts + benign_texts) > 0.5)
        == [True] * 4 + [False] * 20
    )


def test_vocabulary_includes_all_predictive_and_labeling_function_terms(spark):
    words = [f"z{index}" for index in range(6000)]
    texts = [" ".join(words[n % 60 :: 60]) + f" {prose(n, 5)}" for n in range(240)]
    texts += [prose(n, 60) for n in range(240)]
    labels = make_df(spark, "labels", [(n, 1, int(n < 240)) for n in range(len(texts))])
    model = fit_toxicity_model(make_documents_df(spark, texts), labels)
    assert {b"moron", *map(str.encode, words)} <= set(model.terms)
