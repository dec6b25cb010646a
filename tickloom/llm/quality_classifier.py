"""Document quality classifier based on regularized quadratic discriminant analysis.

Each class is a Gaussian over a few text features. Its covariance is shrunk towards the pooled
covariance and then towards a diagonal (Friedman, "Regularized Discriminant Analysis", 1989). The
score is the logistic function of the difference between the two log densities.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tickloom.llm import batches
from tickloom.llm.corpus import MAX_LABELS, sample_labels
from tickloom.llm.stop_words import STOP_WORDS

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "symbols": b"#*$%&|<>",
    "exclamations": b"!?",
}
FEATURE_NAMES = (
    "words",
    "word_length",
    *_CHARACTER_CLASSES,
    "stop_words",
    "short_words",
    "stuttered_words",
    "repeated_words",
    "repeated_pairs",
)

# Prevents a singular covariance matrix when a feature is constant in the training data.
_MIN_VARIANCE = 1e-4


def _count_duplicates(
    codes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the duplicate codes in each text, excluding first occurrences."""
    stride = int(codes.max(initial=0)) + 1
    sorted_keys = np.sort(text_indices * stride + codes)
    return np.bincount(
        sorted_keys[1:][np.diff(sorted_keys) == 0] // stride, minlength=n_texts
    )


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a row of `FEATURE_NAMES` per text: log sizes and arcsine-square-root ratios."""
    data, offsets = batches.flatten_strings(texts)
    words = batches.split_words(texts, batches.WHITE_SPACE)
    encoded = words.values.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    text_indices = batches.offsets_to_parent_indices(words.bounds)
    lengths = words.ends - words.starts
    n_texts = len(texts)
    stop_words = pa.array(sorted(STOP_WORDS), pa.binary())
    is_stop_word = batches.lookup_vocabulary_indices(
        stop_words, encoded.dictionary
    ) < len(stop_words)
    bigram_starts = np.flatnonzero(np.diff(text_indices) == 0)
    first = codes[bigram_starts]
    second = codes[bigram_starts + 1]

    word_counts = [
        batches.segment_sums(is_stop_word[codes], words.bounds),
        batches.segment_sums(lengths <= 3, words.bounds),
        np.bincount(text_indices[bigram_starts[first == second]], minlength=n_texts),
        _count_duplicates(codes, text_indices, n_texts),
        _count_duplicates(
            first * len(encoded.dictionary) + second,
            text_indices[bigram_starts],
            n_texts,
        ),
    ]
    byte_counts = [
        np.diff(
            np.searchsorted(
                np.flatnonzero(batches.bytes_isin(data, class_bytes)), offsets
            )
        )
        for class_bytes in _CHARACTER_CLASSES.values()
    ]
    n_words = np.diff(words.bounds)
    n_bytes = batches.segment_sums(lengths, words.bounds)
    ratios = np.vstack([byte_counts / n_bytes.clip(1), word_counts / n_words.clip(1)])
    sizes = [n_words, n_bytes / n_words.clip(1)]
    return np.vstack([np.log1p(sizes), np.arcsin(np.sqrt(ratios))]).T


@dataclass(frozen=True)
class _Gaussian:
    """A weighted normal density. `whitening` is the inverse of the covariance's Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        mahalanobis_sq = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return (
            self.log_weight + np.log(np.diag(self.whitening)).sum() - mahalanobis_sq / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier of a few hundred parameters, small enough to serialize with each task."""

    poor: _Gaussian
    good: _Gaussian

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> "QualityModel":
        """Fit the model from each class's sum of outer products of (1, features)."""

        def compute_mean_and_scatter(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            mean = sums[0, 1:] / (sums[0, 0] or 1)
            return mean, sums[1:, 1:] - sums[0, 0] * np.outer(mean, mean)

        counts = moments[:, 0, 0]
        priors = (counts + 1) / (counts.sum() + 2)
        if not counts.all():
            moments = np.array([moments.sum(axis=0)] * 2)
        sizes = np.maximum(moments[:, 0, 0], 1)
        means, scatters = zip(*map(compute_mean_and_scatter, moments))
        variances = (
            np.diag(compute_mean_and_scatter(moments.sum(axis=0))[1]) / sizes.sum()
        )
        regularizer = np.diag(shrinkage * variances + _MIN_VARIANCE)

        gaussians = []
        for mean, scatter, size, prior in zip(means, scatters, sizes, priors):
            covariance = (1 - pooling) * scatter / size + pooling * sum(
                scatters
            ) / sizes.sum()
            cholesky_factor = np.linalg.cholesky(
                (1 - shrinkage) * covariance + regularizer
            )
            gaussians.append(
                _Gaussian(mean, np.linalg.inv(cholesky_factor), np.log(prior))
            )
        return cls(*gaussians)

    def scores(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality. Null is scored as empty text."""
        score_udf = batches.make_text_udf(
            lambda t: pa.array(self.scores(extract_features(t))), "double"
        )
        return score_udf(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.05,
    max_labels: int = MAX_LABELS,
) -> QualityModel:
    """Fit a classifier on the documents that have a `quality` of 0 or 1 in `labels`.

    Up to `max_labels` are sampled by a hash of `doc_id`, and their moments are summed per
    partition. Null labels are ignored, conflicting labels count fractionally for each class, and
    documents are not deduplicated. If either class has no examples, every text scores the smoothed
    fraction of positive labels, or 0.5 if there are no labels.
    """
    shape = 2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1

    def compute_class_moments(record_batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        moments = np.zeros(shape)
        for batch in batches.split_text_batches(record_batches):
            design_matrix = np.column_stack(
                [np.ones(len(batch)), extract_features(batch["text"])]
            )
            targets = batch["label"].to_numpy()
            moments += [
                design_matrix.T * weights @ design_matrix
                for weights in (1 - targets, targets)
            ]
        return moments

    sampled_labels = sample_labels(labels, "quality", max_labels)
    labeled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    moments = batches.sum_partition_arrays(labeled_docs, compute_class_moments, shape)
    return QualityModel.from_moments(moments, pooling, shrinkage)
