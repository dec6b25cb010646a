"""Numerical routines for a hashed maximum-entropy model with a class-factored softmax.

Outputs are the leaves of a three-level, 16-way tree: class, subclass and index in the subclass.
The logits at each level are the sum of one weight row per feature, found by hashing the feature
with the path prefix. See Goodman, "Classes for Fast Maximum Entropy Training" (2001), and
Mikolov et al., "Strategies for Training Large Scale Neural Network Language Models" (2011).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

BRANCHING_FACTOR = 16
TREE_DEPTH = 3
NUM_OUTPUTS = BRANCHING_FACTOR**TREE_DEPTH

#: Each feature combines preceding tokens, given as (distance, depth of the output's path prefix).
FEATURES = {
    "bigram": ((1, 3),),
    "trigram": ((1, 2), (2, 2)),
    "skip bigram": ((2, 3),),
    "skip trigram": ((3, 1), (4, 1)),
}

_CONTEXT_LENGTH = max(
    distance for template in FEATURES.values() for distance, _ in template
)
# Small enough for a batch's arrays to fit in the CPU cache.
_TOKEN_BATCH_SIZE = 4096
_HASH_FACTOR = np.uint32(0x9E3779B1)
_BITS_PER_LEVEL = BRANCHING_FACTOR.bit_length() - 1


def _path_prefixes(outputs: np.ndarray, depth: int) -> np.ndarray:
    return outputs >> np.uint32(_BITS_PER_LEVEL * (TREE_DEPTH - depth))


def _feature_keys(outputs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a hash key per feature and token, left-padding each text with a sentinel output."""
    outputs_by_lag, lagged = {}, outputs
    for distance in range(1, _CONTEXT_LENGTH + 1):
        lagged = outputs_by_lag[distance] = np.roll(lagged, 1)
        lagged[offsets[:-1]] = NUM_OUTPUTS
    keys = np.zeros((len(FEATURES), len(outputs)), np.uint32)
    for key, template in zip(keys, FEATURES.values()):
        for distance, depth in template:
            key *= np.uint32(BRANCHING_FACTOR**depth + 1)
            key += _path_prefixes(outputs_by_lag[distance], depth)
    return keys


def order_by_context(
    cooccurrences: np.ndarray, indices: np.ndarray | None = None
) -> np.ndarray:
    """Order outputs so that those with similar co-occurrence counts share classes and subclasses.

    Recursively bisects the outputs along their first principal component.
    """
    indices = np.arange(len(cooccurrences)) if indices is None else indices
    if len(indices) <= BRANCHING_FACTOR:
        return indices
    counts = cooccurrences[indices]
    profiles = np.sqrt(counts / counts.sum(axis=1, keepdims=True).clip(1))
    profiles -= profiles.mean(axis=0)
    projection = profiles @ profiles[np.square(profiles).sum(axis=1).argmax()]
    for _ in range(20):
        projection = profiles @ (projection @ profiles)
        projection /= np.abs(projection).max() or 1
    halves = np.split(indices[np.argsort(projection.round(6), kind="stable")], 2)
    return np.concatenate([order_by_context(cooccurrences, half) for half in halves])


@dataclass(frozen=True)
class FactoredSoftmax:
    """Branch priors (`shares`) and weights indexed by level, feature, hash bucket and branch."""

    shares: tuple[np.ndarray, ...]
    weights: np.ndarray

    @classmethod
    def untrained(cls, masses: np.ndarray, hash_bits: int) -> "FactoredSoftmax":
        """Create a zero-weight model that predicts each output in proportion to its mass."""
        totals = [
            masses.reshape(BRANCHING_FACTOR**level, BRANCHING_FACTOR, -1).sum(axis=2)
            for level in range(TREE_DEPTH)
        ]
        priors = (
            total / total.sum(axis=1, keepdims=True).clip(1e-9) for total in totals
        )
        weights = np.zeros(
            (TREE_DEPTH, len(FEATURES), 2**hash_bits, BRANCHING_FACTOR), np.float32
        )
        return cls(tuple(prior.astype(np.float32) for prior in priors), weights)

    def _predictions(self, outputs: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield (token slice, weight rows, target branches, probabilities) per level and batch."""
        table = self.weights.reshape(-1, BRANCHING_FACTOR)
        n_buckets = self.weights.shape[2]
        hash_shift = np.uint32(33 - n_buckets.bit_length())
        keys = _feature_keys(outputs, offsets)
        ones = np.ones(BRANCHING_FACTOR, np.float32)
        for level, priors in enumerate(self.shares):
            row_offsets = (
                n_buckets * (level * len(FEATURES) + np.arange(len(FEATURES)))[:, None]
            )
            for start in range(0, len(outputs), _TOKEN_BATCH_SIZE):
                token_slice = slice(start, start + _TOKEN_BATCH_SIZE)
                prefixes = _path_prefixes(outputs[token_slice], level)
                hashes = (
                    keys[:, token_slice] * np.uint32(BRANCHING_FACTOR**level) + prefixes
                ) * _HASH_FACTOR
                rows = row_offsets + (hashes >> hash_shift)
                probs = np.exp(table.take(rows, axis=0).sum(axis=0))
                probs *= priors.take(prefixes, axis=0)
                probs /= (probs @ ones)[:, None]
                yield token_slice, rows, _path_prefixes(
                    outputs[token_slice], level + 1
                ) % BRANCHING_FACTOR, probs

    def choice_probabilities(
        self, outputs: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return probabilities indexed by tree level, token and branch."""
        batch_probs = [probs for *_, probs in self._predictions(outputs, offsets)]
        return np.concatenate(batch_probs).reshape(TREE_DEPTH, -1, BRANCHING_FACTOR)

    def log10_probabilities(
        self, outputs: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each output's log10 probability given its context. Texts must be non-empty."""
        log_probs = np.zeros(len(outputs))
        for token_slice, _, targets, probs in self._predictions(outputs, offsets):
            log_probs[token_slice] += np.log10(probs[np.arange(len(targets)), targets])
        return log_probs

    def add_counts(
        self, counts: np.ndarray, outputs: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Accumulate each weight's observed and expected counts into `counts` in place.

        Observed minus expected is the gradient of the log-likelihood.
        """
        observed = counts[0].reshape(-1)
        # View the probabilities as complex numbers to scatter-add two at a time.
        expected = np.zeros(self.weights.size // 2, np.complex64)
        pair_offsets = np.tile(np.arange(BRANCHING_FACTOR // 2), _TOKEN_BATCH_SIZE)
        for _, rows, targets, probs in self._predictions(outputs, offsets):
            np.add.at(observed, (rows * BRANCHING_FACTOR + targets).ravel(), 1.0)
            values = probs.view(np.complex64).ravel()
            for starts in rows * (BRANCHING_FACTOR // 2):
                np.add.at(
                    expected,
                    starts.repeat(BRANCHING_FACTOR // 2) + pair_offsets[: len(values)],
                    values,
                )
        counts[1] += expected.view(np.float32).reshape(self.weights.shape)

    def updated(self, counts: np.ndarray, damping: float) -> "FactoredSoftmax":
        """Return the model after one gradient ascent step, scaled by per-weight curvature.

        All features are updated simultaneously, so the step is divided by the number of features.
        `damping` shrinks the updates for rare events.
        """
        observed, expected = counts
        step = (
            (observed - expected)
            / ((observed + expected) / 2 + damping)
            / len(FEATURES)
        )
        return replace(self, weights=(self.weights + step).astype(np.float32))
