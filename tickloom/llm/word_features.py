"""Whole-word n-gram and skip-gram features for every level of the hierarchical softmax.

The levels down to an output use the word-class probabilities from `FactoredSoftmax` as priors.
Words that share an output have three more levels: two select a leaf by word hash, and the last
selects the word within that leaf. These use smoothed counts as priors. Unseen words map to leaf 0.

Each feature has a weight for every choice it has been observed with, even if only once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from tickloom.llm import batches
from tickloom.llm.maxent import BRANCHING_FACTOR, FEATURES, TREE_DEPTH, FactoredSoftmax
from tickloom.llm.packing import Columns
from tickloom.llm.weight_table import (
    find_row_entries,
    find_run_bounds,
    expand_spans,
    sum_entries,
)

_LEAF_STEPS = 2
#: Number of leaves under each output.
LEAVES_PER_OUTPUT = BRANCHING_FACTOR**_LEAF_STEPS

_WORD_STEP = TREE_DEPTH + _LEAF_STEPS


def hash_words(tokens: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each token, computed over all of its bytes."""
    encoded = tokens.dictionary_encode()
    hashes = np.fromiter(
        map(xxh64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    return hashes[encoded.indices.to_numpy()]


def assign_leaves(
    words: np.ndarray, outputs: np.ndarray, use_hash: np.ndarray
) -> np.ndarray:
    """Return each word's global leaf index: hashed if `use_hash`, else its output's first leaf."""
    leaf_offsets = BRANCHING_FACTOR + (
        (words >> 32) % (LEAVES_PER_OUTPUT - BRANCHING_FACTOR)
    ).astype(np.int64)
    return outputs.astype(np.int64) * LEAVES_PER_OUTPUT + leaf_offsets * use_hash


def _contexts(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a context hash per feature and token, left-padding each text with word 0."""
    positions = (
        np.arange(len(words)) - offsets[batches.offsets_to_parent_indices(offsets)]
    )
    keys = np.empty((len(FEATURES), len(words)), np.uint64)
    for feature_id, components in enumerate(FEATURES.values()):
        keys[feature_id] = feature_id
        for distance, _ in components:
            previous_words = np.roll(words, distance) * (positions >= distance)
            keys[feature_id] = batches.splitmix64(keys[feature_id] ^ previous_words)
    return keys


class WordFeatures:
    """Features for a batch of texts. `shares_output` marks tokens whose output has other words."""

    def __init__(
        self,
        words: np.ndarray,
        outputs: np.ndarray,
        shares_output: np.ndarray,
        offsets: np.ndarray,
    ):
        self._words = words
        self._outputs = outputs
        self._sharing = shares_output
        self._bounds = offsets
        self._contexts = _contexts(words, offsets)

    def _rows(self, level: int, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the tokens active at `level` and their weight row per feature.

        Row keys for one context are close together and ordered by tree path, so they pack well.
        """
        tokens = np.flatnonzero(self._sharing | (level < TREE_DEPTH))
        leaves_per_node = BRANCHING_FACTOR ** (_WORD_STEP - level)
        node = (
            leaves[tokens] // leaves_per_node * leaves_per_node * BRANCHING_FACTOR
            + level
        )
        return tokens, self._contexts[:, tokens] + node.astype(np.uint64)

    def needed_rows(self) -> np.ndarray:
        """Return the row keys for all levels, plus the word-hash rows that hold smoothed counts."""
        leaves = assign_leaves(self._words, self._outputs, self._sharing)
        rows = (self._rows(level, leaves)[1].ravel() for level in range(_WORD_STEP + 1))
        return np.concatenate([self._words[self._sharing], *rows])

    def _steps(
        self,
        softmax: FactoredSoftmax,
        leaf_masses: np.ndarray,
        weights: Columns,
        learning: bool,
    ) -> Iterator[tuple]:
        """Yield each level's token indices, target probabilities and, if `learning`, gradient.

        A word's probability within its leaf is divided by its smoothed count.
        """
        stored_rows, stored_choices, stored_masses, values = weights
        masses = np.zeros(len(self._words), np.float32)
        shared_indices = np.flatnonzero(self._sharing)
        seen, indices = find_row_entries(stored_rows, self._words[shared_indices])
        masses[shared_indices[seen]] = stored_masses[indices]
        leaves = assign_leaves(self._words, self._outputs, masses > 0)
        class_probs = softmax.choice_probabilities(self._outputs, self._bounds)

        for level in range(_WORD_STEP + 1):
            tokens, rows = self._rows(level, leaves)
            if not (n_tokens := len(tokens)):
                return
            unique_rows, row_indices = np.unique(rows.ravel(), return_inverse=True)
            entry_rows, stored_indices = find_row_entries(stored_rows, unique_rows)
            entries = entry_rows, stored_choices[stored_indices], values[stored_indices]
            if level == _WORD_STEP:
                targets = self._words[tokens].astype(np.uint32)
                mass = masses[tokens]
                prior = stored_masses[stored_indices], leaf_masses[leaves[tokens]]
                likelihoods, expected = _compute_word_probabilities(
                    row_indices, entries, targets, *prior
                )
                probs = likelihoods * mass
            else:
                leaves_per_child = BRANCHING_FACTOR ** (_WORD_STEP - level - 1)
                nodes, targets = np.divmod(
                    leaves[tokens] // leaves_per_child, BRANCHING_FACTOR
                )
                if level < TREE_DEPTH:
                    prior = class_probs[level]
                else:
                    prior = leaf_masses.reshape(
                        -1, BRANCHING_FACTOR, leaves_per_child
                    ).sum(axis=2)[nodes]
                likelihoods, expected = _compute_branch_probabilities(
                    row_indices, entries, targets, prior, learning
                )
                probs = likelihoods
                mass = np.zeros(n_tokens, np.float32)
            if not learning:
                yield tokens, likelihoods, None
                continue

            events = row_indices << 32 | np.tile(targets, len(FEATURES))
            keys, indices = np.unique(
                np.append(events, entry_rows << 32 | entries[1]), return_inverse=True
            )
            events, existing = indices[: len(events)], indices[len(events) :]
            observed = np.bincount(events, minlength=len(keys)).astype(np.float32)
            prob_sums = np.bincount(events, np.tile(probs, len(FEATURES)), len(keys))
            entry_masses = np.zeros(len(keys), np.float32)
            is_new = np.ones(len(keys), bool)
            entry_masses[events] = np.tile(mass, len(FEATURES))
            entry_masses[existing], prob_sums[existing], is_new[existing] = (
                stored_masses[stored_indices],
                expected,
                False,
            )
            entry_columns = (
                unique_rows[keys >> 32],
                keys.astype(np.uint32),
                entry_masses,
            )
            yield tokens, likelihoods, (
                *entry_columns,
                observed,
                prob_sums.astype(np.float32),
                is_new,
            )

    def log10_per_count(
        self, softmax: FactoredSoftmax, leaf_masses: np.ndarray, weights: Columns
    ) -> np.ndarray:
        """Return log10(P(token | preceding tokens) / smoothed count) for each token."""
        log_probs = -np.log10(
            np.where(self._sharing, 1, leaf_masses[self._outputs * LEAVES_PER_OUTPUT])
        )
        for tokens, likelihoods, _ in self._steps(
            softmax, leaf_masses, weights, learning=False
        ):
            log_probs[tokens] += np.log10(likelihoods)
        return log_probs

    def gradient(
        self, softmax: FactoredSoftmax, leaf_masses: np.ndarray, weights: Columns
    ) -> Columns:
        """Return the observed and expected counts of each weight's event.

        An event with no weight yet is not visible to other slices. To keep results independent of
        slicing, its expected count is accumulated only where it is observed, and
        `compute_weight_updates` scales that count up.
        """
        gradients = [
            result[2]
            for result in self._steps(softmax, leaf_masses, weights, learning=True)
        ]
        return sum_entries([np.concatenate(column) for column in zip(*gradients)])


def _compute_branch_probabilities(
    row_indices: np.ndarray,
    entries: Columns,
    targets: np.ndarray,
    prior: np.ndarray,
    learning: bool,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each token's target probability and, if `learning`, each entry's expected count."""
    entry_rows, choices, values = entries
    dense_weights = np.zeros((row_indices.max() + 1, BRANCHING_FACTOR), np.float32)
    dense_weights[entry_rows, choices] = values
    rows_by_feature = row_indices.reshape(len(FEATURES), -1)
    probs = np.exp(sum(dense_weights.take(rows, axis=0) for rows in rows_by_feature))
    probs *= prior
    probs /= probs.sum(axis=1, keepdims=True)
    likelihoods = probs[np.arange(len(targets)), targets]
    if not learning:
        return likelihoods, None
    expected = np.zeros(dense_weights.size)
    flat_probs = probs.ravel().astype(np.float64)
    for rows in rows_by_feature:
        np.add.at(
            expected,
            (rows[:, None] * BRANCHING_FACTOR + np.arange(BRANCHING_FACTOR)).ravel(),
            flat_probs,
        )
    return likelihoods, expected[entry_rows * BRANCHING_FACTOR + choices]


def _compute_word_probabilities(
    row_indices: np.ndarray,
    entries: Columns,
    targets: np.ndarray,
    masses: np.ndarray,
    leaf_masses: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's within-leaf probability per unit mass, and each entry's expected count.

    Words with no weight in the context keep their mass, so only weighted words are evaluated.
    """
    entry_rows, choices, values = entries
    sizes = np.bincount(entry_rows, minlength=row_indices.max() + 1)
    span_indices, entry_indices = expand_spans(
        batches.sizes_to_offsets(sizes)[row_indices], sizes[row_indices]
    )
    pairs, pair_indices = np.unique(
        span_indices % len(targets) << 32 | choices[entry_indices], return_inverse=True
    )
    tokens, mass = pairs >> 32, np.zeros(len(pairs))
    mass[pair_indices] = masses[entry_indices]
    factors = np.exp(np.bincount(pair_indices, values[entry_indices], len(pairs)))
    normalizers = leaf_masses + np.bincount(tokens, mass * (factors - 1), len(targets))
    target_factors = np.ones(len(targets))
    is_target = pairs.astype(np.uint32) == targets[tokens]
    target_factors[tokens[is_target]] = factors[is_target]
    return target_factors / normalizers, np.bincount(
        entry_indices, (mass * factors / normalizers[tokens])[pair_indices], len(values)
    )


def compute_weight_updates(gradient: Columns, damping: float) -> np.ndarray:
    """Compute weight deltas from a summed sparse gradient, as in `FactoredSoftmax.updated`.

    A new event's mean probability where it was observed is assumed to hold wherever its row occurs.
    """
    rows, _, _, observed, expected, is_new = gradient
    offsets = find_run_bounds(rows)
    row_totals = np.repeat(batches.segment_sums(observed, offsets), np.diff(offsets))
    expected = expected * np.where(is_new, row_totals / observed.clip(1), 1)
    return (observed - expected) / ((observed + expected) / 2 + damping) / len(FEATURES)
