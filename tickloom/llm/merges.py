"""Byte-pair encoding (BPE) of words by dynamic programming over their prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair re-encodes to itself
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Each prefix therefore has a
unique last token: the suffix match that is compatible with the last token of the remaining
prefix. Encoding time is linear in the word length.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from tickloom.llm.automaton import SuffixAutomaton
from tickloom.llm.batches import PairMap

# Longer words are too rare to benefit from vectorization and are faster to encode individually.
_LONGEST_BATCHED_WORD = 256
_NO_TOKEN = -1
_NO_MERGE_RANK = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge table. Token IDs go to the base symbols first, then to merges in rank order."""

    def __init__(self, symbols: int, merges: Sequence[tuple[int, int]]):
        self._symbols = symbols
        self._parts = [(symbol, symbol) for symbol in range(symbols)] + list(merges)
        self._left_parts, self._right_parts = np.array(self._parts, np.int32).T.copy()
        self._merged = {pair: token for token, pair in enumerate(merges, symbols)}
        self._merged_in_bulk = PairMap(self._merged)

        # A token is unreachable if its own symbol sequence does not encode to it.
        expansions = {symbol: [symbol] for symbol in range(symbols)}
        for (left, right), token in self._merged.items():
            if (
                left in expansions
                and right in expansions
                and self._compatible(left, right, token)
            ):
                expansions[token] = expansions[left] + expansions[right]
        self._automaton = SuffixAutomaton(
            [*expansions.values()], [*map(len, expansions.values())]
        )
        self._tokens = np.array([*expansions], np.int32)[
            self._automaton.sources.flatten()
        ]
        self._widths = np.zeros(len(self._parts), np.int32)
        self._widths[self._tokens] = self._automaton.widths[:-1]

    def _compatible(
        self, left: int, right: int, rank_limit: int = _NO_MERGE_RANK
    ) -> bool:
        """Check that no cross-boundary merge takes priority, undoing merges in reverse order."""
        while self._merged.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            if max(left, right) < self._symbols:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                # Rank ties go to the leftmost merge, which here is the cross-boundary one.
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def _all_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorized version of `_compatible`, returning one boolean per pair."""
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        rank_limit = _NO_MERGE_RANK
        while len(pair_indices):
            boundary_ranks = self._merged_in_bulk.get(left, right)
            has_conflict = (boundary_ranks >= 0) & (boundary_ranks < rank_limit)
            is_compatible[pair_indices[has_conflict]] = False
            pending = np.flatnonzero(
                ~has_conflict & (np.maximum(left, right) >= self._symbols)
            )
            pair_indices = pair_indices[pending]
            left = left[pending]
            right = right[pending]
            left_is_newer = left > right
            rank_limit = np.maximum(left, right + 1)
            left = np.where(left_is_newer, self._right_parts[left], left)
            right = np.where(left_is_newer, right, self._left_parts[right])
        return is_compatible

    def _last_tokens(
        self,
        last_tokens: np.ndarray,
        positions: np.ndarray,
        patterns: np.ndarray,
        prefix_length: int,
    ) -> np.ndarray:
        """Return the last token of each equal-length prefix ending at `positions`.

        Suffix matches are tried from longest to shortest.
        """
        pending = np.flatnonzero(self._automaton.widths[patterns] < prefix_length)
        while len(pending):
            tokens = self._tokens[patterns[pending]]
            pending = pending[
                ~self._all_compatible(
                    last_tokens[positions[pending] - self._widths[tokens]], tokens
                )
            ]
            patterns[pending] = self._automaton.shorter[patterns[pending]]
        return self._tokens[patterns]

    def _encode_together(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return the token ending at each position, if any. Shared prefixes are encoded once."""
        last_tokens = np.empty(len(symbols), np.int32)
        positions = starts
        active_stops = stops
        prefix_length = 1
        prefix_ids = np.zeros(len(positions), np.int64)
        states = match_lengths = np.zeros(1, np.int32)
        while len(positions):
            prefix_ids, unique_keys = pd.factorize(
                prefix_ids * self._symbols + symbols[positions]
            )
            parents, next_symbols = np.divmod(unique_keys, self._symbols)
            states, match_lengths = self._automaton.step(
                states[parents], match_lengths[parents], next_symbols
            )
            prefix_positions = np.empty(len(unique_keys), np.int64)
            prefix_positions[prefix_ids] = positions
            patterns = self._automaton.longest_patterns(states, match_lengths)
            last_tokens[positions] = self._last_tokens(
                last_tokens, prefix_positions, patterns, prefix_length
            )[prefix_ids]
            active = np.flatnonzero(positions + 1 < active_stops)
            positions = positions[active] + 1
            active_stops = active_stops[active]
            prefix_ids = prefix_ids[active]
            prefix_length += 1

        emitted = np.full(len(symbols), _NO_TOKEN, np.int32)
        positions = stops - 1
        while len(positions):
            emitted[positions] = tokens = last_tokens[positions]
            positions = positions - self._widths[tokens]
            pending = np.flatnonzero(positions >= starts)
            positions = positions[pending]
            starts = starts[pending]
        return emitted

    def _encode_alone(self, word: np.ndarray) -> list[int]:
        """Single-word version of `_encode_together`."""
        automaton, last_tokens = self._automaton, []
        matches = automaton.longest_patterns(
            *automaton.scan(word, np.array([0, len(word)]))
        )
        for pattern in matches.tolist():
            while True:
                token = self._tokens.item(pattern)
                width = automaton.widths.item(pattern)
                if width > len(last_tokens) or self._compatible(
                    last_tokens[-width], token
                ):
                    break
                pattern = automaton.shorter.item(pattern)
            last_tokens.append(token)

        emitted = [_NO_TOKEN] * len(word)
        position = len(word) - 1
        while position >= 0:
            emitted[position] = last_tokens[position]
            position -= self._widths.item(last_tokens[position])
        return emitted

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, given as symbols and offsets, into token IDs and offsets."""
        starts, stops = offsets[:-1], offsets[1:]
        is_short = stops - starts <= _LONGEST_BATCHED_WORD
        emitted = self._encode_together(symbols, starts[is_short], stops[is_short])
        for start, stop in zip(starts[~is_short], stops[~is_short]):
            emitted[start:stop] = self._encode_alone(symbols[start:stop])
        token_ends = np.flatnonzero(emitted != _NO_TOKEN)
        return emitted[token_ends], np.searchsorted(token_ends, offsets)
