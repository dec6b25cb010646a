"""A generalised suffix automaton, built once and then used for vectorised matching.

It accepts every substring of a set of integer sequences (Blumer et al., "Complete Inverted Files for
Efficient Text Retrieval and Analysis", 1987). After reading a text up to a given position, its state
and match length represent the longest such substring that ends there.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tickloom.llm.batches import PairMap

NO_PATTERN = -1

_LANE_LENGTH = 64


class _StateBuilder:
    """Builds the automaton's states incrementally. State 0 represents the empty string."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.depths = [0]

    def _add(self, transitions: dict[int, int], suffix_link: int, depth: int) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.depths.append(depth)
        return len(self.moves) - 1

    def _exact_target(self, state: int, symbol: int) -> int:
        """Follow a transition, first cloning the target state if it also represents longer strings."""
        target = self.moves[state][symbol]
        depth = self.depths[state] + 1
        if self.depths[target] == depth:
            return target
        clone = self.links[target] = self._add(
            dict(self.moves[target]), self.links[target], depth
        )
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.links[state]
        return clone

    def extend(self, state: int, symbol: int) -> int:
        """Extend the prefix represented by `state` with `symbol` and return the resulting state."""
        if symbol in self.moves[state]:
            return self._exact_target(state, symbol)
        new_state = self._add({}, 0, self.depths[state] + 1)
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_target(state, symbol)
        return new_state

    def of_windows(self, sequence: Sequence[int], width: int) -> set[int]:
        """Return the states of all n-grams of length `width` in an accepted sequence."""
        state, window_states = 0, []
        for symbol in sequence:
            state = self.moves[state][symbol]
            while self.depths[self.links[state]] >= width:
                state = self.links[state]
            window_states.append(state)
        return set(window_states[width - 1 :])


class SuffixAutomaton:
    """Matches patterns, defined as the n-grams of length `widths[i]` in `sequences[i]`.

    Identical n-grams share a pattern ID. For each ID, `sources` lists the sequences containing it,
    `widths` gives its length, and `shorter` gives its longest proper suffix that is also a pattern.
    """

    def __init__(self, sequences: Sequence[Sequence[int]], widths: Sequence[int]):
        builder = _StateBuilder()
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = builder.extend(state, symbol)

        sources_by_state = defaultdict(lambda: defaultdict(list))
        for sequence_id, (sequence, width) in enumerate(zip(sequences, widths)):
            for state in builder.of_windows(sequence, width):
                sources_by_state[state][width].append(sequence_id)

        patterns = []
        longest = [NO_PATTERN] * len(builder.moves)
        for state in np.argsort(builder.depths)[1:].tolist():
            longest[state] = longest[builder.links[state]]
            for width, sources in sorted(sources_by_state.get(state, {}).items()):
                patterns.append((sources, width, longest[state]))
                longest[state] = len(patterns) - 1

        # Append a sentinel entry for NO_PATTERN (-1) to index.
        sources, pattern_widths, suffix_patterns = zip(*patterns, ([], 0, NO_PATTERN))
        self.sources = pa.array(sources, pa.list_(pa.int32()))
        self.widths = np.array(pattern_widths, np.int32)
        self.shorter = np.array(suffix_patterns, np.int32)
        self._longest = np.array(longest, np.int32)
        self._links = np.array(builder.links, np.int32).clip(0)
        self._link_depths = np.array(builder.depths, np.int32)[self._links]
        self._moves = PairMap(
            {
                (state, symbol): target
                for state, transitions in enumerate(builder.moves)
                for symbol, target in transitions.items()
            }
        )

    def step(
        self, states: np.ndarray, lengths: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol and return the new states and match lengths."""
        targets = self._moves.get(states, symbols)
        lengths = lengths + 1
        unmatched = np.flatnonzero((targets < 0) & (states > 0))
        states = states[unmatched]
        while len(unmatched):
            lengths[unmatched] = self._link_depths[states] + 1
            states = self._links[states]
            targets[unmatched] = fallback_targets = self._moves.get(
                states, symbols[unmatched]
            )
            remaining = np.flatnonzero((fallback_targets < 0) & (states > 0))
            unmatched = unmatched[remaining]
            states = states[remaining]
        return targets.clip(0), lengths * (targets >= 0)

    def scan(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match at every position in a batch of texts.

        Vector lanes start at evenly spaced positions and advance in lockstep. Each continues into
        the next lane's range while it finds longer matches there, so no match is truncated.
        """
        is_continuation = np.ones(len(symbols) + 1, bool)
        is_continuation[offsets] = False
        best_states = np.zeros(len(symbols), np.int32)
        best_lengths = np.full(len(symbols), -1, np.int32)
        positions = np.arange(0, len(symbols), _LANE_LENGTH)
        states = lengths = np.zeros(len(positions), np.int32)
        while len(positions):
            same_text = is_continuation[positions]
            states, lengths = self.step(
                states * same_text, lengths * same_text, symbols[positions]
            )
            is_longer = lengths > best_lengths[positions]
            positions = positions[is_longer]
            states = states[is_longer]
            lengths = lengths[is_longer]
            best_states[positions], best_lengths[positions] = states, lengths
            num_active = np.searchsorted(positions, len(symbols) - 1)
            positions = positions[:num_active] + 1
            states = states[:num_active]
            lengths = lengths[:num_active]
        return best_states, best_lengths

    def longest_patterns(self, states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the ID of the longest pattern that is a suffix of each match, or `NO_PATTERN`."""
        patterns = self._longest[states]
        while (too_long := self.widths[patterns] > lengths).any():
            patterns[too_long] = self.shorter[patterns[too_long]]
        return patterns
