"""Detect and remove benchmark contamination in training documents.

The words of the benchmark items are indexed in a generalised suffix automaton. Each task streams
its documents through it to find the longest match at each word, so documents are never shuffled.

Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased, so matching
ignores punctuation and whitespace.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_union,
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    length,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from tickloom.llm import batches
from tickloom.llm.automaton import NO_PATTERN, SuffixAutomaton
from tickloom.llm.corpus import staged
from tickloom.llm.expressions import (
    unique_column_name,
    null_to_empty,
    with_struct_fields,
)

#: Maximum bytes of benchmark text per automaton. A task needs about ten times this much memory.
AUTOMATON_BYTES = 8 * 2**20

_MOST_BROADCAST_KEYS = 1_000_000
_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_OVERLAP_TYPE = (
    "struct<n_words: long, n_hit: long, longest_match: long, item_ids: array<string>, "
    f"spans: {_SPANS_TYPE}, remainder: string, matches_anew: boolean>"
)


@dataclass(frozen=True)
class MatchThresholds:
    """A match qualifies if it has at least `words` words or a `coverage` fraction of its item."""

    words: int = 10
    coverage: float = 1.0

    def window(self, item_word_count: int) -> int:
        return max(1, min(self.words, math.ceil(self.coverage * item_word_count)))


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first.astype(np.int64) << 32 | second), 2**32)


def _span_byte_offsets(
    overlaps: pa.StructArray, text_offsets: np.ndarray
) -> list[np.ndarray]:
    """Return span starts and stops as byte offsets into the concatenated texts."""
    spans, offsets = batches.flatten_lists(overlaps.field("spans"))
    return [
        field.to_numpy() + text_offsets[batches.offsets_to_parent_indices(offsets)]
        for field in spans.flatten()
    ]


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StringArray:
    """Replace each span with a newline, returning null for texts without spans."""
    remainders = [None] * len(texts)
    for row in np.flatnonzero(spans.value_lengths()):
        data = texts[row].as_buffer().to_pybytes()
        starts, stops = (field.to_pylist() for field in spans[row].values.flatten())
        segments = (
            data[start:stop] for start, stop in zip([0, *stops], [*starts, len(data)])
        )
        remainders[row] = b"\n".join(segments).decode(errors="replace")
    return pa.array(remainders, pa.string())


class _ItemIndex:
    """A suffix automaton index for matching batches of text against a set of benchmark items."""

    def __init__(self, items: pa.Table, limits: MatchThresholds):
        words = batches.split_words(
            items["text"].combine_chunks(), batches.NOT_ALPHANUMERIC
        )
        dict_array = words.values.dictionary_encode()
        sequences = batches.to_list_array(dict_array.indices, words.bounds).to_pylist()
        self._ids = items["item_id"].combine_chunks()
        self._vocabulary = dict_array.dictionary
        self._automaton = SuffixAutomaton(
            sequences, [limits.window(len(s)) for s in sequences]
        )

    def _item_ids(
        self, text_indices: np.ndarray, windows: np.ndarray, num_texts: int
    ) -> pa.ListArray:
        """Return, per text, the IDs of items with a matched window or a window that is its suffix."""
        matches = []
        while not matches or len(text_indices):
            text_indices, windows = _distinct_pairs(text_indices, windows)
            item_indices, offsets = batches.flatten_lists(
                self._automaton.sources.take(windows)
            )
            matches.append(
                (
                    text_indices[batches.offsets_to_parent_indices(offsets)],
                    item_indices.to_numpy(),
                )
            )
            windows = self._automaton.shorter[windows]
            text_indices = text_indices[windows != NO_PATTERN]
            windows = windows[windows != NO_PATTERN]
        text_indices, item_indices = _distinct_pairs(
            *map(np.concatenate, zip(*matches))
        )
        return batches.to_list_array(
            self._ids.take(item_indices),
            np.searchsorted(text_indices, np.arange(num_texts + 1)),
        )

    def _match(self, texts: pa.Array) -> tuple[batches.Words, np.ndarray, np.ndarray]:
        """Return the words, plus the longest match length and the window ending at each word."""
        words = batches.split_words(texts, batches.NOT_ALPHANUMERIC)
        symbols = batches.lookup_vocabulary_indices(self._vocabulary, words.values)
        states, lengths = self._automaton.scan(symbols, words.bounds)
        return words, lengths, self._automaton.longest_patterns(states, lengths)

    def any_match(self, texts: pa.Array) -> np.ndarray:
        """Return whether each text has a qualifying match."""
        words, _, windows = self._match(texts)
        return batches.segment_sums(windows != NO_PATTERN, words.bounds) > 0

    def overlaps(self, texts: pa.Array, earlier: pa.StructArray) -> pa.StructArray:
        """Compute each text's overlap with these items, merging in hits and spans from `earlier`."""
        words, lengths, windows = self._match(texts)
        text_indices = batches.offsets_to_parent_indices(words.bounds)
        text_offsets = batches.flatten_strings(texts)[1]
        match_ends = np.flatnonzero(windows != NO_PATTERN)

        deltas = np.zeros(len(windows) + 1, np.int32)
        previous_ranges = [
            np.searchsorted(words.starts, pos)
            for pos in _span_byte_offsets(earlier, text_offsets)
        ]
        current_ranges = (
            match_ends + 1 - self._automaton.widths[windows[match_ends]],
            match_ends + 1,
        )
        for starts, stops in (previous_ranges, current_ranges):
            np.add.at(deltas, starts, 1)
            np.add.at(deltas, stops, -1)
        hits = np.flatnonzero(np.cumsum(deltas))
        # Add the text index so that a run of hits cannot cross a text boundary.
        is_boundary = np.diff(hits + text_indices[hits], prepend=-2, append=-2) != 1
        run_starts = hits[is_boundary[:-1]]
        run_ends = hits[is_boundary[1:]]
        byte_ranges = batches.to_struct_array(
            start=(
                words.starts[run_starts] - text_offsets[text_indices[run_starts]]
            ).astype(np.int32),
            stop=(words.ends[run_ends] - text_offsets[text_indices[run_ends]]).astype(
                np.int32
            ),
        )
        spans = batches.to_list_array(
            byte_ranges, np.searchsorted(run_starts, words.bounds)
        )
        remainders = _remove_spans(texts, spans)
        max_lengths = earlier.field("longest_match").to_numpy().copy()
        np.maximum.at(max_lengths, text_indices[match_ends], lengths[match_ends])
        return batches.to_struct_array(
            n_words=np.diff(words.bounds),
            n_hit=np.diff(np.searchsorted(hits, words.bounds)),
            longest_match=max_lengths,
            item_ids=self._item_ids(
                text_indices[match_ends], windows[match_ends], len(texts)
            ),
            spans=spans,
            remainder=remainders,
            matches_anew=self.any_match(remainders),
        )


def _find_candidate_keys(
    docs_df: DataFrame, key: Column, indexes: Sequence[Broadcast]
) -> DataFrame:
    """Return the keys of matching documents, broadcast if small. Scans once per automaton."""

    def find_matching_keys(index: Broadcast) -> DataFrame:
        has_match_udf = batches.make_text_udf(
            lambda texts: pa.array(index.value.any_match(texts)), "boolean"
        )
        return staged(
            docs_df.filter(has_match_udf("text")).select(key.alias("key")), "matches"
        )

    keys_df = staged(
        reduce(DataFrame.union, map(find_matching_keys, indexes)).distinct(), "suspects"
    )
    return broadcast(keys_df) if keys_df.count() <= _MOST_BROADCAST_KEYS else keys_df


def _apply_indexes(
    docs_df: DataFrame, name: str, indexes: Sequence[Broadcast]
) -> DataFrame:
    """Add the overlap column, cycling through the automata until each has checked the final remainder."""
    empty_overlap_json = '{"longest_match": 0, "item_ids": [], "spans": []}'
    docs_df = docs_df.withColumn(
        name, from_json(lit(empty_overlap_json), _OVERLAP_TYPE)
    )
    previous = col(name)
    for iteration, index in enumerate([*indexes, *indexes[:-1]]):
        overlap_udf = batches.make_text_udf(
            lambda *columns, index=index: index.value.overlaps(*columns), _OVERLAP_TYPE
        )
        current = overlap_udf("text", name)
        item_ids = sort_array(array_union(current["item_ids"], previous["item_ids"]))
        has_new_match = current["matches_anew"] | (
            previous["matches_anew"] & lit(iteration >= len(indexes))
        )
        merged = current.withField("item_ids", item_ids).withField(
            "matches_anew", has_new_match
        )
        # Stage the rows between passes so that a task never holds two automata in memory.
        docs_df = (
            staged(docs_df, "decontamination") if iteration else docs_df
        ).withColumn(name, merged)
    return docs_df


class Benchmark:
    """Test items, given as `item_id` and `text`, that training data must not contain.

    Items totalling more than `automaton_bytes` are partitioned across several automata. The result
    is the same, but each automaton costs an extra scan of the documents. Items without words never
    match. Rows that share an ID count as one item, and a null ID is reported as the empty string.
    """

    def __init__(
        self,
        items_df: DataFrame,
        limits: MatchThresholds = MatchThresholds(),
        automaton_bytes: int = AUTOMATON_BYTES,
    ):
        item_id = null_to_empty(col("item_id").cast("string")).alias("item_id")
        self._items = items_df.select(item_id, "text").distinct()
        self._limits = limits
        item_bytes = octet_length("item_id") + octet_length("text")
        total_bytes = self._items.agg(F.sum(item_bytes)).first()[0]
        self._parts = math.ceil((total_bytes or 1) / automaton_bytes)

    def _shared_index(self, items_df: DataFrame) -> Broadcast:
        index = _ItemIndex(items_df.dropna().toArrow(), self._limits)
        return batches.broadcast_model(items_df.sparkSession, index)

    @cached_property
    def _indexes(self) -> list[Broadcast]:
        partition_id = pmod(xxhash64("item_id", "text"), lit(self._parts))
        return [
            self._shared_index(self._items.filter(partition_id == i))
            for i in range(self._parts)
        ]

    def _with_overlap(self, docs_df: DataFrame, name: str) -> DataFrame:
        """Add the overlap column. To limit staging, only matching rows go through multiple automata."""
        if self._parts == 1:
            return _apply_indexes(docs_df, name, self._indexes)
        # Hash the ID too so duplicate texts don't form a hot key. A collision only adds a candidate.
        key = xxhash64(*sorted({"doc_id"} & set(docs_df.columns)), "text")
        keyed_df = docs_df.withColumn(name, key)
        keys_df = _find_candidate_keys(docs_df, key, self._indexes).toDF(name)
        clean_df, candidates_df = (
            keyed_df.join(keys_df, name, how).drop(name) for how in ("anti", "semi")
        )
        clean_overlap_df = _apply_indexes(
            clean_df, name, [self._shared_index(self._items.limit(0))]
        )
        return clean_overlap_df.union(
            _apply_indexes(candidates_df, name, self._indexes)
        )

    def find_in(self, docs_df: DataFrame) -> DataFrame:
        """Add columns describing each document's overlap with the benchmark items.

        `n_hit` of its `n_words` words fall in qualifying matches, the longest of which has
        `longest_match` words. `item_ids` lists the matched items, sorted as strings. `spans` holds
        the runs of matched words as UTF-8 byte ranges [`start`, `stop`). `remainder` is the text
        with those spans removed, or null if there are none, and `matches_anew` indicates whether
        the removal creates a new match. Null and empty texts have no words. Duplicate rows are kept.
        """
        overlap_col = unique_column_name(docs_df, "_overlap")
        return with_struct_fields(
            self._with_overlap(docs_df, overlap_col), col(overlap_col)
        ).drop(overlap_col)

    def remove_from(self, docs_df: DataFrame, max_hit_ratio: float = 0.5) -> DataFrame:
        """Replace each matched span in `text` with a newline, and update `n_chars` if present.

        A document is dropped if its fraction of matched words exceeds `max_hit_ratio`, or if the
        words around a removed span form a new match. Documents without a match, including null and
        empty ones, are returned unchanged.
        """
        overlap_col = unique_column_name(docs_df, "_overlap")
        overlap = col(overlap_col)
        remainder = col(overlap_col)["remainder"]
        should_keep = (
            overlap["n_hit"] <= max_hit_ratio * overlap["n_words"]
        ) & ~overlap["matches_anew"]
        updates = {"text": coalesce(remainder, "text")}
        if "n_chars" in docs_df.columns:
            updates["n_chars"] = coalesce(length(remainder), "n_chars")
        # Drop rows with explode: a filter would be pushed down and make Spark run the UDF twice.
        explode_filter = explode(array_repeat(lit(0), should_keep.cast("int")))
        cleaned_df = self._with_overlap(docs_df, overlap_col).withColumns(updates)
        return cleaned_df.withColumn(overlap_col, explode_filter).drop(overlap_col)
