"""Term extraction and feature selection for document classification.

A term is a word or a stem: the first four to seven bytes of a longer word, followed by `*`. Words
are runs of letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, xxhash64

from tickloom.llm import batches

STEM_MARKER = b"*"
#: A term's strength in a text is its length-normalized count, capped at this value.
FULL_STRENGTH = 3

_STEM_BYTES = 4, 5, 6, 7
# Long texts contain terms by chance, so counts are length-normalized: halved at this many words.
_HALVING_WORDS = 1000


class TermHits(NamedTuple):
    """A sparse document-term matrix sorted by text: `(texts[i], terms[i])` has `strengths[i]`."""

    texts: np.ndarray
    terms: np.ndarray
    strengths: np.ndarray


class TermBatch:
    """A batch of texts, tokenized once for repeated term lookups."""

    def __init__(self, texts: pa.Array):
        words = batches.split_words(texts, batches.NOT_ALPHANUMERIC)
        encoded_words = words.values.dictionary_encode()
        distinct_words = encoded_words.dictionary
        word_lengths = pc.binary_length(encoded_words.dictionary).to_numpy()
        terms = [distinct_words]
        self._forms = [np.arange(len(distinct_words))]
        for stem_length in _STEM_BYTES:
            longer_words = distinct_words.filter(word_lengths > stem_length)
            stems = pc.binary_replace_slice(
                longer_words, stem_length, 2**31, STEM_MARKER
            )
            encoded_stems = stems.dictionary_encode()
            word_to_term = np.full(len(distinct_words), -1)
            word_to_term[word_lengths > stem_length] = (
                sum(map(len, terms)) + encoded_stems.indices.to_numpy()
            )
            terms.append(encoded_stems.dictionary)
            self._forms.append(word_to_term)
        self.texts = texts
        self.terms = pa.concat_arrays(terms)
        self._owners = batches.offsets_to_parent_indices(words.bounds)
        self._words = encoded_words.indices.to_numpy()
        self._dilution = 1 + np.diff(words.bounds) / _HALVING_WORDS

    def _hits(self, term_ids: np.ndarray, is_selected: np.ndarray) -> TermHits:
        packed_keys = []
        for word_to_term in self._forms:
            positions = np.flatnonzero(
                (is_selected[word_to_term] & (word_to_term >= 0)).take(self._words)
            )
            packed_keys.append(
                self._owners[positions] << 32
                | term_ids[word_to_term[self._words[positions]]]
            )
        unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
        text_indices, term_indices = np.divmod(unique_keys, 2**32)
        strengths = np.ceil(counts / self._dilution[text_indices]).clip(
            max=FULL_STRENGTH
        )
        return TermHits(text_indices, term_indices, strengths.astype(np.int64))

    def all_hits(self) -> TermHits:
        """Return the hits for all terms in each text, with term ids indexing into `terms`."""
        return self._hits(np.arange(len(self.terms)), np.ones(len(self.terms), bool))

    def hits(self, vocabulary: Sequence[bytes]) -> TermHits:
        """Return the vocabulary hits in each text, with term ids indexing into `vocabulary`."""
        term_ids = batches.lookup_vocabulary_indices(
            pa.array(vocabulary, pa.binary()), self.terms
        )
        return self._hits(term_ids, term_ids < len(vocabulary))


#: Returns a label between 0 and 1 for each row of a batch.
Labeller = Callable[[pa.RecordBatch, TermBatch], np.ndarray]


def select_predictive_terms(
    docs: DataFrame, labeller: Labeller, min_precision: float = 0.65
) -> list[bytes]:
    """Return the terms with at least `min_precision` of their total strength in texts labelled 1.

    Precision is smoothed with one negative pseudo-document per term, so that a single text is not
    enough to select a term.
    """

    def sum_term_strengths(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_text_batches(record_batches):
            term_batch = TermBatch(batch["text"])
            hits, labels = term_batch.all_hits(), labeller(batch, term_batch)
            total_strengths, positive_strengths = (
                np.bincount(hits.terms, weights, len(term_batch.terms)).astype(
                    np.float64
                )
                for weights in (hits.strengths, hits.strengths * labels[hits.texts])
            )
            yield pa.record_batch(
                {
                    "term": term_batch.terms,
                    "held": total_strengths,
                    "flagged": positive_strengths,
                }
            )

    partial_sums = docs.mapInArrow(
        sum_term_strengths, "term binary, held double, flagged double"
    )
    totals = partial_sums.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("held", "flagged"))
    )
    predictive_terms = totals.filter(
        col("flagged") >= min_precision * (col("held") + 2)
    )
    terms_table = predictive_terms.select(
        "term", F.round("flagged", 6).alias("flagged")
    ).toArrow()
    return terms_table.sort_by([("flagged", "descending"), ("term", "ascending")])[
        "term"
    ].to_pylist()


def aggregate_labelled_hits(
    docs: DataFrame, labeller: Labeller, vocabulary: Sequence[bytes]
) -> tuple[TermHits, np.ndarray, np.ndarray]:
    """Group documents by their hits and return each group's hits, document count and label sum."""

    def featurize(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_text_batches(record_batches):
            term_batch = TermBatch(batch["text"])
            hits = term_batch.hits(vocabulary)
            offsets = np.searchsorted(hits.texts, np.arange(len(batch) + 1))
            packed_hits = batches.to_list_array(
                hits.terms * (FULL_STRENGTH + 1) + hits.strengths, offsets
            )
            yield pa.record_batch(
                {"hits": packed_hits, "label": labeller(batch, term_batch)}
            )

    features = docs.mapInArrow(featurize, "hits array<long>, label double")
    aggregated_df = features.groupBy("hits").agg(
        count("*").alias("held"), F.sum("label").alias("flagged")
    )
    table = aggregated_df.orderBy(desc("held"), xxhash64("hits")).toArrow()
    packed_hits, offsets = batches.flatten_lists(table["hits"].combine_chunks())
    hits = TermHits(
        batches.offsets_to_parent_indices(offsets),
        *np.divmod(packed_hits.to_numpy(), FULL_STRENGTH + 1)
    )
    return hits, table["held"].to_numpy(), table["flagged"].to_numpy()
