"""Cheap, noisy labelling functions for toxic text. Each one flags a document or abstains."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from tickloom.llm.terms import FULL_STRENGTH, STEM_MARKER, TermHits, TermBatch

# Abusive words, by category and language.
_TOXIC_WORDS = {
    "stupidity": "cretin dimwit dumb fool idiot idiotic idiots imbecile moron morons stupid",
    "worthlessness": "loser losers lowlife pathetic useless worthless",
    "filth": "disgusting filth garbage repulsive scum scumbag trash vermin vile",
    "mockery": "buffoon clown clowns coward creep freak jerk",
    "profanity": "asshole bastard bitch bullshit fuck fucker fucking shit",
    "german": "abschaum arschloch depp dummkopf mistkerl scheiße trottel vollidiot",
    "spanish": "cabrón escoria estúpido gilipollas idiota imbécil mierda pendejo",
    "french": "abruti connard connasse crétin imbécile merde ordure salaud",
}
# RE2 patterns for abusive language.
_TOXIC_PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:an? |so )?(?:dumb|fool|idiot|loser|moron|stupid)\b",
    "hostility": r"(?i)\b(?:go to hell|i hate you|kill you(?:rself)?|nobody likes you|shut up)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch)",
    "shouting": r"[A-Z]{3,}!* [A-Z]{3,}!!",
}

_LEXICONS_PER_KIND = 2


class Lexicon(NamedTuple):
    """Flags a text when the total strength of its matching terms reaches the `least` threshold."""

    name: str
    terms: frozenset[bytes]
    least: int = 1


class Pattern(NamedTuple):
    """Flags a text that contains a match for a regular expression."""

    name: str
    expression: str


LabellingFunction = Lexicon | Pattern

LABELLING_FUNCTIONS = (
    *(
        Lexicon(name, frozenset(words.encode().split()))
        for name, words in _TOXIC_WORDS.items()
    ),
    Lexicon(
        "several_words",
        frozenset(" ".join(_TOXIC_WORDS.values()).encode().split()),
        least=2,
    ),
    *(Pattern(name, expression) for name, expression in _TOXIC_PATTERNS.items()),
)


def apply_labelling_functions(
    batch: TermBatch, lfs: Sequence[LabellingFunction]
) -> np.ndarray:
    """Return a label matrix with one row per text and a 1 for each function that flags it."""
    vocabulary = sorted(
        {term for lf in lfs if isinstance(lf, Lexicon) for term in lf.terms}
    )
    hits = batch.hits(vocabulary)

    def flag_texts(lf: LabellingFunction) -> np.ndarray:
        if isinstance(lf, Pattern):
            matches = pc.match_substring_regex(batch.texts, lf.expression)
            return matches.fill_null(False).to_numpy(zero_copy_only=False)
        in_lexicon = np.array([term in lf.terms for term in vocabulary], bool)
        scores = np.bincount(
            hits.texts, hits.strengths * in_lexicon[hits.terms], len(batch.texts)
        )
        return scores >= lf.least

    return np.column_stack([flag_texts(lf) for lf in lfs]).astype(np.int64)


def _greedy_set_cover(
    hits: TermHits, weights: np.ndarray, available: np.ndarray
) -> list[int]:
    """Greedily select a small set of available terms that covers the weighted texts.

    A benign word that happens to occur in toxic texts has no gain once those texts are covered.
    """
    selected, weights = [], weights.copy()
    while available.any():
        hit_weights = weights[hits.texts] * hits.strengths
        gains = np.bincount(hits.terms, hit_weights, len(available)) * available
        if gains.max() <= FULL_STRENGTH:
            break
        selected.append(int(gains.argmax()))
        weights[hits.texts[hits.terms == selected[-1]]] = 0
    return selected


def _terms_overlap(term: bytes, other: bytes) -> bool:
    """Return whether a single word can match both terms."""
    first = term.rstrip(STEM_MARKER)
    second = other.rstrip(STEM_MARKER)
    return first.startswith(second) or second.startswith(first)


def mine_lexicons(
    candidates: Sequence[bytes], hits: TermHits, toxic_counts: np.ndarray
) -> list[Lexicon]:
    """Mine word and stem lexicons that each cover some toxic texts, plus their union per kind.

    `toxic_counts` is the number of texts represented by each row of hits. These texts may be
    duplicates, so each row is weighted by the square root of its count.
    """
    is_stem = np.array([term.endswith(STEM_MARKER) for term in candidates], bool)
    lexicons = []
    for kind, available in (("words", ~is_stem), ("stems", is_stem)):
        all_terms = frozenset()
        for index in range(1, _LEXICONS_PER_KIND + 1):
            terms = frozenset(
                candidates[term]
                for term in _greedy_set_cover(hits, np.sqrt(toxic_counts), available)
            )
            available[
                [
                    any(_terms_overlap(term, used) for used in terms)
                    for term in candidates
                ]
            ] = False
            lexicons.append(Lexicon(f"mined_{kind}_{index}", terms, least=2))
            all_terms |= terms
        lexicons.append(Lexicon(f"mined_{kind}", all_terms, least=2))
    return lexicons
