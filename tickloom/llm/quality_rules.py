"""Rule-based quality filtering, as one projection of built-in functions.

A table of thresholds on length, symbol, stop-word and line ratios is compiled into a single
expression. It needs no shuffle and no Python, and takes O(n log n) for a text of n words. The
measures follow Rae et al., "Scaling Language Models" (2021), appendix A.1.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tickloom.llm.expressions import (
    let,
    null_to_empty,
    with_struct_fields,
    extract_words,
)
from tickloom.llm.stop_words import STOP_WORDS

_WINDOW_WORDS = 3
_POSITION_BITS = 32


class Rule(NamedTuple):
    """Inclusive limits for a count, or for its ratio to the count `per`."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        """A ratio to nothing breaks no rule."""
        value = counts[self.count]
        value = try_divide(value, counts[self.per]) if self.per else value
        return coalesce(
            (value < lit(self.least)) | (value > lit(self.most)), lit(False)
        )


#: What makes a text useless in any language.
BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", most=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", least=2.5, most=12),
    Rule("symbols", "n_symbols", per="n_words", most=0.1),
    Rule("few_stop_words", "n_stop_words", per="n_words", least=0.02),
    Rule("repeated_lines", "dup_line_chars", per="line_chars", most=0.3),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def _filter_duplicated(values: Column, key: Callable[[Column], Column]) -> Column:
    """The values that share their key with another. They must sort by that key first."""

    def beside_an_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda value, at: (key(value) == key(get(ordered, at - 1)))
            | (key(value) == key(get(ordered, at + 1))),
        )

    return let(sort_array(values), beside_an_equal)


def _count_repeated_ngram_words(words: Column) -> Column:
    """How many words lie in a window that occurs more than once.

    Sorting plain numbers, each a hash above a position, finds the few windows worth comparing.
    """

    def hashed(first: Column, start: Column) -> Column:
        rest = [words[start + offset] for offset in range(1, _WINDOW_WORDS)]
        return shiftleft(xxhash64(first, *rest), _POSITION_BITS) + start

    def spelled(number: Column) -> Column:
        start = number.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        text = array_join(F.slice(words, start + 1, _WINDOW_WORDS), " ")
        return struct(text.alias("text"), start.alias("start"))

    firsts = F.slice(words, 1, greatest(size(words) - _WINDOW_WORDS + 1, lit(0)))
    suspects = _filter_duplicated(
        transform(firsts, hashed), lambda n: shiftright(n, _POSITION_BITS)
    )
    starts = _filter_duplicated(
        transform(suspects, spelled), lambda window: window["text"]
    )["start"]
    covered = transform(
        starts, lambda at: array(*(at + n for n in range(_WINDOW_WORDS)))
    )
    return size(array_distinct(flatten(covered)))


def _ends_in_ellipsis(line: Column) -> Column:
    stripped = rtrim(line, lit(" \t\v\f\r"))
    return stripped.endswith("...") | stripped.endswith("…")


def _compute_counts(parts: Column, stop_words: Collection[str]) -> Column:
    words = parts["words"]
    lines = parts["lines"]
    distinct_lines = array_distinct(parts["lines"])
    stop_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def characters(texts: Column) -> Column:
        return length(array_join(texts, ""))

    def lines_where(test: Callable[[Column], Column]) -> Column:
        return size(F.filter(lines, test))

    counts = {
        "n_words": size(words),
        "word_chars": characters(words),
        "n_symbols": regexp_count(parts["text"], lit("[#*$%&|<>]")),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(stop_forms))),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_lines": size(lines),
        "line_chars": characters(lines),
        "n_dup_lines": size(lines) - size(distinct_lines),
        "dup_line_chars": characters(lines) - characters(distinct_lines),
        "n_bullet_lines": lines_where(lambda line: line.rlike(r"^\s*[-*•‣◦▪]\s")),
        "n_ellipsis_lines": lines_where(_ends_in_ellipsis),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _evaluate_rules(rules: Sequence[Rule], stop_words: Collection[str]) -> Column:
    def judged(counts: Column) -> Column:
        broken = array(*(when(rule.is_broken(counts), rule.name) for rule in rules))
        failed = array_compact(broken.cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    text = null_to_empty("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    parts = struct(
        text.alias("text"), extract_words(text).alias("words"), lines.alias("lines")
    )
    return let(let(parts, lambda bound: _compute_counts(bound, stop_words)), judged)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add every count that a rule can use, the names of the `failed_rules`, and `kept`.

    Words lie between ASCII white space, and only lines with a word count. A duplicate line equals
    an earlier one. `n_repeat_words` counts the words in any three-word window that occurs twice.
    A null or empty text has 0 for every count. Each row is judged alone, repeated or not.
    """
    return with_struct_fields(docs, _evaluate_rules(rules, stop_words))


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The documents that `apply_rules` keeps, unchanged."""
    return docs.filter(_evaluate_rules(rules, stop_words)["kept"].eqNullSafe(True))
