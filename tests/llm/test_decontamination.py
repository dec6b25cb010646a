import random

import numpy as np
import pytest

from tests.comparing import assert_rows_equal, assert_same_result
from tests.llm.corpora import (
    BENCHMARK_ITEM,
    make_documents_df,
    make_df,
    plan_of,
    prose,
    run_sql,
    with_conflicting_columns,
)
from tickloom.llm import decontamination
from tickloom.llm.automaton import SuffixAutomaton
from tickloom.llm.batches import sizes_to_offsets
from tickloom.llm.corpus import staged
from tickloom.llm.decontamination import Benchmark, MatchThresholds
from tickloom.llm.queries import benchmark_overlap
from tickloom.llm.statements import BENCHMARK_HITS_SQL


def make_benchmark(spark, texts, **options):
    return Benchmark(make_df(spark, "benchmark", enumerate(texts)), **options)


def test_benchmark_overlap_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, BENCHMARK_HITS_SQL)
    assert any(expected["contaminated"].to_pylist())
    assert_same_result(benchmark_overlap(spark, corpus_dir), expected)


@pytest.mark.parametrize("seed", range(10))
def test_automaton_finds_longest_match_at_every_position(seed):
    rng = random.Random(seed)
    items = [bytes(rng.choices(range(3), k=length)) for length in (0, 1, 9, 9, 200)] + [
        bytes(150)
    ]
    texts = [
        bytes(rng.choices(range(4), k=150)),
        b"",
        items[4][:90],
        items[4][90:] * 2,
        bytes(400),
    ]
    expected = [
        max(
            n
            for n in range(stop + 1)
            if any(text[stop - n : stop] in item for item in items)
        )
        for text in texts
        for stop in range(1, len(text) + 1)
    ]
    symbols = np.frombuffer(b"".join(texts), np.uint8)
    offsets = sizes_to_offsets([*map(len, texts)])
    assert (
        list(SuffixAutomaton(items, [1] * len(items)).scan(symbols, offsets)[1])
        == expected
    )


@pytest.mark.parametrize("automaton_bytes", [100, 10_000])
def test_overlapping_items_match_brute_force_reference(spark, automaton_bytes):
    rng = random.Random(0)
    items = ["".join(rng.choices("abc", k=rng.randint(3, 12))) for _ in range(20)]
    texts = ["".join(rng.choices("abcd", k=rng.randint(0, 60))) for _ in range(300)]

    def compute_overlap(text):
        hit_positions, item_ids = set(), set()
        for item_id, item in enumerate(items):
            ngram_size = min(5, len(item))
            for start in range(len(text) - ngram_size + 1):
                if text[start : start + ngram_size] in item:
                    hit_positions |= set(range(start, start + ngram_size))
                    item_ids.add(str(item_id))
        return len(hit_positions), sorted(item_ids)

    benchmark = make_benchmark(
        spark,
        map(" ".join, items),
        limits=MatchThresholds(5),
        automaton_bytes=automaton_bytes,
    )
    matches_df = benchmark.find_in(
        with_conflicting_columns(make_documents_df(spark, map(" ".join, texts)))
    )
    expected = [(doc_id, *compute_overlap(text)) for doc_id, text in enumerate(texts)]
    assert_rows_equal(matches_df.select("doc_id", "n_hit", "item_ids"), expected)


def test_match_requires_minimum_length_or_item_coverage(spark):
    benchmark = make_benchmark(
        spark,
        ["a b c d", "1 2 3 4 5 6 7 8 9"],
        limits=MatchThresholds(5, coverage=0.75),
    )
    docs = make_documents_df(spark, ["é B, c; d!", "a b", "1 2 3 4", "2 3 4 5 6 7"])
    matches = (
        benchmark.find_in(docs)
        .orderBy("doc_id")
        .select("longest_match", "spans")
        .collect()
    )
    assert matches == [(3, [(3, 10)]), (0, []), (0, []), (6, [(0, 11)])]


@pytest.mark.parametrize(("automaton_bytes", "branches"), [(70, 2), (10_000, 1)])
def test_removes_benchmark_passages_and_preserves_clean_documents(
    spark, automaton_bytes, branches
):
    prefix, suffix = prose(1), prose(2)
    texts = [
        prefix,
        None,
        "",
        f"{prefix} ({BENCHMARK_ITEM}) {suffix}",
        f"see {BENCHMARK_ITEM}",
        f"{prefix} p {BENCHMARK_ITEM} q",
    ]
    docs = with_conflicting_columns(make_documents_df(spark, texts))
    cleaned_df = make_benchmark(
        spark, [BENCHMARK_ITEM, "p q"], automaton_bytes=automaton_bytes
    ).remove_from(docs)
    plan = plan_of(cleaned_df)
    assert (
        cleaned_df.columns == docs.columns and plan.count("ArrowEvalPython") == branches
    )
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == branches - 1
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"),
        enumerate([*texts[:3], f"{prefix} (\n) {suffix}"]),
    )


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_multiple_automata_do_not_stage_clean_text(
    spark, as_on_a_cluster, monkeypatch, most_broadcast
):
    staged_texts = set()

    def staged_spy(df, name):
        df = staged(df, name)
        staged_texts.update(row.text for row in df.collect() if "text" in row)
        return df

    monkeypatch.setattr(decontamination, "staged", staged_spy)
    monkeypatch.setattr(decontamination, "_MOST_BROADCAST_KEYS", most_broadcast)
    rows = [(1, "a b c", 3, 2), (1, "a b c", 3, 2), (None, "x y", 2, 2)]
    rows += [(1, "b a", 2, 0), (None, None, 0, 0), (2, "", 0, 0)]
    benchmark = make_benchmark(spark, ["a b", "x y"], automaton_bytes=4)
    matches_df = benchmark.find_in(
        make_df(spark, "documents", [row[:2] for row in rows])
    )
    assert_rows_equal(matches_df.select("doc_id", "text", "n_words", "n_hit"), rows)
    assert staged_texts == {"a b c", "x y"}
