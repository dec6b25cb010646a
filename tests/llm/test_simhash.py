import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    make_df,
    reference_components,
    prose,
    read_texts,
    with_conflicting_columns,
)
from tickloom.llm import simhash
from tickloom.llm.components import connected_components
from tickloom.llm.queries import simhash_groups


def reference_simhash(text):
    words = text.encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_near_pairs(fingerprints, radius):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]


def test_groups_match_brute_force_reference(spark, corpus_dir):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_texts(corpus_dir).items()
    }
    groups = reference_components(fingerprints, brute_force_near_pairs(fingerprints, 3))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    ]
    assert_rows_equal(simhash_groups(spark, corpus_dir), expected)


def test_half_radius_masks_cover_full_hamming_radius():
    inner_masks, outer_masks = simhash.half_radius_masks(3)
    covered_diffs = {(a ^ b) % 2**64 for a in inner_masks for b in inner_masks}
    assert len(covered_diffs) == 1 + 64 + 2016
    covered_diffs = {(a ^ b) % 2**64 for a in inner_masks for b in outer_masks}
    assert all(
        sum(1 << bit for bit in bits) in covered_diffs
        for bits in combinations(range(64), 3)
    )


@pytest.mark.parametrize("radius", range(5))
def test_dense_cluster_components_match_brute_force(spark, radius):
    rng = random.Random(radius)
    values = [0, 2**64 - 1, 2**63]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        values.append(rng.choice(values) ^ flip_mask)
    fingerprints = {
        value: value for value in np.array(values, np.uint64).view(np.int64).tolist()
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = simhash.find_near_duplicate_edges(fingerprints_df, radius).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_near_pairs(fingerprints, radius)
    )


def test_connected_components_handles_chains_stars_self_loops_and_nulls(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1500)]
    edges = [*chain, *star, (2000, 2001), (2001, 2000)]
    ignored_edges = [(7, 7), (3000, 3000), (3001, None), (None, None)]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges + ignored_edges, "x long, y long")
        ).collect()
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert (
        reference_components(actual, actual.items()) == expected
        and len(set(actual.values())) == 3
    )


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_deduplication_keeps_one_row_per_group(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(simhash, "_MOST_BROADCAST_ROWS", most_broadcast)
    long_text = prose(1, 3000)
    expected = [
        (2, long_text + " more"),
        (4, prose(2)),
        (4, prose(3)),
        (None, prose(4)),
        (8, None),
    ]
    duplicates = [
        (3, long_text),
        (None, long_text),
        (4, prose(2)),
        (5, prose(3)),
        (None, prose(4)),
        (9, " "),
    ]
    docs = with_conflicting_columns(make_df(spark, "documents", duplicates + expected))
    result = simhash.drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_rows_equal(result.select("doc_id", "text"), expected)
