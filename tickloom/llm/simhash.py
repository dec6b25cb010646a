"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints are within a Hamming radius if and only if some variant lies within half the radius
of both. Each distinct fingerprint therefore emits its variants, and fingerprints that collide on a
variant are verified and linked. The number of fingerprints per variant is bounded by the size of
the Hamming ball, so that shuffle has no hot keys, no matter how many documents are similar.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    from_json,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    unhex,
    when,
)
from xxhash import xxh64_intdigest

from tickloom.llm import batches
from tickloom.llm.components import connected_components
from tickloom.llm.corpus import staged
from tickloom.llm.expressions import unique_column_name
from tickloom.llm.groups import GroupPartitioner
from tickloom.operators.salting import salted_lookup_join, get_shuffle_partitions

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Matches the seed of Spark's built-in `xxhash64`.
_HASH_SEED = 42
# Each group is sorted in memory, using about 45 bytes per variant.
_VARIANTS_PER_GROUP = 2_000_000
_MOST_BROADCAST_ROWS = 500_000
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def _build_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[pa.BinaryArray, np.ndarray]:
    words = batches.split_words(texts, batches.WHITE_SPACE)
    word_counts = np.diff(words.bounds)
    offsets = batches.sizes_to_offsets(
        np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    )
    text_indices = batches.offsets_to_parent_indices(offsets)
    starts = np.arange(len(text_indices)) + (words.bounds - offsets)[text_indices]
    remaining_words = words.bounds[text_indices + 1] - starts
    shifted_words = [
        words.values.take(pa.array(starts + n, mask=n >= remaining_words))
        for n in range(shingle_words)
    ]
    return (
        pc.binary_join_element_wise(*shifted_words, b" ", null_handling="skip"),
        offsets,
    )


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    bin_offsets = 256 * batches.offsets_to_parent_indices(offsets)
    num_texts = len(offsets) - 1
    set_bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * num_texts).reshape(
            num_texts, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(set_bit_counts) > np.diff(offsets)[:, None]).view(
        np.int64
    )


def fingerprint_of(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash: the bits set in more than half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle is
    treated as one shingle. A null text, or one without words, has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        shingles, offsets = _build_shingles(texts, shingle_words)
        hashes = map(
            xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(_HASH_SEED)
        )
        return pa.array(
            _majority_bits(np.fromiter(hashes, np.uint64, len(shingles)), offsets)
        )

    return batches.make_text_udf(compute_fingerprints, "long")(text)


def _bit_flip_masks(bit_positions: Iterable[int], num_flips: int) -> list[int]:
    """Return every signed 64-bit mask with exactly `num_flips` of the given bits set."""
    masks = [
        sum(1 << bit for bit in flipped_bits)
        for flipped_bits in combinations(bit_positions, num_flips)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def half_radius_masks(radius: int) -> tuple[list[int], list[int]]:
    """Return the masks for all fingerprints and the extra masks for those of odd Hamming weight.

    The first list holds all masks within half the radius. With those alone, fingerprints exactly an
    odd radius apart are one bit short of colliding. One of the two has odd weight and flips the
    extra bit. Each extra mask only needs to span one 32-bit half, since one of the halves contains
    the majority of the differing bits.
    """
    inner_masks = [
        mask
        for num_flips in range(radius // 2 + 1)
        for mask in _bit_flip_masks(range(64), num_flips)
    ]
    halves = (range(32), range(32, 64)) if radius % 2 else ()
    return inner_masks, [
        mask for half in halves for mask in _bit_flip_masks(half, radius // 2 + 1)
    ]


def _find_collision_pairs(
    fingerprints: np.ndarray, masks: np.ndarray, inner_masks: list[int]
) -> np.ndarray:
    """Pair the fingerprints that share a variant with an anchor within half the radius of it.

    The anchor is one of those fingerprints and is within the radius of all the others, so these
    pairs give the same connected components as an all-pairs comparison.
    """
    variants = fingerprints ^ masks
    sort_indices = np.argsort(variants)
    sorted_variants = variants[sort_indices]
    duplicate_positions = np.flatnonzero(sorted_variants[1:] == sorted_variants[:-1])
    colliding_rows = sort_indices[
        np.union1d(duplicate_positions, duplicate_positions + 1)
    ]
    inner_rows = colliding_rows[np.isin(masks[colliding_rows], inner_masks)]
    anchor_variants, first_indices = np.unique(variants[inner_rows], return_index=True)
    colliding_rows = colliding_rows[np.isin(variants[colliding_rows], anchor_variants)]
    anchor_rows = inner_rows[
        first_indices[np.searchsorted(anchor_variants, variants[colliding_rows])]
    ]
    pairs = np.sort(
        fingerprints[
            np.column_stack([colliding_rows, anchor_rows])[
                colliding_rows != anchor_rows
            ]
        ],
        axis=1,
    )
    return np.unique(pairs, axis=0)


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int = MAX_DISTANCE
) -> DataFrame:
    """Return verified edges that connect all distinct `fingerprint` values within `radius` bits.

    A fingerprint emits 561 variants on average at radius 3, and 2,081 at radius 4.
    """
    inner_masks, outer_masks = half_radius_masks(radius)
    even_masks, odd_masks = (
        from_json(lit(str(masks)), "array<long>")
        for masks in (inner_masks, inner_masks + outer_masks)
    )
    flip_masks = when(bit_count("fingerprint") % 2 == 1, odd_masks).otherwise(
        even_masks
    )
    num_variants = fingerprints.agg(F.sum(size(flip_masks))).first()[0] or 0
    partitioner = GroupPartitioner(
        max(
            get_shuffle_partitions(fingerprints),
            math.ceil(num_variants / _VARIANTS_PER_GROUP),
        )
    )

    def find_collisions(
        _: int, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        columns = [
            *map(
                np.concatenate,
                zip(
                    *((batch["fingerprint"], batch["mask"]) for batch in record_batches)
                ),
            )
        ]
        yield pa.record_batch(
            list(_find_collision_pairs(*columns, inner_masks).T), names=["low", "high"]
        )

    # Repartition first: an input split is small in bytes, but explodes several hundredfold here.
    repartitioned_df = fingerprints.select("fingerprint").repartition(
        partitioner.tasks, "fingerprint"
    )
    # Shuffle each variant as (fingerprint, mask), which compresses far better than the variant.
    variants = repartitioned_df.select("fingerprint", explode(flip_masks).alias("mask"))
    group_id = pmod(
        F.hash(col("fingerprint").bitwiseXOR(col("mask"))), lit(partitioner.count)
    )
    candidate_pairs = partitioner.map(
        variants, group_id, find_collisions, "low long, high long"
    ).distinct()
    return candidate_pairs.filter(
        bit_count(col("low").bitwiseXOR(col("high"))) <= radius
    )


def _with_representatives(
    fingerprints: DataFrame, order: Column, radius: int
) -> DataFrame:
    """Add a `leader` column holding the minimum `order` value in each row's connected component."""
    distinct_df = staged(
        fingerprints.groupBy("fingerprint").agg(F.min(order).alias("first")),
        "fingerprints",
    )
    components = connected_components(
        find_near_duplicate_edges(distinct_df, radius)
    ).toDF("fingerprint", "component")
    members = staged(distinct_df.join(components, "fingerprint"), "linked")
    representatives = members.groupBy("component").agg(F.min("first").alias("least"))
    assignments = salted_lookup_join(
        members.drop("first"), representatives, ["component"], spread_by="fingerprint"
    )
    representative_lookup = distinct_df.join(assignments, "fingerprint", "left").select(
        "fingerprint", coalesce("least", "first").alias("leader")
    )
    return salted_lookup_join(
        fingerprints, representative_lookup, ["fingerprint"], spread_by="row"
    )


def _stage_fingerprints(
    docs: DataFrame, shingle_words: int, *extra_cols: Column
) -> DataFrame:
    fingerprint = fingerprint_of(col("text"), shingle_words).alias("fingerprint")
    row_id = monotonically_increasing_id().alias("row")
    return staged(docs.select("doc_id", *extra_cols, fingerprint, row_id), "simhash")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with `doc_id`, `fingerprint` and `component_id`.

    `component_id` is the smallest id reachable through fingerprints that differ in at most
    `max_distance` bits. Texts without words count as duplicates of each other. Duplicate rows are
    preserved, and a group whose ids are all null gets a null `component_id`.
    """
    clustered_df = _with_representatives(
        _stage_fingerprints(docs, shingle_words), col("doc_id"), max_distance
    )
    return clustered_df.select(
        "doc_id", "fingerprint", col("leader").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each of the `near_duplicate_groups` to a single row with the smallest `doc_id`.

    Null ids sort last. Ties on id are broken by a hash of the text, and remaining ties arbitrarily.
    The texts are shuffled only if there are too many rows to drop for a broadcast join.
    """
    join_key = unique_column_name(docs, "_identity")
    # The text digest has a fixed length, so distinct (id, text) pairs concatenate unambiguously.
    text_digest = coalesce(md5("text"), lit("-" * 32))
    row_hash = unhex(md5(concat_ws(":", text_digest, col("doc_id").cast("string"))))
    sort_key = struct(col("doc_id").isNull(), "doc_id", join_key)
    fingerprints = _stage_fingerprints(docs, shingle_words, row_hash.alias(join_key))
    duplicate_keys = staged(
        _with_representatives(fingerprints, sort_key, max_distance)
        .groupBy(join_key, (col("leader")[join_key] == col(join_key)).alias("leads"))
        .count()
        .filter("NOT leads OR count > 1"),
        "duplicates",
    )
    num_duplicate_keys, num_repeated_representatives = duplicate_keys.agg(
        count("*"), count_if("leads")
    ).first()
    if num_duplicate_keys <= _MOST_BROADCAST_ROWS:
        duplicate_keys = broadcast(duplicate_keys)

    keyed_df = docs.withColumn(join_key, row_hash)
    deduplicated_df = keyed_df.join(duplicate_keys, join_key, "anti")
    if num_repeated_representatives:
        representatives = keyed_df.join(
            duplicate_keys.filter("leads"), join_key, "semi"
        ).dropDuplicates([join_key])
        deduplicated_df = deduplicated_df.union(representatives)
    return deduplicated_df.drop(join_key)
