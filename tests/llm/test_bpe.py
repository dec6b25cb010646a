import hashlib
import json
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_texts,
    with_conflicting_columns,
)
from tickloom.llm import batches, bpe
from tickloom.llm.merges import MergeTable
from tickloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip

FRAGMENTS = [
    *" \t\n\r\v\f\x00\x1c\x7f\x85\xa0 　᠎'.!<|>=1²×÷aAsSzéÉßàÿЖёіİΣ漢😀̸́",
    *(
        "  ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "endoftext",
    ),
]
parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)


@cache
def library(name):
    return Tokenizer.from_file(bpe.get_tokenizer_path(name))


def assert_matches_reference_tokenizer(name, texts):
    codec = bpe.load_codec(bpe.get_tokenizer_path(name))
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    expected = [
        library(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert batches.to_list_array(ids, offsets).to_pylist() == expected
    decoded = [
        library(name).decode(token_ids, skip_special_tokens=False)
        for token_ids in expected
    ]
    assert codec.decode(ids, offsets).to_pylist() == decoded


def test_digests_match_reference_tokenizer(spark, corpus_dir):
    def compute_digests(doc_id, text):
        ids = library(WORD_TOKENIZER).encode(text, add_special_tokens=False).ids
        decoded = library(WORD_TOKENIZER).decode(ids, skip_special_tokens=False)
        payloads = np.array(ids, "<u4").tobytes(), decoded.encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    expected = [
        compute_digests(*document) for document in read_texts(corpus_dir).items()
    ]
    assert_rows_equal(bpe_round_trip(spark, corpus_dir), expected)


@parametrize_tokenizers
def test_edge_case_fragment_combinations_match_reference(name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 9))) for _ in range(20_000)
    ]
    assert_matches_reference_tokenizer(name, texts)


@parametrize_tokenizers
def test_one_and_two_byte_characters_in_context_match_reference(name):
    assert_matches_reference_tokenizer(
        name, [f"a{c}b {c} {c}{c}. x{c}\n{c}y" for c in map(chr, range(0x800))]
    )


@parametrize_tokenizers
def test_very_long_words_match_reference(name):
    letters = "".join(random.Random(0).choices("etaoinshr", k=20_000))
    assert_matches_reference_tokenizer(
        name, [letters, letters[:256], letters[:257], "a" * 5001, "=" * 999]
    )


@parametrize_tokenizers
@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.text(), min_size=1))
def test_arbitrary_unicode_matches_reference(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_table_matches_naive_bpe(seed):
    rng, merges = random.Random(seed), {}
    while len(merges) < 25:
        pair = tuple(int(rng.random() ** 2 * (2 + len(merges))) for _ in "lr")
        merges.setdefault(pair, 2 + len(merges))

    def apply_merges(word):
        while candidates := [
            (merges[p], pos) for pos, p in enumerate(zip(word, word[1:])) if p in merges
        ]:
            token, pos = min(candidates)
            word = [*word[:pos], token, *word[pos + 2 :]]
        return word

    words = [rng.choices([0, 1], k=length) for length in [*range(1, 40), 300]]
    encoded = MergeTable(2, list(merges)).encode(
        np.concatenate(words), batches.sizes_to_offsets([*map(len, words)])
    )
    assert batches.to_list_array(*encoded).to_pylist() == [
        apply_merges(word) for word in words
    ]


def test_byte_level_tokenizer_round_trips_text(spark):
    path = bpe.get_tokenizer_path(BYTE_TOKENIZER)
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_TEXTS))
    result = bpe.decode(bpe.encode(docs, path), path).select(
        "doc_id", "decoded", "`a.b`"
    )
    assert_rows_equal(
        result,
        [(doc_id, text or "", "own") for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    tokens_df = spark.createDataFrame(
        [([64, None, -5, 99_999, 65],), ([127],), (None,)], "token_ids array<int>"
    )
    decoded_df = bpe.decode(tokens_df, bpe.get_tokenizer_path(BYTE_TOKENIZER)).select(
        "decoded"
    )
    assert_rows_equal(decoded_df, [("ab",), ("�",), ("",)])


def test_rejects_unsupported_tokenizer_config():
    spec = json.loads(Path(bpe.get_tokenizer_path(BYTE_TOKENIZER)).read_bytes())
    with pytest.raises(ValueError, match="normalizer"):
        bpe.Codec(spec | {"normalizer": {"type": "NFKC"}})
