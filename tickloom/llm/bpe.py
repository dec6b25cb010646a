"""Encode text to the exact token IDs of a published BPE tokenizer, and decode IDs back to text.

A tokenizer is a `tokenizers` JSON file in either the byte-level style of GPT-2 or the end-of-word
suffix style of CLIP. `MergeTable` applies all merges. The library only normalises and pre-tokenizes
chunks that are not plain words, because those steps depend on its own Unicode tables.
"""

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tickloom.llm import batches
from tickloom.llm.expressions import with_struct_fields
from tickloom.llm.merges import MergeTable
from tickloom.llm.pretokens import Chunker

# Normalizer and pre-tokenizer steps of the two supported styles, as written in the tokenizer JSON.
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_WORD_END_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]

# Tokenizer files store visible bytes as is and map the rest to code points starting at U+0100.
_REMAPPED_BYTES = [
    code for code in range(256) if not chr(code).isprintable() or code == ord(" ")
]
_BYTE_OF_CHARACTER = dict(enumerate(_REMAPPED_BYTES, 256))
_CHARACTER_OF_BYTE = {
    code: code_point for code_point, code in _BYTE_OF_CHARACTER.items()
}

_DECODE_BATCH_SIZE = 1000


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_BYTE_OF_CHARACTER).encode("latin-1")


def _steps(config: dict | None) -> list[dict]:
    if config and config["type"] == "Sequence":
        children = config.get("normalizers") or config.get("pretokenizers") or []
        return [step for child in children for step in _steps(child)]
    return (
        [{key: value for key, value in config.items() if key != "trim_offsets"}]
        if config
        else []
    )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    model_options = "dropout", "continuing_subword_prefix", "ignore_merges"
    token_options = "single_word", "lstrip", "rstrip", "normalized"
    steps = _steps(spec["normalizer"]) + _steps(spec["pre_tokenizer"])
    supported = {
        "model": model["type"] == "BPE" and not any(map(model.get, model_options)),
        "normalizer or pre-tokenizer": steps in (_BYTE_LEVEL_STEPS, _WORD_END_STEPS),
        "decoder": spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel",
        "added tokens": all(
            re.fullmatch(r"[<\[][!-~]*[>\]]", token["content"])
            and not any(map(token.get, token_options))
            for token in added_tokens
        ),
    }
    if unsupported := [
        part for part, is_supported in supported.items() if not is_supported
    ]:
        raise ValueError(f"unsupported tokenizer: {', '.join(unsupported)}")


class Codec:
    """A batched BPE tokenizer. Truncation and padding settings in the file are ignored."""

    def __init__(self, spec: dict):
        _check_supported(spec)
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix")
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.size = max([*vocabulary.values(), *self.special_ids.values()]) + 1

        base_tokens = [chr(_CHARACTER_OF_BYTE.get(code, code)) for code in range(256)]
        base_tokens += [token + suffix for token in base_tokens if suffix]
        self._word_end_shift = len(base_tokens) - 256
        self._special_symbols = {
            s: n for n, s in enumerate(self.special_ids, len(base_tokens))
        }
        symbol_ids = {token: symbol_id for symbol_id, token in enumerate(base_tokens)}
        symbol_ids |= self._special_symbols
        num_symbols, merges = len(symbol_ids), []
        for merge in spec["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left + right in symbol_ids
                or left not in symbol_ids
                or right not in symbol_ids
            ):
                raise ValueError(
                    f"a merge must make a new token of earlier ones: {merge}"
                )
            merges.append((symbol_ids[left], symbol_ids[right]))
            symbol_ids[left + right] = len(symbol_ids)
        self._merges = MergeTable(num_symbols, merges)
        token_ids = vocabulary | self.special_ids
        self._ids = np.array([token_ids[token] for token in symbol_ids], np.int32)

        empty_model_spec = spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}}
        tokenizer = tokenizers.Tokenizer.from_str(json.dumps(empty_model_spec))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._chunker = Chunker(self.special_ids)
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._separator = b"" if spec["decoder"] else b" "
        pieces = {
            n: _token_to_bytes(s) if spec["decoder"] else s.encode()
            for s, n in vocabulary.items()
        }
        pieces |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        self._pieces = pa.array(map(pieces.get, range(self.size + 1)), pa.binary())

    def _words(self, chunk: bytes) -> list[bytes | int]:
        """Pre-tokenize any chunk into words, returning special tokens as their symbol IDs."""
        words: list[bytes | int] = []
        for part in self._special_pattern.split(chunk.decode(errors="replace")):
            if part in self._special_symbols:
                words.append(self._special_symbols[part])
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    _token_to_bytes(word)
                    for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words

    def _encode_chunks(self, plain: pa.Array, non_plain: pa.Array) -> pa.ListArray:
        """Return the token IDs of each chunk, with plain chunks first."""
        if self._normalizer:
            plain = pc.utf8_lower(pc.ascii_ltrim(plain.view(pa.string()), " ")).view(
                pa.binary()
            )
        chunk_words = [self._words(chunk) for chunk in non_plain.to_pylist()]
        words = [word for chunk in chunk_words for word in chunk]
        special_symbols = {
            i: word for i, word in enumerate(words, len(plain)) if isinstance(word, int)
        }
        word_bytes = pa.array(
            [b"?" if isinstance(w, int) else w for w in words], pa.binary()
        )

        data, offsets = batches.flatten_strings(pa.concat_arrays([plain, word_bytes]))
        symbols = np.frombuffer(data, np.uint8).astype(np.int32)
        symbols[offsets[1:] - 1] += self._word_end_shift
        symbols[offsets[list(special_symbols)]] = list(special_symbols.values())
        tokens, token_offsets = self._merges.encode(symbols, offsets)
        word_offsets = np.append(
            np.arange(len(plain)), batches.sizes_to_offsets([*map(len, chunk_words)])
        )
        word_offsets[len(plain) :] += len(plain)
        return batches.to_list_array(self._ids[tokens], token_offsets[word_offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token IDs and per-text offsets."""
        chunks, chunk_offsets = self._chunker.cut(texts)
        dict_array = chunks.dictionary_encode()
        is_plain = self._chunker.are_plain(dict_array.dictionary)
        encoded = self._encode_chunks(
            *(dict_array.dictionary.filter(mask) for mask in (is_plain, ~is_plain))
        )
        positions = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        ids, offsets = batches.flatten_lists(
            encoded.take(positions[dict_array.indices])
        )
        return ids.to_numpy(), offsets[chunk_offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """Decode token IDs to text. Unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        pieces = self._pieces.take(np.minimum(ids.astype(np.uint32), self.size))
        if pieces.null_count:
            offsets = batches.sizes_to_offsets(
                pieces.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            batches.to_list_array(pieces.drop_null(), offsets), self._separator
        )
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()]
            )


@lru_cache(maxsize=2)
def load_codec(file: str) -> Codec:
    """Load a tokenizer from a file, which only needs to be accessible on the driver."""
    return Codec(json.loads(Path(file).read_bytes()))


def encode(docs_df: DataFrame, file: str) -> DataFrame:
    """Tokenize `text` into `token_ids`, keeping every row. Null or empty text gives an empty array.

    No special tokens are added, but any that appear literally in the text are encoded to their IDs.
    """
    codec = batches.broadcast_model(docs_df.sparkSession, load_codec(file))
    encode_udf = batches.make_text_udf(
        lambda texts: batches.to_list_array(*codec.value.encode(texts)), "array<int>"
    )
    return docs_df.withColumn("token_ids", encode_udf("text"))


def decode(df: DataFrame, file: str) -> DataFrame:
    """Decode `token_ids` into `decoded`, treating null arrays as empty and null IDs as unknown.

    If the tokenizer has no decoder, the raw token strings are joined with spaces.
    """
    codec = batches.broadcast_model(df.sparkSession, load_codec(file))

    @arrow_udf("string")
    def decode_udf(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in id_batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                ids, offsets = batches.flatten_lists(
                    batch.slice(start, _DECODE_BATCH_SIZE)
                )
                yield codec.value.decode(ids.fill_null(-1).to_numpy(), offsets)

    return df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs_df: DataFrame, file: str) -> DataFrame:
    """Encode and decode `text` in a single pass, packing the token IDs for compact storage.

    Adds `packed_ids` (little-endian unsigned 32-bit integers) and `decoded`.
    """
    codec = batches.broadcast_model(docs_df.sparkSession, load_codec(file))

    def round_trip_batch(texts: pa.Array) -> pa.StructArray:
        ids, offsets = codec.value.encode(texts)
        packed = batches.to_binary_array(ids.astype("<u4"), 4 * offsets)
        return batches.to_struct_array(
            packed_ids=packed, decoded=codec.value.decode(ids, offsets)
        )

    round_trip_udf = batches.make_text_udf(
        round_trip_batch, "struct<packed_ids: binary, decoded: string>"
    )
    return with_struct_fields(docs_df, round_trip_udf("text"))
