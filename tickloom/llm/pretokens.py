"""Pre-tokenize text into chunks that a byte-level tokenizer can encode independently.

A batch has far fewer distinct chunks than words, and each is encoded once. Most chunks are plain:
Latin or Cyrillic letters with an optional leading space, which the tokenizer treats as one word.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from tickloom.llm import batches

# Byte classes. Never split next to an _UNSURE byte: it may start non-ASCII whitespace or belong
# to a special token.
_UNSURE, _LETTER, _SPACE, _BREAK, _MARK, _APOSTROPHE, _OTHER = range(7)
_NUM_BYTE_CLASSES = 8

_WHITE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_LETTER_LEAD_BYTES = b"\xc3\xd0\xd1"
_NON_LETTER_CODES = [int.from_bytes(char.encode()) for char in "×÷"]


def _encode_class_pairs(
    left_classes: Iterable[int], right_classes: Iterable[int]
) -> bytes:
    return bytes(
        left * _NUM_BYTE_CLASSES + right
        for left in left_classes
        for right in right_classes
    )


_SPLIT_BETWEEN = _encode_class_pairs(
    [_LETTER], [_SPACE, _BREAK, _MARK, _APOSTROPHE]
) + _encode_class_pairs([_BREAK, _MARK], [_LETTER])
# The last whitespace character before a word is never merged with the preceding whitespace.
_SPLIT_BEFORE = _encode_class_pairs(
    [_SPACE], [_LETTER, _MARK, _APOSTROPHE, _OTHER]
) + _encode_class_pairs([_BREAK], [_LETTER])


def _classify_byte(byte: bytes, reserved_bytes: bytes) -> int:
    if byte.isalpha():
        return _LETTER
    if byte in reserved_bytes + _WHITE_SPACE_LEAD_BYTES or (
        byte < b" " and not byte.isspace()
    ):
        return _UNSURE
    if byte.isspace():
        return _SPACE if byte == b" " else _BREAK
    if byte.isascii():
        return _APOSTROPHE if byte == b"'" else _MARK
    return _OTHER


class Chunker:
    """Splits at word boundaries common to all supported split rules, never in a special token."""

    def __init__(self, special_tokens: Iterable[str]):
        reserved_bytes = "".join(special_tokens).encode()
        self._table = bytes(
            _classify_byte(bytes([value]), reserved_bytes) for value in range(256)
        )

    def _kinds(self, data: bytes) -> np.ndarray:
        byte_values = np.frombuffer(data, np.uint8)
        byte_classes = np.frombuffer(bytearray(data).translate(self._table), np.uint8)
        lead_indices = np.flatnonzero(byte_values[:-1] >= min(_LETTER_LEAD_BYTES))
        first = byte_values[lead_indices].astype(np.int32)
        second = byte_values[lead_indices + 1]
        is_letter = np.isin(first, list(_LETTER_LEAD_BYTES)) & (second >> 6 == 0b10)
        lead_indices = lead_indices[
            is_letter & ~np.isin(first << 8 | second, _NON_LETTER_CODES)
        ]
        byte_classes[lead_indices] = byte_classes[lead_indices + 1] = _LETTER
        return byte_classes

    def cut(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Split the texts and return the chunks with per-text offsets."""
        data, text_offsets = batches.flatten_strings(texts)
        byte_classes = self._kinds(data)
        class_pairs = np.empty(len(data) + 1, np.uint8)
        class_pairs[1:-1] = byte_classes[:-1] * _NUM_BYTE_CLASSES + byte_classes[1:]
        class_pairs[text_offsets] = _UNSURE
        is_boundary = batches.bytes_isin(class_pairs.tobytes(), _SPLIT_BETWEEN).copy()
        is_boundary[:-1] |= batches.bytes_isin(class_pairs[1:].tobytes(), _SPLIT_BEFORE)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        return batches.to_binary_array(data, chunk_offsets), np.searchsorted(
            chunk_offsets, text_offsets
        )

    def are_plain(self, chunks: pa.BinaryArray) -> np.ndarray:
        """Return a mask of the chunks that consist of letters with an optional leading space."""
        data, offsets = batches.flatten_strings(chunks)
        byte_classes = self._kinds(data)
        n_letters = batches.segment_sums(byte_classes == _LETTER, offsets)
        return (n_letters > 0) & (
            n_letters + (byte_classes[offsets[:-1]] == _SPACE) == np.diff(offsets)
        )
