"""Lossless columnar compression of sparse entries.

The first column holds 64-bit row keys, optionally followed by choice, mass and any value columns.
In sorted entries most keys are close to the previous one, and only word entries have a large choice
or a nonzero mass. Keys are therefore delta-encoded, and wide and narrow values stored separately.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

Columns = Sequence[np.ndarray]

_NEAR, _FAR = 1, 2
_WORD = 255


def _compress_arrays(arrays: Columns) -> bytes:
    """Byte-shuffle and compress arrays. Grouping bytes by significance improves compression."""
    byte_planes = [
        array.view(np.uint8).reshape(-1, array.itemsize).T.ravel() for array in arrays
    ]
    sizes = np.array([array.nbytes for array in arrays], np.uint32)
    return sizes.tobytes() + pa.compress(
        np.concatenate(byte_planes), "zstd", asbytes=True
    )


def _decompress_arrays(block: bytes, dtypes: Sequence[type]) -> Columns:
    sizes = np.frombuffer(block, np.uint32, len(dtypes))
    data = pa.decompress(block[sizes.nbytes :], sizes.sum(), "zstd", asbytes=True)
    arrays, offset = [], 0
    for size, dtype in zip(sizes.tolist(), dtypes):
        byte_planes = np.frombuffer(data, np.uint8, size, offset).reshape(
            np.dtype(dtype).itemsize, -1
        )
        arrays.append(np.stack(byte_planes, axis=1).ravel().view(dtype))
        offset += size
    return arrays


def pack_block(columns: Columns) -> bytes:
    """Serialize the columns into one compressed block."""
    deltas = np.diff(columns[0], prepend=np.uint64(0))
    width_tags = (deltas > 0).astype(np.uint8) + (deltas >= 2**32)
    arrays = [
        width_tags,
        deltas.compress(width_tags == _NEAR).astype(np.uint32),
        deltas.compress(width_tags == _FAR),
    ]
    if len(columns) > 1:
        choices, masses, *values = columns[1:]
        word_indices = np.flatnonzero((choices >= _WORD) | (masses != 0))
        choice_bytes = choices.astype(np.uint8)
        choice_bytes[word_indices] = _WORD
        arrays += [choice_bytes, choices[word_indices], masses[word_indices], *values]
    return _compress_arrays(arrays)


def _unpack_block(block: bytes, dtypes: Sequence[type]) -> Columns:
    payload_dtypes = [np.uint8, *dtypes[1:]] if len(dtypes) > 1 else []
    width_tags, deltas32, deltas64, *payload = _decompress_arrays(
        block, [np.uint8, np.uint32, np.uint64, *payload_dtypes]
    )
    deltas = np.zeros(len(width_tags), np.uint64)
    (
        deltas[np.flatnonzero(width_tags == _NEAR)],
        deltas[np.flatnonzero(width_tags == _FAR)],
    ) = (deltas32, deltas64)
    if not payload:
        return [deltas.cumsum()]
    choice_bytes, word_choices, word_masses, *values = payload
    choices = choice_bytes.astype(dtypes[1])
    masses = np.zeros(len(choice_bytes), dtypes[2])
    word_indices = np.flatnonzero(choice_bytes == _WORD)
    choices[word_indices], masses[word_indices] = word_choices, word_masses
    return [deltas.cumsum(), choices, masses, *values]


def unpack_blocks(blocks: Sequence[bytes], dtypes: Sequence[type]) -> Columns:
    """Deserialize blocks and concatenate them, in order, into columns of the given dtypes."""
    chunks = [
        [np.empty(0, dtype) for dtype in dtypes],
        *(_unpack_block(block, dtypes) for block in blocks),
    ]
    return [np.concatenate(column) for column in zip(*chunks)]
