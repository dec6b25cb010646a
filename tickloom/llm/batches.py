"""Arrow and NumPy helpers for processing batches of text in Spark tasks.

Per-text lists are stored as flat values and offsets: list i is `values[offsets[i]:offsets[i + 1]]`.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

#: Bytes of text processed at once. Together with the longest document, this bounds task memory.
SLICE_BYTES = 4 * 2**20

WHITE_SPACE = b" \t\n\v\f\r"
#: All non-alphanumeric ASCII characters.
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWER_CASE = bytes(range(256)).lower()
_BLOCK_CELLS = 4096
_BLOCK_SCHEMA = "block long, cells binary"


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the offsets of consecutive lists with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating nulls as empty."""
    return lists.flatten(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_strings(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the UTF-8 bytes and offsets of an Arrow string array, treating nulls as empty."""
    _, offsets_buffer, data = (
        filled := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[filled.offset :][
        : len(filled) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def bytes_isin(data: bytes, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that appear in `members`."""
    return np.frombuffer(
        data.translate(bytes(code in members for code in range(256))), bool
    )


def lookup_vocabulary_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index. Out-of-vocabulary words map to `len(vocabulary)`."""
    return pc.index_in(words, vocabulary).fill_null(len(vocabulary)).to_numpy()


class Words(NamedTuple):
    """The words in a batch of texts, with their start and end offsets in the concatenated bytes."""

    values: pa.BinaryArray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts on ASCII separators and lowercase ASCII letters."""
    data, text_offsets = flatten_strings(texts)
    in_word = ~bytes_isin(data, separators)
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(in_word > is_continuation[:-1])
    ends = np.flatnonzero(in_word > is_continuation[1:]) + 1
    values = to_binary_array(
        data.translate(_LOWER_CASE, separators), sizes_to_offsets(ends - starts)
    )
    return Words(values, np.searchsorted(starts, text_offsets), starts, ends)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each value."""
    mixed = (values.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> np.uint64(31)


def keyed_hash(values: np.ndarray, *key: int) -> np.ndarray:
    """Hash each value with a seed derived from `key`."""
    seed = np.zeros(1, np.uint64)
    for part in key:
        seed = splitmix64(seed ^ np.uint64(part % 2**64))
    return splitmix64(values.astype(np.uint64) ^ seed)


class PairMap:
    """An immutable map from pairs of small integers to integers, with vectorised lookup."""

    def __init__(self, entries: dict[tuple[int, int], int]):
        pairs = np.array(list(entries), np.int64).reshape(-1, 2)
        self._index = pd.Index(self._keys(pairs[:, 0], pairs[:, 1]))
        self._values = np.array([*entries.values(), -1], np.int32)

    @staticmethod
    def _keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first.astype(np.int64) * 0x9E3779B1 + second

    def get(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the value for each pair, or -1 if the pair is missing."""
        return self._values[self._index.get_indexer(self._keys(first, second))]


def _iter_slices(texts: pa.Array) -> Iterator[slice]:
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    total_bytes = end_offsets.max(initial=1)
    start_rows = np.unique(
        end_offsets * -(-total_bytes // SLICE_BYTES) // (total_bytes + 1),
        return_index=True,
    )[1]
    yield from map(slice, start_rows, [*start_rows[1:], len(texts)])
    # Workers are reused across tasks, and Arrow would retain its peak allocation on top of NumPy's.
    pa.default_memory_pool().release_unused()


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to hold at most roughly `SLICE_BYTES` of `text` each. Texts are never split."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in _iter_slices(batch["text"]))


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to slices of its inputs. The first input must be text."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in _iter_slices(columns[0]):
                yield func(*(column[row_slice] for column in columns))

    return arrow_udf(apply_to_slices, return_type)


class _CloudpickleWrapper(NamedTuple):
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size without requiring this package on the executors."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def sum_partition_arrays(
    df: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
    transfer_dtype: type = np.float64,
) -> np.ndarray:
    """Sum the fixed-shape arrays that `aggregate_partition` returns for each partition.

    The arrays are split into blocks and summed on the executors, so the driver collects only the total.
    """

    def serialize_blocks(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if blocks:
            cells = [
                block.astype(transfer_dtype).tobytes() for block in blocks.values()
            ]
            yield pa.record_batch({"block": list(blocks), "cells": cells})

    def compute_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = aggregate_partition(batches).ravel()
        blocks = {
            offset: cells[offset : offset + _BLOCK_CELLS]
            for offset in range(0, len(cells), _BLOCK_CELLS)
        }
        return serialize_blocks(
            {offset: block for offset, block in blocks.items() if block.any()}
        )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for offset, cells in zip(*batch.to_pydict().values()):
                sums[offset] = sums.get(offset, 0) + np.frombuffer(
                    cells, transfer_dtype
                ).astype(np.float64)
        return serialize_blocks(sums)

    blocks_df = (
        df.mapInArrow(compute_blocks, _BLOCK_SCHEMA)
        .repartition("block")
        .mapInArrow(sum_blocks, _BLOCK_SCHEMA)
    )
    total = np.zeros(shape)
    for offset, cells in blocks_df.collect():
        total.reshape(-1)[offset : offset + _BLOCK_CELLS] = np.frombuffer(
            cells, transfer_dtype
        )
    return total
