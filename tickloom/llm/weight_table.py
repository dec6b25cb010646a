"""A distributed sparse weight table whose size can scale with the corpus.

Each weight is keyed by a 64-bit `row` and a `choice` within it. Rows are range-partitioned into
shards. Each `slice` of texts requests the rows it needs from the shards and sends back its
gradient. Entries are shuffled as packed columns, one block per slice and shard. Nothing is
collected or broadcast.

The table itself is never shuffled: requests are partitioned to match it. Shuffle files are removed
as soon as their result is checkpointed, so only one batch's shuffle data is on disk at a time.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from tickloom.llm import batches
from tickloom.llm.corpus import staged
from tickloom.llm.packing import Columns, pack_block, unpack_blocks
from tickloom.sources.workspace import checkpoint_rows, shared_folder

#: Row, choice, the choice's mass if it is a word, and weight.
WEIGHT_DTYPES = np.uint64, np.uint32, np.float32, np.float32
#: Row, choice, mass, observed count, expected count, and whether the entry has no weight yet.
GRADIENT_DTYPES = np.uint64, np.uint32, np.float32, np.float32, np.float32, np.bool_
BLOCK_SCHEMA = "shard long, block binary"

_ROW_DTYPES = WEIGHT_DTYPES[:1]


def find_run_bounds(sorted_values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def expand_spans(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the span index and position of every element in the given spans."""
    offsets = batches.sizes_to_offsets(sizes)
    span_indices = batches.offsets_to_parent_indices(offsets)
    return (
        span_indices,
        np.arange(len(span_indices)) + (starts - offsets[:-1])[span_indices],
    )


def find_row_entries(
    rows: np.ndarray, lookup_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Locate `lookup_rows` in sorted `rows`, returning the matches in `expand_spans` format."""
    starts = np.searchsorted(rows, lookup_rows)
    return expand_spans(starts, np.searchsorted(rows, lookup_rows, "right") - starts)


def sum_entries(columns: Columns) -> Columns:
    """Group and sort entries by row and choice, summing the columns after the mass."""
    row_order = np.argsort(columns[0], kind="stable")
    keys = (
        batches.offsets_to_parent_indices(find_run_bounds(columns[0][row_order])) << 32
        | columns[1][row_order]
    )
    key_order = np.argsort(keys, kind="stable")
    order = row_order[key_order]
    starts = find_run_bounds(keys[key_order])[:-1]
    sums = [
        np.add.reduceat(column[order], starts, dtype=column.dtype)
        for column in columns[3:]
    ]
    first_indices = order[starts]
    return [column[first_indices] for column in columns[:3]] + sums


def serialize_blocks(
    columns: Columns, dtypes: Sequence[type], n_shards: int
) -> pa.Table:
    """Serialize entries into one block per non-empty shard. Entries must be sorted by row."""
    columns = [
        column.astype(dtype, copy=False) for column, dtype in zip(columns, dtypes)
    ]
    shard_ids = ((columns[0] >> 32) * n_shards >> 32).astype(np.int64)
    offsets = find_run_bounds(shard_ids)
    blocks = [
        pack_block([column[span] for column in columns])
        for span in map(slice, offsets, offsets[1:])
    ]
    return pa.table(
        {"shard": shard_ids[offsets[:-1]], "block": pa.array(blocks, pa.binary())}
    )


def assign_slices(docs: DataFrame, slices_per_batch: int) -> DataFrame:
    """Add a `slice` ID, with about `SLICE_BYTES` of text per group of `slices_per_batch` slices."""

    def add_slice_ids(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << 32
        for index, batch in enumerate(batches.split_text_batches(record_batches)):
            slice_ids = (
                base_id
                + index * slices_per_batch
                + np.arange(len(batch)) % slices_per_batch
            )
            yield batch.append_column("slice", pa.array(slice_ids))

    schema = StructType([*docs.schema, StructField("slice", LongType())])
    return staged(docs.mapInArrow(add_slice_ids, schema), "slices")


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and remove its upstream shuffle files."""
    checkpointed = checkpoint_rows(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def _group_by_shard(pairs: Iterable[tuple]) -> Iterable[tuple[int, list]]:
    groups = defaultdict(list)
    for shard, value in pairs:
        groups[shard].append(value)
    return groups.items()


def _aggregate_shards(
    blocks: DataFrame,
    dtypes: Sequence[type],
    n_shards: int,
    weight_fn: Callable[[Columns], np.ndarray],
) -> RDD:
    """Sum blocks by row and choice, apply `weight_fn`, and checkpoint the result by shard."""

    def merge(pairs: Iterator[tuple]) -> Iterator[tuple]:
        for shard, shard_blocks in _group_by_shard(pairs):
            totals = sum_entries(unpack_blocks(shard_blocks, dtypes))
            yield shard, (
                None,
                pack_block([*totals[:3], weight_fn(totals).astype(WEIGHT_DTYPES[3])]),
            )

    partitioned = blocks.rdd.partitionBy(n_shards)
    merged = partitioned.mapPartitions(merge, preservesPartitioning=True)
    shared_folder(blocks.sparkSession)
    merged.checkpoint()
    # Any action writes the full checkpoint; isEmpty() causes the least recomputation.
    merged.isEmpty()
    partitioned.cleanShuffleDependencies(blocking=True)
    return merged


@dataclass(frozen=True)
class WeightTable:
    """Sharded blocks of `WEIGHT_DTYPES` columns. Entries with the same row and choice are summed.

    `held` stores them as `(shard, (None, block))`. Lookup requests use a slice ID instead of `None`.
    """

    held: RDD
    shards: int

    @classmethod
    def of(cls, blocks: DataFrame, n_shards: int) -> "WeightTable":
        """Build a table from initial weight blocks with schema `BLOCK_SCHEMA`."""
        return cls(
            _aggregate_shards(
                blocks, WEIGHT_DTYPES, n_shards, lambda totals: totals[3]
            ),
            n_shards,
        )

    @property
    def blocks(self) -> DataFrame:
        """All weights as a `BLOCK_SCHEMA` DataFrame, from which `of` can rebuild the table."""
        return self.held.map(lambda pair: (pair[0], pair[1][1])).toDF(BLOCK_SCHEMA)

    def _by_slice(self, df: DataFrame):
        return df.repartition(self.shards, "slice").groupBy("slice")

    def map(
        self,
        docs: DataFrame,
        get_required_rows: Callable[[pa.Table], np.ndarray],
        map_fn: Callable[[pa.Table, Columns], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Call `map_fn` with each `slice` of `docs` and the weights `get_required_rows` selects."""
        n_shards = self.shards

        def build_requests(doc_slice: pa.Table) -> pa.Table:
            rows = np.sort(get_required_rows(doc_slice))
            requests = serialize_blocks(
                [rows[find_run_bounds(rows)[:-1]]], _ROW_DTYPES, n_shards
            )
            return requests.append_column(
                "slice", pa.repeat(doc_slice["slice"][0], len(requests))
            )

        def lookup_weights(pairs: Iterator[tuple]) -> Iterator[tuple]:
            for shard, shard_blocks in _group_by_shard(pairs):
                weight_blocks = [
                    block for slice_id, block in shard_blocks if slice_id is None
                ]
                weights = sum_entries(unpack_blocks(weight_blocks, WEIGHT_DTYPES))
                for slice_id, block in shard_blocks:
                    if slice_id is not None:
                        _, indices = find_row_entries(
                            weights[0], *unpack_blocks([block], _ROW_DTYPES)
                        )
                        yield shard, pack_block(
                            [column[indices] for column in weights]
                        ), slice_id

        def process_slice(doc_slice: pa.Table, responses: pa.Table) -> pa.Table:
            return map_fn(
                doc_slice,
                unpack_blocks(
                    responses.sort_by("shard")["block"].to_pylist(), WEIGHT_DTYPES
                ),
            )

        message_schema = f"{BLOCK_SCHEMA}, slice long"
        requests = self._by_slice(docs).applyInArrow(build_requests, message_schema).rdd
        requests = requests.map(
            lambda row: (row.shard, (row.slice, row.block))
        ).partitionBy(n_shards)
        # Both RDDs are co-partitioned, so the union keeps their partitioner and needs no shuffle.
        response_rdd = (
            self.held.union(requests)
            .partitionBy(n_shards)
            .mapPartitions(lookup_weights)
        )
        responses = docs.sparkSession.createDataFrame(response_rdd, message_schema)
        return (
            self._by_slice(docs)
            .cogroup(self._by_slice(responses))
            .applyInArrow(process_slice, schema)
        )

    def updated(
        self, gradients: DataFrame, update_fn: Callable[[Columns], np.ndarray]
    ) -> "WeightTable":
        """Sum `GRADIENT_DTYPES` blocks by row and choice, and add the deltas from `update_fn`."""
        return replace(
            self,
            held=self.held.union(
                _aggregate_shards(gradients, GRADIENT_DTYPES, self.shards, update_fn)
            ),
        )
