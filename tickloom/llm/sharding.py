"""Two-pass shuffle of records into shards, for datasets of any size.

The first pass partitions the records by a seeded hash into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets form a uniform
permutation of all records (Rao 1961, Sandelius 1962), which is split into equal shards.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickloom.llm import batches
from tickloom.llm.expressions import null_to_empty, quoted
from tickloom.llm.groups import GroupPartitioner

#: Target mean bucket size. A task holds about twice this much in memory.
BUCKET_BYTES = 32 * 2**20

_COPIES_PER_RUN = 4096
_ROWS_PER_BATCH = 1024


def document_size() -> Column:
    """Return a document's size in bytes: its text (0 if null) plus 8 for its id."""
    return octet_length(null_to_empty("text")).cast("long") + 8


def fisher_yates_permutation(count: int, *key: int) -> list[int]:
    """Return a uniform permutation of `range(count)` that is deterministic for a given key."""
    indices = np.arange(count, dtype=np.uint64)
    permutation = list(range(count))
    for i, j in enumerate((batches.keyed_hash(indices, *key) % (indices + 1)).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _compute_bucket_stats(
    hashed_df: DataFrame, bucket: Column, num_buckets: int
) -> np.ndarray:
    """Return the record count and total bytes of each bucket."""
    stats_table = hashed_df.groupBy(bucket).agg(F.count("*"), F.sum("size")).toArrow()
    bucket_ids, *totals = (column.to_numpy() for column in stats_table.columns)
    stats = np.zeros((2, num_buckets), np.int64)
    stats[:, bucket_ids] = totals
    return stats


def _redraw_per_record(hashed_df: DataFrame) -> DataFrame:
    """Rehash records, salted by content and copy number, so even duplicates get their own `draw`."""
    distinct_df = hashed_df.groupBy(
        "draw", "size", to_json("record").alias("content")
    ).agg(first("record").alias("record"), F.count("*").alias("copies"))
    run_start = explode(sequence(lit(1), "copies", lit(_COPIES_PER_RUN)))
    runs_df = distinct_df.withColumn("first", run_start).repartition("content", "first")
    run_end = least("copies", col("first") + _COPIES_PER_RUN - 1)
    return runs_df.withColumn("copy", explode(sequence("first", run_end))).select(
        xxhash64("draw", "content", "copy").alias("draw"), "size", "record"
    )


def write_shuffled_shards(
    records: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    key: Sequence[str] = ("doc_id", "text"),
    size: Column | None = None,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle all records into `shard=N` partitions under a new path and return the written data.

    Each record gets a zero-based `shard` and `slot` within that shard, and files are sorted by
    them. Shard row counts differ by at most one. The order depends on the records and the
    parameters, not on how the input is partitioned. The input is read three times.

    `key` names the columns to hash, and `size` gives a record's size in bytes, defaulting to
    `document_size`. Records with null or duplicate keys are all kept, and those with equal keys may
    swap slots between runs. If key skew grows a bucket beyond twice its target size, that bucket's
    records are rehashed and redistributed. Empty input produces no shards.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    hashed_df = records.select(
        xxhash64(lit(seed), *map(quoted, key)).alias("draw"),
        coalesce(document_size() if size is None else size, lit(0)).alias("size"),
        struct(*map(quoted, records.drop("shard", "slot").columns)).alias("record"),
    )
    num_buckets = max(
        num_shards,
        math.ceil((hashed_df.agg(F.sum("size")).first()[0] or 0) / bucket_bytes),
    )
    bucket = pmod("draw", lit(num_buckets)).cast("int")
    row_counts, bucket_sizes = _compute_bucket_stats(hashed_df, bucket, num_buckets)
    if skewed_buckets := np.flatnonzero(bucket_sizes > 2 * bucket_bytes).tolist():
        is_skewed = bucket.isin(skewed_buckets)
        hashed_df = hashed_df.filter(~is_skewed).unionByName(
            _redraw_per_record(hashed_df.filter(is_skewed))
        )
        row_counts, _ = _compute_bucket_stats(hashed_df, bucket, num_buckets)
    bucket_offsets = batches.sizes_to_offsets(row_counts)
    shard_starts = np.array(
        [shard * int(row_counts.sum()) // num_shards for shard in range(num_shards)]
    )

    def shuffle_bucket(
        bucket_id: int, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bucket_rows = pa.concat_batches(list(record_batches))
        hashes = bucket_rows["draw"].to_numpy()
        positions = np.arange(*bucket_offsets[bucket_id : bucket_id + 2])
        if len(positions) != len(bucket_rows):
            raise RuntimeError(
                "the records changed between the passes; write them to a table"
            )
        # Input order is nondeterministic, so sort first to get the same shuffle on a task retry.
        permutation = np.argsort(hashes)[
            fisher_yates_permutation(len(bucket_rows), seed, bucket_id)
        ]
        for start in range(0, len(bucket_rows), _ROWS_PER_BATCH):
            row_slice = slice(start, start + _ROWS_PER_BATCH)
            shard = (
                np.searchsorted(shard_starts, positions[row_slice], "right").astype(
                    np.int32
                )
                - 1
            )
            slot = positions[row_slice] - shard_starts[shard]
            record = bucket_rows["record"].take(permutation[row_slice])
            yield pa.record_batch({"record": record, "slot": slot, "shard": shard})

    schema = (
        StructType([hashed_df.schema["record"]])
        .add("slot", "long")
        .add("shard", "integer")
    )
    shuffled_df = GroupPartitioner(num_buckets).map(
        hashed_df, bucket, shuffle_bucket, schema
    )
    output_df = shuffled_df.select("record.*", "slot", "shard").sortWithinPartitions(
        "shard", "slot"
    )
    output_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return records.sparkSession.read.schema(output_df.schema).parquet(path)
