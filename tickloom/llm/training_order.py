"""Write a corpus as fixed-length token sequences in training order.

Documents are tokenized, terminated with an end token and concatenated into one stream, which is
split into sequences. A keyed Feistel permutation assigns each sequence a slot without a sort or a
lookup table. Each range of slots is stored as one shard file of fixed-size records, so a trainer
reads sequentially and can resume at any slot with a single seek.
"""

import json
import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tickloom.llm import batches
from tickloom.llm.bpe import Codec, load_codec
from tickloom.llm.groups import GroupPartitioner
from tickloom.sources.folders import Folder

# Spark's text writer appends this separator to each record and writes the record's bytes unchanged.
# This gives raw binary files the same retry-safe commit as any other Spark output.
_END_MARKER = "END\n"
_LAYOUT_FILE = "layout/layout.json"
_RECORDS_PER_BATCH = 512


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation of `range(size)`.

    A Feistel network permutes integers of an even bit width. Cycle walking reapplies it until the
    result is in range (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
    """

    size: int
    key: int
    passes: int = 8

    def _network(self, values: np.ndarray, rounds: range) -> np.ndarray:
        half_bits = np.uint64(max(4, math.ceil(self.size.bit_length() / 2)))
        mask = np.uint64(2 ** int(half_bits) - 1)
        left, right = values >> half_bits, values & mask
        for round_index in rounds:
            left, right = (
                right,
                left ^ batches.keyed_hash(right, self.key, round_index) & mask,
            )
        return right << half_bits | left

    def _walk(self, values: np.ndarray, rounds: range) -> np.ndarray:
        permuted = values.astype(np.uint64)
        if (permuted >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(permuted))
        while len(pending):
            permuted[pending] = self._network(permuted[pending], rounds)
            pending = pending[permuted[pending] >= self.size]
        return permuted.astype(np.int64)

    def slots_of(self, sequences: np.ndarray) -> np.ndarray:
        return self._walk(sequences, range(self.passes))

    def sequences_at(self, slots: np.ndarray) -> np.ndarray:
        return self._walk(slots, range(self.passes)[::-1])


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read a set of shards, written alongside them once they are complete."""

    tokens: int
    token_type: str
    end_id: int
    sequence_length: int
    sequences_per_shard: int
    key: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def record(self) -> np.dtype:
        """The record dtype. `sequence` is the index in the stream; `crc32` covers the token IDs."""
        header = [("sequence", "<i8"), ("n_tokens", "<i4"), ("crc32", "<u4")]
        ids_field = "token_ids", self.token_type, (self.sequence_length,)
        return np.dtype([*header, ids_field, ("end", f"S{len(_END_MARKER)}")])

    def records_in(self, data: bytes | pa.Buffer) -> np.ndarray:
        """Parse records from part of a shard. Raise `ValueError` on a checksum mismatch."""
        records = np.frombuffer(data, self.record)
        if [zlib.crc32(ids) for ids in records["token_ids"]] != records[
            "crc32"
        ].tolist():
            raise ValueError("a sequence does not match its checksum")
        return records


def _shard_filename(number: int) -> str:
    return f"shard-{number:06}.bin"


def _encode_documents(
    docs: DataFrame, codec: Codec, token_type: str, end_id: int
) -> DataFrame:
    """Tokenize into one row per batch: first `doc_id`, partition `at`, token count `n`, `ids`."""
    broadcast_codec = batches.broadcast_model(docs.sparkSession, codec)

    def encode(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = [TaskContext.get().partitionId()]
        for batch in batches.split_text_batches(record_batches):
            ids, offsets = broadcast_codec.value.encode(batch["text"])
            ids = np.insert(ids.astype(token_type), offsets[1:], end_id)
            metadata = {"doc_id": batch["doc_id"][:1], "at": partition}
            yield pa.record_batch(metadata | {"n": [len(ids)], "ids": [ids.tobytes()]})

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, at long, n long, ids binary"
    return docs.mapInArrow(encode, schema)


def _compute_token_ranges(encoded: DataFrame) -> dict[int, range]:
    """Return each partition's range in the token stream, ordered by minimum `doc_id`."""
    sizes = encoded.groupBy("at").agg(F.min("doc_id"), F.sum("n")).collect()
    sizes.sort(key=lambda row: (row[1] is not None, row[1], row[0]))
    offsets = batches.sizes_to_offsets([n_tokens for _, _, n_tokens in sizes]).tolist()
    return {
        row.at: range(start, stop)
        for row, start, stop in zip(sizes, offsets, offsets[1:])
    }


def _pieces(
    encoded: DataFrame, ranges: dict[int, range], layout: ShardLayout
) -> DataFrame:
    """Split the token stream into chunks at sequence and document batch boundaries."""
    length = layout.sequence_length
    permutation = FeistelPermutation(layout.sequences, layout.key)

    def split_into_chunks(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        token_range = ranges.get(TaskContext.get().partitionId(), range(0))
        position = token_range.start
        for packed in (packed for batch in record_batches for packed in batch["ids"]):
            ids = np.frombuffer(packed.as_buffer(), layout.token_type)
            starts = np.union1d([0], np.arange(-position % length, len(ids), length))
            sequence, offset = np.divmod(position + starts, length)
            chunks = batches.to_binary_array(
                ids, np.append(starts, len(ids)) * ids.itemsize
            )
            yield pa.record_batch(
                {"slot": permutation.slots_of(sequence), "at": offset, "ids": chunks}
            )
            position += len(ids)
        if position != token_range.stop:
            raise RuntimeError(
                "the documents changed between the passes; write them to a table"
            )

    return encoded.mapInArrow(split_into_chunks, "slot long, at long, ids binary")


def _build_shard_records(chunks: DataFrame, layout: ShardLayout) -> DataFrame:
    """Assemble chunks into records in slot order, keeping each shard within one partition."""
    per_shard = layout.sequences_per_shard

    def assemble(
        shard: int, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first_slot = shard * per_shard
        slots = np.arange(first_slot, min(first_slot + per_shard, layout.sequences))
        records = np.zeros(len(slots), layout.record.descr[:-1])
        records["sequence"] = FeistelPermutation(
            layout.sequences, layout.key
        ).sequences_at(slots)
        records["token_ids"] = layout.end_id
        for batch in record_batches:
            batch_slots = batch["slot"].to_pylist()
            offsets = batch["at"].to_pylist()
            for slot, offset, chunk in zip(batch_slots, offsets, batch["ids"]):
                ids = np.frombuffer(chunk.as_buffer(), layout.token_type)
                records["token_ids"][
                    slot - first_slot, offset : offset + len(ids)
                ] = ids
                records["n_tokens"][slot - first_slot] += len(ids)
        records["crc32"] = [zlib.crc32(ids) for ids in records["token_ids"]]
        for start in range(0, len(records), _RECORDS_PER_BATCH):
            batch_records = records[start : start + _RECORDS_PER_BATCH]
            byte_offsets = np.arange(len(batch_records) + 1) * batch_records.itemsize
            yield pa.record_batch(
                {
                    "value": batches.to_binary_array(
                        batch_records.tobytes(), byte_offsets
                    )
                }
            )

    shard_id = expr(f"slot div {per_shard}")
    return GroupPartitioner(layout.shards).map(
        chunks, shard_id, assemble, "value binary"
    )


def _materialize_shuffle(records: DataFrame) -> DataFrame:
    """Run the shuffle eagerly so its inputs can be released, and return the same rows."""
    # An RDD reuses its shuffle files, whereas a DataFrame reshuffles on every action.
    rdd = records.rdd
    rdd.isEmpty()
    return records.sparkSession.createDataFrame(rdd, records.schema, verifySchema=False)


def _write_shards(records: DataFrame, folder: Folder, layout: ShardLayout) -> None:
    """Write one file per shard, deriving its number from Spark's task ID and file counter."""
    writer = records.select(col("value").cast("string")).write
    writer = writer.option("maxRecordsPerFile", layout.sequences_per_shard)
    writer.text(folder.path, "none", _END_MARKER)
    shards_per_task = GroupPartitioner(layout.shards).per_task
    for name in folder.find("part-*") if layout.shards else []:
        task_id, file_index = map(
            int, re.fullmatch(r"part-(\d+)-.*-c(\d+)\.txt", name).groups()
        )
        (folder / name).rename_to(
            folder / _shard_filename(task_id * shards_per_task + file_index)
        )


def write_training_shards(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    key: int = 0,
    end_token: str = "<|endoftext|>",
) -> ShardLayout:
    """Write all documents as shuffled sequences to a new path. A task holds one shard in memory.

    Documents are ordered by `doc_id` within each partition, and partitions by their minimum ID.
    Documents are tokenized once. Token IDs are persisted to executor disk until they are counted
    and shuffled, then unpersisted before the shards are written. Lost partitions are recomputed,
    so the input partitioning must be deterministic, as it is for a table.

    Null or empty text contributes only an end token. Duplicate rows and null IDs are kept. The
    stream's last sequence is padded with end tokens, which `n_tokens` excludes. Empty input
    produces no shards.
    """
    spark = docs.sparkSession
    codec = load_codec(tokenizer)
    end_id = codec.special_ids[end_token]
    token_type = "<u2" if codec.size <= 2**16 else "<u4"
    sorted_docs = docs.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    encoded = _encode_documents(sorted_docs, codec, token_type, end_id).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        ranges = _compute_token_ranges(encoded)
        n_tokens = sum(map(len, ranges.values()))
        layout = ShardLayout(
            n_tokens, token_type, end_id, sequence_length, sequences_per_shard, key
        )
        records = _materialize_shuffle(
            _build_shard_records(_pieces(encoded, ranges, layout), layout)
        )
    finally:
        encoded.unpersist(blocking=True)

    folder = Folder(spark, path)
    _write_shards(records, folder, layout)
    layout_df = spark.range(1, numPartitions=1).select(lit(json.dumps(asdict(layout))))
    layout_df.write.text(f"{folder.path}/layout", "none")
    (folder / folder.find("layout/part-*")[0]).rename_to(folder / _LAYOUT_FILE)
    return layout


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Read every sequence with its `slot`, `shard` and `byte_offset` within that shard."""
    layout = ShardLayout(
        **json.loads(spark.read.text(f"{path}/{_LAYOUT_FILE}").first().value)
    )

    def parse_shards(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path, content in (
            pair for batch in files for pair in zip(*batch.columns)
        ):
            shard = int(re.search(r"(\d+)\.bin$", file_path.as_py())[1])
            records = layout.records_in(content.as_buffer())
            for start in range(0, len(records), _RECORDS_PER_BATCH):
                batch_records = records[start : start + _RECORDS_PER_BATCH]
                record_indices = np.arange(start, start + len(batch_records))
                offsets = np.arange(len(batch_records) + 1) * layout.sequence_length
                ids = batch_records["token_ids"].astype(np.int32).ravel()
                yield pa.record_batch(
                    {
                        "slot": shard * layout.sequences_per_shard + record_indices,
                        "shard": np.full(len(batch_records), shard, np.int32),
                        "byte_offset": record_indices * batch_records.itemsize,
                        "sequence": batch_records["sequence"].copy(),
                        "n_tokens": batch_records["n_tokens"].copy(),
                        "token_ids": batches.to_list_array(ids, offsets),
                    }
                )

    files = spark.read.load(path, "binaryFile", pathGlobFilter="shard-*.bin")
    return files.select("path", "content").mapInArrow(
        parse_shards,
        "slot long, shard int, byte_offset long, sequence long, n_tokens int, token_ids array<int>",
    )


def iter_sequences_from(path: str, slot: int = 0) -> Iterator[np.ndarray]:
    """Yield each sequence's token IDs in training order, starting at `slot`, without Spark."""
    filesystem, folder = FileSystem.from_uri(path)
    with filesystem.open_input_stream(f"{folder}/{_LAYOUT_FILE}") as layout_file:
        layout = ShardLayout(**json.loads(layout_file.read()))
    first_shard, records_to_skip = divmod(slot, layout.sequences_per_shard)
    for shard in range(first_shard, layout.shards if slot < layout.sequences else 0):
        with filesystem.open_input_file(
            f"{folder}/{_shard_filename(shard)}"
        ) as shard_file:
            shard_file.seek(
                records_to_skip * layout.record.itemsize if shard == first_shard else 0
            )
            while data := shard_file.read(_RECORDS_PER_BATCH * layout.record.itemsize):
                yield from layout.records_in(data)["token_ids"]
