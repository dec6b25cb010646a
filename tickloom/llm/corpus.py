"""Helpers for reading, splitting, sampling and staging corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    xxhash64,
)

from tickloom.sources.datasets import table_path
from tickloom.sources.workspace import checkpoint_rows, resolve_work_folder

#: Default maximum number of labelled documents used to train a classifier.
MAX_LABELS = 200_000

_SAMPLE_HASH_RANGE = 2**40


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, table))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to shared storage as compressed Parquet and read it back to truncate lineage."""
    path = resolve_work_folder(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership by the CRC-32 of `doc_id` as a string. Null IDs belong to fold 0."""
    id_string = coalesce(col("doc_id").cast("string"), lit(""))
    return crc32(id_string.cast("binary")) % num_folds == fold


def sample_by_hash(df: DataFrame, key: str, target_rows: int) -> DataFrame:
    """Sample about `target_rows` rows by hashing `key`, or return all rows if there are fewer."""
    fraction = target_rows / max(df.count(), target_rows)
    return df.filter(
        pmod(xxhash64(key), lit(_SAMPLE_HASH_RANGE)) < fraction * _SAMPLE_HASH_RANGE
    )


def sample_labels(labels_df: DataFrame, label_col: str, max_labels: int) -> DataFrame:
    """Return `doc_id` and `label` for at most `max_labels` documents, small enough to broadcast.

    Rows with a missing ID or label are dropped. Multiple labels for a document are averaged.
    """
    valid_df = labels_df.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).dropna()
    means_df = (
        sample_by_hash(valid_df, "doc_id", 2 * max_labels)
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    return broadcast(
        checkpoint_rows(
            means_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labels)
        )
    )
