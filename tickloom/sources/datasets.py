"""Readers for the feed's Parquet tables, always using their declared schemas.

A data directory contains `stored_quotes`, `topic_messages`, `feed_responses` and `page_requests`,
each as a file or directory named `<table>.parquet`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, shiftleft, unix_millis, xxhash64

from tickloom.schema import (
    MESSAGE_SCHEMA,
    REQUEST_SCHEMA,
    RESPONSE_SCHEMA,
    STORE_SCHEMA,
)
from tickloom.sources.folders import Folder
from tickloom.sources.sinks import QuoteStore
from tickloom.sources.tables import COMPACTED_PREFIX

_BATCH_BYTES_PER_CORE = 128 * 2**20


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def repartition_small_scan(
    df: DataFrame, key: str, static_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan by `key` if its input splits would leave at least half of the cores idle.

    JSON compresses well and is slow to parse, so a few small files can be expensive. Input with
    enough splits, such as any large table, is returned without a shuffle. A streaming DataFrame
    does not expose its split count, so pass a batch read of the same files as `static_df`.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = (df if static_df is None else static_df).rdd.getNumPartitions()
    return df.repartition(num_cores, key) if 2 * num_splits <= num_cores else df


def read_store(
    spark: SparkSession,
    path: str | None,
    source_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read stored quotes from files or a connector. Day-partitioned input adds a `day` column."""
    if (
        path
        and source_format == "parquet"
        and Folder(spark, path).find(f"commit=*_{COMPACTED_PREFIX}*")
    ):
        return QuoteStore(spark, path).read()
    reader = (
        spark.read.format(source_format).schema(STORE_SCHEMA).options(**(options or {}))
    )
    return reader.load(path).drop("commit")


def stored_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the append-only quote store, which has one row per asset, snapshot and delivery."""
    return read_store(spark, table_path(data_dir, "stored_quotes"))


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic's retained messages, normally one snapshot each."""
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(
        table_path(data_dir, "topic_messages")
    )
    return repartition_small_scan(messages, "message_id")


def feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed responses, one per poll."""
    return spark.read.schema(RESPONSE_SCHEMA).parquet(
        table_path(data_dir, "feed_responses")
    )


def page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read visitors' selections, one row per market page request."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(
        table_path(data_dir, "page_requests")
    )


def file_arrival_position() -> Column:
    """Return a sort key for a row's source file: modification time, with a path hash tiebreaker."""
    modified_ms = unix_millis("_metadata.file_modification_time")
    return shiftleft(modified_ms, 20) + pmod(
        xxhash64("_metadata.file_path"), lit(2**20)
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    split_backlog: bool = True,
) -> DataFrame:
    """Read the files under a path as a stream, oldest first.

    Unless `options` sets another limit, a backlog is read in micro-batches of one input split per
    core. With `split_backlog=False` it is a single batch, so row order across files is irrelevant.
    """
    reader_options = {"recursiveFileLookup": "true", **(options or {})}
    if split_backlog and "maxFilesPerTrigger" not in reader_options:
        batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader_options.setdefault("maxBytesPerTrigger", str(batch_bytes))
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**reader_options)
        .load(path)
    )
