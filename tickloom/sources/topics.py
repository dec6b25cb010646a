"""Topics of snapshot messages, backed by Kafka or by a directory of files.

Every topic returns the columns of `MESSAGE_SCHEMA` and is also a sink for them.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    decode,
    encode,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    shiftleft,
    split,
)

from tickloom.functions.times import utc_time
from tickloom.schema import MESSAGE_SCHEMA
from tickloom.sources.commits import CommitLog
from tickloom.sources.datasets import file_arrival_position, stream_files, table_path
from tickloom.sources.folders import Folder

TOPIC_ORDER = ("message_id", "part_no")

_COMMITS_PER_BATCH = 1000
_LINES_PER_FILE = 1000
# Each commit has exactly one file matching this glob. It is empty only if there are no messages.
_FIRST_FILE_GLOB = "part-00000-*c000.*"
_PUBLISHED_FILE_PATTERN = r"/commit=(\d+)_[^/]*/part-(\d+)-[^/]*-c(\d+)\.txt"


class MessageStream(NamedTuple):
    """A stream and a function that resolves each of its micro-batches to messages."""

    stream: DataFrame
    messages_of: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df


class Topic(Protocol):
    """A message log that supports batch reads, streaming reads and appends."""

    #: Whether the source can start at the latest offset. A directory's backlog must be skipped.
    can_seek: bool

    def read(self) -> DataFrame:
        """Read all retained messages."""

    def stream(self, starting_offsets: str = "earliest") -> DataFrame:
        """Stream the messages, for jobs that do not depend on arrival order."""

    def in_order(self, starting_offsets: str = "earliest") -> MessageStream:
        """Stream the messages, preserving topic order across micro-batches."""

    def append(self, df: DataFrame, label: str) -> None:
        """Publish one batch of messages."""


class _FolderTopic:
    can_seek = False
    _format: str
    _schema: str
    _format_options: Mapping[str, str] = {}

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._path = str(path)
        self._options = {**(options or {}), **self._format_options}
        self.commits = CommitLog(Folder(spark, path))

    def _as_messages(self, df: DataFrame) -> DataFrame:
        return df

    def _as_written(self, messages: DataFrame) -> DataFrame:
        return messages.select(*TOPIC_ORDER, "received_at", col("value").cast("binary"))

    def _load(self, paths: list[str]) -> DataFrame:
        reader = self._spark.read.options(
            recursiveFileLookup=True, **self._format_options
        )
        return self._as_messages(reader.load(paths, self._format, self._schema))

    def _files(self, split_backlog: bool) -> DataFrame:
        source_args = self._spark, self._path, self._schema, self._format, self._options
        return self._as_messages(stream_files(*source_args, split_backlog))

    def create(self) -> None:
        """Mark the directory as a commit-based topic, so a stream can start while it is empty."""
        (self.commits.folder / "_published").create()

    def read(self) -> DataFrame:
        return self._load([self._path])

    def stream(self, starting_offsets: str = "earliest") -> DataFrame:
        return self._files(split_backlog=True)

    def in_order(self, starting_offsets: str = "earliest") -> MessageStream:
        """Stream whole commits in each micro-batch. `maxFilesPerTrigger` counts commits.

        A directory written by an external producer has no commits. Its files may contain messages
        in any order, so by default a micro-batch reads all available files.
        """
        if not (self.commits.folder / "_published").exists():
            return MessageStream(self._files(split_backlog=False))

        def read_commits(batch_df: DataFrame) -> DataFrame:
            return self._load(
                sorted({path.rpartition("/")[0] for (path,) in batch_df.collect()})
            )

        rate_limits = {
            name: value for name, value in self._options.items() if "PerTrigger" in name
        }
        rate_limits = rate_limits or {"maxFilesPerTrigger": str(_COMMITS_PER_BATCH)}
        file_schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        options = {**self._options, **rate_limits, "pathGlobFilter": _FIRST_FILE_GLOB}
        first_files = stream_files(
            self._spark, self._path, file_schema, "binaryFile", options
        )
        return MessageStream(first_files.select("path"), read_commits)

    def append(self, df: DataFrame, label: str) -> None:
        if label in self.commits.by_label():
            return
        self.create()
        with self.commits.adding(label) as staging_dir:
            self._as_written(df).write.save(
                staging_dir.path, self._format, **self._format_options
            )


class ParquetTopic(_FolderTopic):
    """A topic stored as Parquet files, which preserve each message's position and arrival time."""

    _format = "parquet"
    _schema = MESSAGE_SCHEMA


class TextTopic(_FolderTopic):
    """A topic stored as line-delimited JSON files, each small enough to be read whole.

    Messages are ordered by file, then by line number. Published files are ordered by name, and
    externally written files by modification time.

    `compressed` writes gzip files; both compressed and plain files can be read. With `presorted`,
    every batch must be the result of a sort in topic order, and is not shuffled again.
    """

    _format = "text"
    _schema = "value string"
    _format_options = {"wholetext": "true", "maxRecordsPerFile": str(_LINES_PER_FILE)}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        options: Mapping[str, str] | None = None,
        compressed: bool = False,
        presorted: bool = False,
    ):
        super().__init__(spark, path, options)
        self._presorted = presorted
        if compressed:
            self._format_options = {**self._format_options, "compression": "gzip"}

    def _as_written(self, messages: DataFrame) -> DataFrame:
        sorted_df = messages if self._presorted else _sort_by_topic_order(messages)
        return sorted_df.select(col("value").cast("string"))

    def _as_messages(self, df: DataFrame) -> DataFrame:
        commit_no, task_no, file_no = (
            regexp_extract(
                "_metadata.file_path", _PUBLISHED_FILE_PATTERN, group
            ).try_cast("bigint")
            for group in (1, 2, 3)
        )
        published_position = shiftleft(commit_no, 34) + shiftleft(task_no, 14) + file_no
        # Latin-1 maps every byte to a character, so invalid UTF-8 reaches the parser unchanged.
        lines = split(decode(col("value").cast("binary"), "ISO-8859-1"), r"\r\n|\r|\n")
        lines_df = df.select(
            coalesce(published_position, file_arrival_position()).alias("message_id"),
            utc_time(col("_metadata.file_modification_time")).alias("received_at"),
            posexplode(lines).alias("part_no", "line"),
        )
        value = encode("line", "ISO-8859-1").alias("value")
        return lines_df.filter("line != ''").select(*TOPIC_ORDER, "received_at", value)


def _sort_by_topic_order(messages: DataFrame) -> DataFrame:
    """Sort messages by position, for topics that do not store it.

    Input without position columns keeps its existing order.
    """
    sort_cols = [name for name in TOPIC_ORDER if name in messages.columns]
    indexed_df = messages.withColumn("_arrival", monotonically_increasing_id())
    return indexed_df.orderBy(*sort_cols or ["_arrival"])


class KafkaTopic:
    """A Kafka topic, accessed through `spark-sql-kafka-0-10`. Publishing is at-least-once.

    Kafka guarantees order only per partition and producer, so each batch is sorted and sent by one
    task with one `key`. With `key=None`, all tasks send in parallel with no ordering guarantee.
    """

    can_seek = True

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        servers: str,
        options: Mapping[str, str] | None = None,
        key: str | None = "snapshots",
    ):
        self._spark = spark
        self._key = key
        self._name = name
        self._options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def read(self) -> DataFrame:
        reader = self._spark.read.format("kafka").options(**self._options)
        return from_kafka_records(reader.load(subscribe=self._name))

    def stream(self, starting_offsets: str = "earliest") -> DataFrame:
        options = {"startingOffsets": starting_offsets, **self._options}
        reader = self._spark.readStream.format("kafka").options(**options)
        return from_kafka_records(reader.load(subscribe=self._name))

    def in_order(self, starting_offsets: str = "earliest") -> MessageStream:
        return MessageStream(self.stream(starting_offsets))

    def append(self, df: DataFrame, label: str) -> None:
        writer = to_kafka_records(df, self._key).write.format("kafka")
        writer.options(**self._options).mode("append").save(topic=self._name)


def to_kafka_records(messages: DataFrame, key: str | None) -> DataFrame:
    """Convert messages to Kafka sink records. With a key, return one partition in topic order."""
    output_df = messages if key is None else _sort_by_topic_order(messages).coalesce(1)
    return output_df.select(
        lit(key).cast("string").alias("key"), col("value").cast("binary")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the columns of `MESSAGE_SCHEMA`."""
    return records.select(
        col("offset").alias("message_id"),
        col("partition").alias("part_no"),
        utc_time(col("timestamp")).alias("received_at"),
        "value",
    )


def retained_topic(spark: SparkSession, data_dir: str) -> ParquetTopic:
    """Return a data directory's `topic_messages` table as a topic."""
    return ParquetTopic(spark, table_path(data_dir, "topic_messages"))
