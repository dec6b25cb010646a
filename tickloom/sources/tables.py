"""Parquet tables backed by a `CommitLog`, and helpers for partitioning rows by day.

A partition (a "part" in this API) is one directory, identified by its tuple of partition values. A
batch reads and writes only the partitions it affects, so its cost does not grow with the table.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date, xxhash64
from pyspark.sql.types import StructType

from tickloom.sources.commits import CommitLog
from tickloom.sources.folders import Folder

#: Label prefix of a compaction commit, which contains the rows of earlier commits.
COMPACTED_PREFIX = "folded-"

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def day_column(df: DataFrame) -> Column:
    """Return each row's UTC day, using the partition column if present to allow pruning."""
    return col("day") if "day" in df.columns else to_date("timestamp")


def with_day(df: DataFrame) -> DataFrame:
    """Add the `day` column if it is missing."""
    return df.withColumn("day", day_column(df))


def collect_distinct_days(df: DataFrame) -> list[date]:
    """Collect the sorted distinct days. The result is bounded by date range, not row count."""
    return sorted(
        day for (day,) in df.select(day_column(df)).distinct().collect() if day
    )


def rebalance_by_day(df: DataFrame) -> DataFrame:
    """Rebalance by `day` to avoid small files. Spark splits days too large for one task."""
    return with_day(df).hint("rebalance", "day")


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Write to a path that does not exist yet, and return the rows read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_new_history_table(df: DataFrame, path: str) -> DataFrame:
    """Write like `write_new_table`, partitioned by day and sorted by symbol for data skipping.

    Each task writes one file per day, so pass shuffled input through `rebalance_by_day` first.
    """
    sorted_df = with_day(df).sortWithinPartitions("day", "symbol", "timestamp")
    sorted_df.write.partitionBy("day").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).drop("day")


class _CommittedTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.commits = CommitLog(self.folder)
        self.schema = StructType.fromDDL(schema)
        self._by = list(partition_by)
        self._any_part = self._name(["*"] * len(partition_by))
        self._holders: dict[str, list[str]] = {}
        self._holders_as_of: str | None = None

    def holds(self, label: str) -> bool:
        """Return whether the batch with this label has been committed."""
        return label in self.commits.by_label()

    def parts_of(self, df: DataFrame) -> list[tuple]:
        """Collect the table partitions in `df`. Bounded by date range, not row count."""
        return [
            tuple(partition) for partition in df.select(*self._by).distinct().collect()
        ]

    def read(self, parts: Iterable[tuple] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the partitions in `parts`."""
        commit_index = self._current_holders()
        names = commit_index if parts is None else set(map(self._name, parts))
        paths = [
            f"{commit}/{name}"
            for name in names
            for commit in commit_index.get(name, [])
        ]
        return self._load(paths)

    def gathered(self, df: DataFrame, parts: int) -> DataFrame:
        """Repartition to write few files per partition, splitting any too large for one task.

        `parts` is the estimated partition count. Spark sizes tasks by bytes alone, so one task
        would write all of a backlog's small files. Range partitioning spreads them across the
        shuffle tasks and adds at most one file per task.
        """
        df = df.select(*self.schema.names)
        num_tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        if parts <= num_tasks:
            return df.hint("rebalance", *self._by)
        # Skip doubles: a retried task may round a sum differently and move a row to another range.
        hash_cols = [name for name, dtype in df.dtypes if dtype != "double"]
        return df.repartitionByRange(num_tasks, *self._by, xxhash64(*hash_cols))

    def _name(self, partition: Sequence) -> str:
        values = (
            _NULL_PARTITION_VALUE if value is None else value for value in partition
        )
        return "/".join(f"{column}={value}" for column, value in zip(self._by, values))

    def _replaces(self, commit: str) -> bool:
        """Return whether a commit overwrites its partitions rather than appending to them."""
        return True

    def _note(self, commit: str, name: str) -> None:
        if self._replaces(commit):
            self._holders.pop(name, None)
        self._holders.setdefault(name, []).append(commit)

    def _current_holders(self) -> dict[str, list[str]]:
        """Map each partition directory name to the commits that contain its current rows."""
        if (latest_commit := self.commits.newest()) != self._holders_as_of:
            commits = self.commits.by_label().values()
            last_overwrite = max(filter(self._replaces, commits), default="")
            active_commits = {
                commit
                for commit in commits
                if commit > last_overwrite or self._replaces(commit)
            }
            # Glob by prefix, 100 commits each, so that the listing skips most compacted commits.
            prefixes = ",".join(
                {commit.partition("_")[0][:-2] for commit in active_commits}
            )
            self._holders, self._holders_as_of = {}, latest_commit
            for path in self.folder.find(
                f"{{{prefixes}}}*/{self._any_part}".rstrip("/")
            ):
                commit, _, name = path.partition("/")
                if commit in active_commits:
                    self._note(commit, name)
        return self._holders

    def _write(
        self, df: DataFrame, label: str, clearing: Iterable[tuple] = ()
    ) -> set[str]:
        """Commit `df` and return the names of the affected partitions.

        Partitions in `clearing` that receive no rows are committed as empty directories.
        """
        is_index_current = self._holders_as_of == self.commits.newest()
        with self.commits.adding(label) as staging_dir:
            if (
                label.startswith(COMPACTED_PREFIX)
                and self._holders_as_of != self.commits.newest()
            ):
                raise OSError(
                    f"{self.folder.path} was appended to after it was read for a fold"
                )
            df.select(*self.schema.names).write.parquet(
                staging_dir.path, partitionBy=self._by
            )
            written = set(staging_dir.find(self._any_part)) if self._by else {""}
            cleared = set(map(self._name, clearing)) - written
            for name in cleared:
                (staging_dir / name).create()
        if is_index_current:
            self._holders_as_of = self.commits.newest()
            for name in written | cleared:
                self._note(self._holders_as_of, name)
        return written | cleared

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(*null_cols).limit(0)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        df = reader.parquet(*(f"{self.folder.path}/{path}" for path in paths))
        return df.select(*self.schema.names)


class AppendTable(_CommittedTable):
    """An append-only table, partitioned by the `partition_by` columns.

    Any Spark reader can read it until it has been compacted with `fold`. After that, use `read`.
    """

    def _replaces(self, commit: str) -> bool:
        return commit.partition("_")[2].startswith(COMPACTED_PREFIX)

    def append(self, df: DataFrame, label: str) -> None:
        """Append a batch, unless its label has already been committed."""
        if label.startswith(COMPACTED_PREFIX):
            raise ValueError(
                f"only `fold` may use a label that starts with {COMPACTED_PREFIX!r}"
            )
        if not self.holds(label):
            self._write(df, label)

    def read_batch(self, label: str) -> DataFrame:
        """Read the rows that were appended under a label."""
        commit = self.commits.by_label().get(label)
        return self._load([commit] if commit else [])

    def fold(
        self,
        transform: Callable[[DataFrame], DataFrame],
        should_include: Callable[[tuple], bool],
        name: str,
    ) -> None:
        """Compact partitions into a single commit, applying `transform` to their rows.

        Covers partitions appended to since the last compaction, plus any matching `should_include`.
        """
        commit_index = self._current_holders()
        partitions = [
            partition
            for partition, commits in commit_index.items()
            if not self._replaces(commits[-1])
            or should_include(_parse_partition_values(partition))
        ]
        if partitions:
            df = self._load(
                [
                    f"{commit}/{partition}"
                    for partition in partitions
                    for commit in commit_index[partition]
                ]
            )
            label = f"{COMPACTED_PREFIX}{self.commits.next_number()}-{name}"
            self._write(transform(df), label, map(_parse_partition_values, partitions))


class PartitionOverwriteTable(_CommittedTable):
    """A table partitioned by `partition_by`, where a write overwrites the partitions it touches."""

    def replace(
        self, df: DataFrame, label: str, clearing: Iterable[tuple] = (), parts: int = 1
    ) -> None:
        """Overwrite the partitions present in `df`, and empty any others listed in `clearing`.

        `parts` is the estimated partition count. It only affects how the write is distributed.
        """
        if not self.holds(label):
            self.commits.retire_own(
                self._write(self.gathered(df, parts), label, clearing), label
            )

    def parts(self) -> list[tuple]:
        """List every partition ever written, with its values as strings."""
        return [_parse_partition_values(name) for name in self._current_holders()]


class OverwriteTable(_CommittedTable):
    """A table that is fully overwritten on each write, for results that don't grow with history."""

    def replace(self, df: DataFrame, label: str) -> None:
        """Overwrite the table with `df`, unless the label has already been committed."""
        if self.holds(label):
            return
        with self.commits.adding(label) as staging_dir:
            df.select(*self.schema.names).write.parquet(f"{staging_dir.path}/part=all")
        self.commits.retire_own(["part=all"], label)

    def read(self) -> DataFrame:
        """Read the rows of the latest commit."""
        latest_commit = self.commits.newest()
        return self._load([f"{latest_commit}/part=all"] if latest_commit else [])


def _parse_partition_values(name: str) -> tuple:
    values = (segment.partition("=")[2] for segment in name.split("/"))
    return tuple(None if value == _NULL_PARTITION_VALUE else value for value in values)
