"""Storage for intermediate results in a shared cluster directory that survives executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tickloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_work_folder(
    spark: SparkSession, job: str, chosen: str | None = None
) -> str:
    """Return the directory for a job's tables and checkpoints: `chosen`, or a new shared one."""
    work_dir = chosen or f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
    _log.info("%s writes to %s", job, work_dir)
    return work_dir


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint a reused DataFrame to the shared directory to avoid recomputing it."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently to use idle cores, and return their results.

    Actions inherit the caller's job group. If one fails, its error is raised after the rest finish.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
