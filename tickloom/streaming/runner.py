"""Start streaming queries with exactly-once micro-batch writes."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import POLL_SECONDS
from tickloom.sources.datasets import repartition_small_scan
from tickloom.sources.folders import Folder
from tickloom.sources.topics import MessageStream

_STREAM_ID_PROPERTY = "sql.streaming.queryId"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger settings for a streaming query.

    The query triggers every `cadence_seconds` until it is stopped. With `drain`, it processes all
    available input and then terminates.
    """

    checkpoint: str
    cadence_seconds: int = POLL_SECONDS
    drain: bool = False


def make_drain_schedule(folder: str) -> Schedule:
    """Return a schedule that processes all available input and checkpoints under `folder`."""
    return Schedule(f"{folder}/progress", drain=True)


def start_batches(
    source: DataFrame | MessageStream,
    write_batch: Callable[[DataFrame, str], None],
    schedule: Schedule,
    spread_by: str | None = None,
    skip_backlog: bool = False,
) -> StreamingQuery:
    """Start a query that calls `write_batch` with each micro-batch and its label.

    A retried batch has the same label. The label includes the checkpoint's query ID, so batches
    from a new checkpoint are never mistaken for retries.

    A batch with too few files to use the whole cluster is first repartitioned by the `spread_by`
    column. With `skip_backlog`, the initial run marks existing files as processed without reading
    them; restarts always resume from the checkpoint.
    """
    stream, extract_messages = (
        source if isinstance(source, MessageStream) else MessageStream(source)
    )

    def write_labelled_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(_STREAM_ID_PROPERTY)
        if query_id is None:
            raise RuntimeError(
                "Spark did not name the stream that this batch belongs to"
            )
        label = f"{query_id}-{batch_id}"
        start_time = time.monotonic()
        df = extract_messages(batch)
        write_batch(repartition_small_scan(df, spread_by) if spread_by else df, label)
        _log.info("batch %s took %.1f s", label, time.monotonic() - start_time)

    def start_query(
        batch_handler: Callable[[DataFrame, int], None], drain: bool
    ) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(batch_handler)
        if drain:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{schedule.cadence_seconds} seconds"
            )
        return writer.start(checkpointLocation=schedule.checkpoint)

    started_marker = Folder(stream.sparkSession, schedule.checkpoint) / "started"
    if skip_backlog and not started_marker.exists():
        start_query(lambda batch, batch_id: None, drain=True).awaitTermination()
    started_marker.create()
    return start_query(write_labelled_batch, schedule.drain)
