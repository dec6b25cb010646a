"""Rebuild snapshot messages from the store to repopulate a topic whose history has expired."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    element_at,
    floor,
    format_string,
    isnull,
    size,
    sort_array,
    struct,
    to_json,
)

from tickloom.defaults import PAGE_SIZE
from tickloom.functions.times import epoch_seconds
from tickloom.operators.running import with_running_aggregates, running_count
from tickloom.operators.sizing import estimate_sizes
from tickloom.plans.quotes import HAS_KEY, deduplicate_quotes
from tickloom.schema import ELEMENT_COLUMNS
from tickloom.sources.datasets import stored_quotes
from tickloom.sources.loads import get_last_load_state, get_incremental_load
from tickloom.sources.sinks import Sink
from tickloom.sources.topics import TextTopic
from tickloom.sources.workspace import checkpoint_rows, resolve_work_folder

_PAGE_ORDER = ("timestamp", "page_no")


def paginate_snapshots(store: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Split each snapshot into JSON messages of up to `page_size` assets, ordered by rank.

    Assets are deduplicated within each snapshot, keeping the last stored row. Refining the messages
    reproduces exactly those rows. Each collected list is limited to one page, and pages are
    returned in topic order. Unless a snapshot is too large for one task, all steps share a single
    shuffle.
    """
    valid_rows = store.filter(HAS_KEY)
    sizes = estimate_sizes(valid_rows, ["timestamp"])
    partitioned = (
        sizes.by_range(valid_rows, ["timestamp"])
        if sizes.is_large is None
        else valid_rows
    )
    assets = deduplicate_quotes(partitioned, *ELEMENT_COLUMNS)
    order_by = [isnull("rank"), "rank", "id"]
    ranked = with_running_aggregates(
        assets, ["timestamp"], order_by, sample_from=valid_rows, place=running_count()
    )

    page_no = (floor((col("place") - 1) / page_size) + 1).cast("int").alias("page_no")
    fields = [col(name).cast("string").alias(name) for name in ELEMENT_COLUMNS]
    serialized = ranked.withColumn("text", to_json(struct(*fields)))
    elements = sort_array(collect_list(struct("place", "id", "text")))
    pages = serialized.groupBy("timestamp", page_no).agg(elements.alias("elements"))

    data_json = array_join("elements.text", ",")
    epoch_millis = epoch_seconds("timestamp") * 1000
    return pages.select(
        "timestamp",
        "page_no",
        size("elements").alias("element_count"),
        element_at("elements", 1)["id"].alias("first_id"),
        element_at("elements", -1)["id"].alias("last_id"),
        format_string('{"data":[%s],"timestamp":%d}', data_json, epoch_millis).alias(
            "value"
        ),
    ).orderBy(*_PAGE_ORDER)


def publish_pages(pages: DataFrame, topic: Sink, label: str) -> None:
    """Write `paginate_snapshots` output to a topic, positioned by snapshot time and page number."""
    messages = pages.select(
        epoch_seconds("timestamp").alias("message_id"),
        col("page_no").alias("part_no"),
        col("timestamp").alias("received_at"),
        "value",
    )
    topic.append(messages, label)


def snapshot_republish(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the store's snapshots as line-delimited JSON messages and return those messages.

    Gzip-compressed files are written to `topic` in the work folder. The result has one row per
    snapshot and page of 100 assets, with the message and its first and last asset ids. Rows without
    an id or timestamp belong to no snapshot and are excluded. Rerunning on the same folder
    republishes only snapshots with new rows; their messages supersede the earlier ones.
    """
    store = stored_quotes(spark, data_dir)
    pages = checkpoint_rows(paginate_snapshots(store))
    folder = resolve_work_folder(spark, "snapshot_republish", work_dir)
    topic = TextTopic(spark, f"{folder}/topic", compressed=True, presorted=True)
    if load := get_incremental_load(store, "_id", topic.commits, "store"):
        pending_pages, (published_rows, _) = pages, get_last_load_state(
            topic.commits, "store"
        )
        if published_rows:
            changed_snapshots = load.rows.filter(HAS_KEY).select("timestamp").distinct()
            pending_pages = pages.join(changed_snapshots, "timestamp", "semi").orderBy(
                *_PAGE_ORDER
            )
        publish_pages(pending_pages, topic, load.label)
    return pages
