"""End-to-end pipelines that run from landed responses or the topic to user-facing output."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from tickloom.defaults import PAGE_SIZE
from tickloom.functions.numbers import percent_to_fraction
from tickloom.operators.picking import ascending_nulls_last, get_top_rows
from tickloom.operators.running import with_running_aggregates, running_count
from tickloom.plans.page.build import build_page
from tickloom.plans.page.header import aggregate_chart_points
from tickloom.plans.page.ranking import RANK_COLUMNS
from tickloom.plans.page.selection import select_newest_snapshot
from tickloom.sources.datasets import read_store, table_path
from tickloom.sources.folders import Folder
from tickloom.sources.sinks import ConnectorSink, QuoteStore
from tickloom.sources.tables import AppendTable
from tickloom.sources.topics import TOPIC_ORDER, Topic, retained_topic
from tickloom.sources.workspace import resolve_work_folder
from tickloom.streaming.alerts import AlertLog
from tickloom.streaming.publish import stream_landed_responses, publish_landed
from tickloom.streaming.refine import start_refining
from tickloom.streaming.runner import make_drain_schedule, start_batches


def run_all_stages(
    responses: DataFrame, folder: str, size: int = PAGE_SIZE
) -> DataFrame:
    """Publish a stream of responses, refine the topic into `quotes`, and rank the latest snapshot.

    Reruns on the same folder are incremental and process only newly landed responses.
    """
    topic = publish_landed(responses, f"{folder}/published")
    store = QuoteStore(responses.sparkSession, f"{folder}/quotes")
    start_refining(topic, store, make_drain_schedule(folder)).awaitTermination()

    top_ranked = get_top_rows(
        select_newest_snapshot(store.read()), ascending_nulls_last(*RANK_COLUMNS), size
    )
    return top_ranked.select(
        "position",
        "rank",
        "id",
        "name",
        col("priceUsd").cast("double"),
        percent_to_fraction(col("changePercent24Hr")).alias("change_fraction"),
        col("volumeUsd24Hr").cast("double"),
        col("vwap24Hr").cast("double"),
    )


def feed_to_rank_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish and refine the landed responses, and return the latest snapshot's ranking.

    Writes the topic to `published` and the store to `quotes` under the work folder. Returns the
    first 100 rows of the latest snapshot, including duplicates, ordered by rank and then by the
    remaining columns.
    """
    responses = stream_landed_responses(spark, table_path(data_dir, "feed_responses"))
    return run_all_stages(
        responses, resolve_work_folder(spark, "feed_to_rank_report", work_dir)
    )


def collect_alerts_by_message(topic: Topic, folder: str) -> DataFrame:
    """Drain a topic into an `AlertLog`; return each message's delivery position and alert count."""
    source = topic.in_order()
    spark = source.stream.sparkSession
    alert_log = AlertLog(spark, folder)
    receipt_schema = "batch bigint, message_id bigint, part_no int"
    receipts = AppendTable(spark, f"{folder}/receipts", receipt_schema)

    def process_batch(messages: DataFrame, label: str) -> None:
        alert_log.append(messages, label)
        batch_number = lit(receipts.commits.next_number()).cast("bigint")
        receipts.append(messages.withColumn("batch", batch_number), label)

    start_batches(
        source, process_batch, make_drain_schedule(folder), spread_by="message_id"
    ).awaitTermination()
    delivered = with_running_aggregates(
        receipts.read(), [], ["batch", *TOPIC_ORDER], position=running_count()
    )
    alert_counts = (
        alert_log.alerts.read().select("delivery.*").groupBy(*TOPIC_ORDER).count()
    )
    return delivered.join(alert_counts, list(TOPIC_ORDER), "left").select(
        "position", *TOPIC_ORDER, zeroifnull("count").alias("alerts")
    )


def publish_in_order(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the landed responses, consume the topic for price alerts, and list the deliveries.

    `position` is the order in which messages were consumed: by response and then line, regardless
    of producer or consumer batch boundaries. `alerts` is the number of alerts a message triggered.
    Writes the topic to `published` and the alerts to `followed` under the work folder.
    """
    folder = resolve_work_folder(spark, "publish_in_order", work_dir)
    responses = stream_landed_responses(spark, table_path(data_dir, "feed_responses"))
    topic = publish_landed(responses, f"{folder}/published")
    delivered = collect_alerts_by_message(topic, f"{folder}/followed")
    return delivered.toDF("position", "response_id", "line_no", "alerts")


def connector_page(
    spark: SparkSession,
    data_dir: str,
    store_format: str = "json",
    store_options: Mapping[str, str] | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Refine the topic into an external store, build the page from it, and return the chart points.

    The store can use any Spark format and is written and read with the same options. Without
    options, it defaults to `store` under the work folder. The page is written to `page` under the
    work folder. Each point has its mean price, the name and rank from its first row, and the
    metrics from its last row, so later corrections take precedence.
    """
    folder = resolve_work_folder(spark, "connector_page", work_dir)
    if store_options is None:
        store_options = {"path": f"{folder}/store"}
        Folder(spark, store_options["path"]).create()
    sink = ConnectorSink(store_format, store_options)
    start_refining(
        retained_topic(spark, data_dir), sink, make_drain_schedule(folder)
    ).awaitTermination()
    store = read_store(spark, None, store_format, store_options)
    build_page(store, f"{folder}/page")
    return aggregate_chart_points(store)
