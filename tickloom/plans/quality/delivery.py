"""Metrics for source availability and the latency of snapshot delivery to the topic."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    to_date,
    try_subtract,
    when,
)

from tickloom.functions.times import (
    HOUR_SECONDS,
    epoch_millis,
    floor_to_second,
    period_start,
)
from tickloom.operators.running import (
    with_running_aggregates,
    running_count,
    running_max,
    running_sum,
)
from tickloom.plans.ingest.refine import extract_snapshot_millis
from tickloom.plans.ingest.responses import is_successful
from tickloom.sources.datasets import feed_responses, topic_messages
from tickloom.sources.workspace import checkpoint_rows

_TOO_MANY_REQUESTS = 429
_OUTCOMES = ("succeeded", "throttled", "failed", "unanswered")


def compute_hourly_poll_health(responses: DataFrame) -> DataFrame:
    """Compute response counts by outcome and the longest failure streak reached per clock hour."""
    status = col("status_code")
    outcome = (
        when(is_successful(), "succeeded")
        .when(status.isNull(), "unanswered")
        .when(status == _TOO_MANY_REQUESTS, "throttled")
        .otherwise("failed")
    )
    # Consecutive failures share the same running success count, so it identifies the streak.
    streak_id = running_sum(is_successful().cast("int"))
    polls = with_running_aggregates(
        responses, [], ["fetched_at", "response_id"], streak=streak_id
    )

    hour_start = period_start(floor_to_second("fetched_at"), HOUR_SECONDS).alias(
        "hour_start"
    )
    outcome_counts = polls.groupBy("streak", hour_start).agg(
        *(count_if(outcome == name).alias(name) for name in _OUTCOMES)
    )
    window = Window.partitionBy("streak").orderBy("hour_start")
    return (
        outcome_counts.withColumn(
            "length", F.sum(expr("throttled + failed + unanswered")).over(window)
        )
        .groupBy("hour_start")
        .agg(
            *(F.sum(name).alias(name) for name in _OUTCOMES),
            F.max("length").alias("worst_streak"),
        )
    )


def compute_daily_delivery_lag(messages: DataFrame) -> DataFrame:
    """Compute exact lag percentiles and the out-of-order message count per arrival day.

    A message is out of order if an earlier one in the topic had a later snapshot time.
    """
    event_time_ms = extract_snapshot_millis(col("value"))
    order_cols = ["message_id", "part_no"]
    timestamps = checkpoint_rows(
        messages.select(*order_cols, "received_at", event_time_ms.alias("sent"))
    )
    lags = timestamps.filter("sent IS NOT NULL").withColumns(
        {
            "day": to_date("received_at"),
            "lag": try_subtract(epoch_millis("received_at"), col("sent")),
        }
    )

    prev_max_event_time = running_max(col("sent"), inclusive=False)
    daily_counts = (
        with_running_aggregates(lags, [], order_cols, newest_before=prev_max_event_time)
        .groupBy("day")
        .agg(
            count("*").alias("messages"),
            count_if(col("sent") < col("newest_before")).alias("out_of_order"),
        )
    )

    def percentile(percent: int) -> Column:
        nearest_rank = expr(f"(messages * {percent} + 99) div 100")
        return F.max(when(col("place") == nearest_rank, col("lag")))

    ranked = with_running_aggregates(
        lags, ["day"], ["lag", *order_cols], place=running_count()
    )
    # The daily counts have one row per calendar day, so they are small enough to broadcast.
    return (
        ranked.join(broadcast(daily_counts), "day")
        .groupBy("day", "messages")
        .agg(
            percentile(50).alias("median_lag_ms"),
            percentile(95).alias("p95_lag_ms"),
            F.max("lag").alias("max_lag_ms"),
            F.max("out_of_order").alias("out_of_order"),
        )
    )


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly polling health: successes, failures by type and the longest failure streak.

    Polls are classified by HTTP status: `succeeded` (below 400), `throttled` (429), `unanswered`
    (null) or `failed` (any other). A streak counts polls since the last success and can span hours.
    """
    return compute_hourly_poll_health(feed_responses(spark, data_dir))


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily delivery lag and out-of-order counts for snapshots arriving in the topic.

    Lag is broker time minus snapshot time, in milliseconds, and can be negative due to clock skew.
    These metrics indicate how long a consumer must wait for late-arriving data.
    """
    return compute_daily_delivery_lag(topic_messages(spark, data_dir))
