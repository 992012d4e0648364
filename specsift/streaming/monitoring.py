"""Streaming metrics for reject rates and crawl activity.

Neither query sets a watermark, because all late data must be counted. State is aggregated by time
window, so it grows with the time range covered rather than with message volume.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, window
from pyspark.sql.streaming import StreamingQuery

from specsift.functions.times import interval
from specsift.functions.urls import extract_host
from specsift.plans.cleaner import Cleaner
from specsift.plans.outcomes import ACCEPTED
from specsift.sources.keyed_table import KeyedTable
from specsift.sources.storage import join_path
from specsift.streaming.replay import Replay
from specsift.streaming.runner import StreamJob

_ALERT_MIN_MESSAGES = 20
_ALERT_REJECT_RATE = 0.25
_SESSION_GAP = timedelta(minutes=30)


def outcome_windows_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the ``outcome_windows`` table. Counts only increase, so upserts keep the highest."""
    schema = (
        "window_start timestamp_ntz, messages bigint, rejected bigint, reject_rate double, "
        "is_alert boolean"
    )
    path = join_path(output_dir, "outcome_windows")
    return KeyedTable(spark, path, schema, keys=["window_start"], precedence="messages")


def start_outcome_windows(
    messages: DataFrame, job: StreamJob, cleaner: Cleaner, output_dir: str
) -> StreamingQuery:
    """Start a query that upserts reject rates for six-hour windows sliding by one hour."""
    is_alert = (col("messages") >= _ALERT_MIN_MESSAGES) & (
        col("reject_rate") > _ALERT_REJECT_RATE
    )
    metrics_df = (
        cleaner.table(messages, columns=())
        .groupBy(window("sent_at", "6 hours", "1 hour"))
        .agg(
            count("*").alias("messages"),
            count_if(col("outcome") != ACCEPTED).alias("rejected"),
        )
        .select(col("window.start").alias("window_start"), "messages", "rejected")
        .withColumn("reject_rate", col("rejected") / col("messages"))
        .withColumn("is_alert", is_alert)
    )
    table = outcome_windows_table(messages.sparkSession, output_dir)
    return job.start(
        metrics_df, lambda batch_df, _: table.merge(batch_df), mode="update"
    )


def stream_outcome_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor reject rates in sliding windows, flagging rates above 25% given enough messages."""
    replay = Replay(spark, data_dir, output_dir, "outcome_windows")
    replay.run(start_outcome_windows)
    return outcome_windows_table(spark, replay.output_dir).read()


def crawl_activity_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the ``crawl_activity`` table of message counts per shop and 30-minute window."""
    schema = (
        "shop string, slot timestamp_ntz, first_sent timestamp_ntz, last_sent timestamp_ntz, "
        "messages bigint, accepted bigint"
    )
    path = join_path(output_dir, "crawl_activity")
    return KeyedTable(spark, path, schema, keys=["shop", "slot"], precedence="messages")


def start_crawl_activity(
    messages: DataFrame, job: StreamJob, cleaner: Cleaner, output_dir: str
) -> StreamingQuery:
    """Aggregate shop activity into tumbling windows for :func:`sessionize_crawl_activity`.

    A session window would shuffle all messages from a high-volume shop to one task. Each tumbling
    window is as long as the session gap, so it never spans two sessions and can be partially
    aggregated in any task.
    """
    tumbling_window = window("sent_at", f"{_SESSION_GAP.seconds} seconds")
    activity_df = (
        cleaner.table(messages, columns=(), raw_texts={"raw_url": "URL"})
        .withColumn("shop", extract_host(col("raw_url")))
        .filter(col("shop") != "")
        .groupBy("shop", tumbling_window)
        .agg(
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
            count("*").alias("messages"),
            count_if(col("outcome") == ACCEPTED).alias("accepted"),
        )
        .withColumn("slot", col("window.start"))
        .drop("window")
    )
    table = crawl_activity_table(messages.sparkSession, output_dir)
    return job.start(
        activity_df, lambda batch_df, _: table.merge(batch_df), mode="update"
    )


def sessionize_crawl_activity(activity_df: DataFrame) -> DataFrame:
    """Merge each shop's activity windows into sessions, splitting on gaps over 30 minutes."""
    shop_window = Window.partitionBy("shop").orderBy("slot")
    gap = col("first_sent") - lag("last_sent").over(shop_window)
    return (
        activity_df.withColumn("is_break", gap > interval(_SESSION_GAP))
        .withColumn("run", count_if("is_break").over(shop_window))
        .groupBy("shop", "run")
        .agg(
            F.min("first_sent").alias("run_start"),
            F.max("last_sent").alias("run_end"),
            F.sum("messages").alias("messages"),
            F.sum("accepted").alias("accepted"),
        )
        .drop("run")
    )


def stream_crawl_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each shop's messages into crawl sessions, with total and accepted message counts."""
    replay = Replay(spark, data_dir, output_dir, "crawl_activity")
    replay.run(start_crawl_activity)
    return sessionize_crawl_activity(
        crawl_activity_table(spark, replay.output_dir).read()
    )
