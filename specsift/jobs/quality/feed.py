"""Feed monitoring: outcomes, late arrivals, duplicate URLs, stale listings and review samples."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    least,
    lit,
    md5,
    min_by,
    struct,
    try_divide,
)

from specsift.functions.times import utc_date, interval, seconds_between
from specsift.functions.urls import normalize_url, extract_host
from specsift.operators.ordered import with_blocks, with_preceding_aggregates
from specsift.operators.skew import get_top_n_per_group
from specsift.plans import outcomes
from specsift.plans.listings import accepted_listings, cleaned_listings
from specsift.sources.storage import materialize
from specsift.sources.tables import read_table


def outcomes_by_shop_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted messages and rejections by reason for each shop and day.

    Messages without a usable URL are grouped under an empty shop name.
    """
    counts = (
        count_if(col("outcome") == name).alias(name) for name in outcomes.OUTCOMES
    )
    return (
        _outcomes_with_shop(spark, data_dir)
        .groupBy("shop", utc_date(col("sent_at")).alias("day"))
        .agg(count("*").alias("messages"), *counts)
        .withColumn(
            "reject_rate", (col("messages") - col("accepted")) / col("messages")
        )
    )


def review_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 10
) -> DataFrame:
    """Draw a deterministic sample of messages for manual review, stratified by shop and outcome.

    ``weight`` is the number of messages that each sampled message represents.
    """
    messages = _outcomes_with_shop(spark, data_dir).select(
        "record_id", "shop", "outcome"
    )
    hash_order = [md5(col("record_id").cast("string")), "record_id"]
    sample = get_top_n_per_group(
        materialize(messages),
        ["shop", "outcome"],
        hash_order,
        per_stratum,
        size_as="stratum_size",
    )
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return sample.select(
        *messages.columns, "place", "stratum_size", weight.alias("weight")
    )


def late_messages(
    spark: SparkSession, data_dir: str, tolerance: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find late-arriving messages, to help consumers choose a watermark delay.

    A message is late if its ``sent_at`` is more than ``tolerance`` behind the maximum of all
    earlier arrivals. The feed is scanned in blocks; only the per-block maxima go to a single task.
    """
    messages = read_table(spark, data_dir, "raw_listings").select(
        "record_id", "msg_key", "sent_at"
    )
    sent_at = col("sent_at")
    running_max = col("newest_before")
    blocks = with_blocks(messages, [], col("record_id"))
    return (
        with_preceding_aggregates(
            blocks, [], ["record_id"], newest_before=(F.max, sent_at)
        )
        .filter(running_max - sent_at > interval(tolerance))
        .select(
            *messages.columns,
            running_max,
            seconds_between(sent_at, running_max).alias("late_seconds")
        )
    )


def url_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages with multiple listing keys whose URLs normalize to the same address.

    ``main_key`` is the key with the most messages, which the others could be merged into.
    """
    by_count_desc = struct(-col("messages"), "listing_key")
    return (
        accepted_listings(spark, data_dir, "url")
        .filter(col("url").contains("://"))
        .groupBy("url", "listing_key")
        .agg(count("*").alias("messages"))
        .groupBy(normalize_url(col("url")).alias("address"))
        .agg(
            count_distinct("listing_key").alias("distinct_keys"),
            F.sum("messages").alias("messages"),
            min_by("listing_key", by_count_desc).alias("main_key"),
        )
        .filter(col("distinct_keys") > 1)
    )


def stale_listings(
    spark: SparkSession, data_dir: str, min_scrape_days: int = 3, min_missed: int = 3
) -> DataFrame:
    """Find regularly scraped pages that stopped appearing in the feed and were probably removed.

    The store never deletes rows, so these are candidates for cleanup. A page's scrape interval is
    the mean number of days between the dates on which it was accepted. It is stale if its last
    scrape is at least ``min_missed`` intervals older than the latest scrape in the feed.
    """
    day = utc_date(col("sent_at"))
    pages = materialize(
        accepted_listings(spark, data_dir, "url")
        .groupBy("listing_key", extract_host(col("url")).alias("shop"))
        .agg(
            count_distinct(day).alias("scrape_days"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )
    latest_feed_date = lit(pages.agg(F.max("last_day")).first()[0])
    span_days = datediff("last_day", "first_day")
    num_intervals = col("scrape_days") - 1
    return (
        pages.filter(col("scrape_days") >= min_scrape_days)
        .withColumn("usual_gap_days", try_divide(span_days, num_intervals))
        .withColumn("silent_days", datediff(latest_feed_date, "last_day"))
        .filter(col("silent_days") * num_intervals >= min_missed * span_days)
    )


def _outcomes_with_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = cleaned_listings(spark, data_dir, raw_texts={"raw_url": "URL"})
    return cleaned.withColumn("shop", extract_host(col("raw_url")))
