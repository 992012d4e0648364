"""Match each rejected message to the next accepted scrape of the same listing.

A stream-stream join would pair every reject for a hot key with every accepted scrape in the time
range, and drop data that arrives after the watermark. Instead, each micro-batch is added to a
scrape log and its listings are scanned in reverse time order. The log is partitioned by listing and
period, so a batch reads only the relevant partitions and writes only the recoveries that changed.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from specsift.functions.times import interval, seconds_since_epoch, seconds_between
from specsift.operators.ordered import with_blocks, with_preceding_aggregates
from specsift.operators.skew import skew_aware_lookup
from specsift.plans.cleaner import Cleaner
from specsift.plans.outcomes import ACCEPTED, LATE_REJECTS
from specsift.plans.outputs import cached
from specsift.sources.keyed_table import KeyedTable
from specsift.sources.storage import join_path
from specsift.streaming.replay import Replay
from specsift.streaming.runner import StreamJob

MAX_RECOVERY_DELAY = timedelta(days=3)

_PAGE_KEY = ["listing_key"]
_PAGE_TIME_KEY = ["listing_key", "sent_at"]


def recoveries_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the ``recoveries`` table: one row per reject, with its earliest known recovery."""
    schema = (
        "record_id bigint, listing_key string, reject_reason string, sent_at timestamp_ntz, "
        "recovery_record_id bigint, recovered_at timestamp_ntz"
    )
    precedence = struct(
        col("sent_at") - col("recovered_at"), bitwise_not("recovery_record_id")
    )
    return KeyedTable(
        spark, join_path(output_dir, "recoveries"), schema, ["record_id"], precedence
    )


def scrape_log_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return ``scrape_log``: accepted messages and final-check rejects, by listing and period."""
    schema = "record_id bigint, sent_at timestamp_ntz, listing_key string, outcome string, period bigint"
    path = join_path(output_dir, "scrape_log")
    keys = [*_PAGE_KEY, "record_id"]
    return KeyedTable(
        spark, path, schema, keys, "sent_at", bucket_by=_PAGE_KEY, period="period"
    )


def find_changed_recoveries(scrapes_df: DataFrame) -> DataFrame:
    """Return rejects with their listing's next accepted scrape, where either has ``is_new`` set."""
    accepted_record = when(col("outcome") == ACCEPTED, struct("record_id", "is_new"))
    sort_key = -seconds_since_epoch(col("sent_at"))
    by_timestamp_df = (
        with_blocks(scrapes_df, _PAGE_KEY, sort_key)
        .groupBy(*_PAGE_TIME_KEY, "_block")
        .agg(F.min(accepted_record).alias("accepted"))
    )
    candidate = when(isnotnull("accepted"), struct("sent_at", "accepted"))
    next_accepted_df = (
        with_preceding_aggregates(
            by_timestamp_df, _PAGE_KEY, [desc("sent_at")], next=(F.min, candidate)
        )
        .filter(col("next.sent_at") - col("sent_at") <= interval(MAX_RECOVERY_DELAY))
        .select(*_PAGE_TIME_KEY, "next")
    )
    rejects_df = skew_aware_lookup(
        scrapes_df.filter(col("outcome") != ACCEPTED),
        next_accepted_df,
        _PAGE_TIME_KEY,
        "left",
    )
    return rejects_df.filter(col("is_new") | col("next.accepted.is_new")).select(
        "record_id",
        "listing_key",
        col("outcome").alias("reject_reason"),
        "sent_at",
        col("next.accepted.record_id").alias("recovery_record_id"),
        col("next.sent_at").alias("recovered_at"),
    )


def start_reject_recovery(
    messages: DataFrame, job: StreamJob, cleaner: Cleaner, output_dir: str
) -> StreamingQuery:
    """Start a query that upserts recoveries for final-check rejects, in any arrival order."""
    period = floor(
        seconds_since_epoch(col("sent_at")) / MAX_RECOVERY_DELAY.total_seconds()
    )
    scrapes_df = (
        cleaner.table(messages, columns=())
        .filter(col("outcome").isin(ACCEPTED, *LATE_REJECTS))
        .select(
            "record_id", "sent_at", "listing_key", "outcome", period.alias("period")
        )
    )
    scrape_log = scrape_log_table(messages.sparkSession, output_dir)
    recoveries = recoveries_table(messages.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        # Update the log last, so a retried batch that is already logged has been fully processed.
        with cached(batch_df):
            history_df = _read_relevant_scrapes(scrape_log, batch_df).withColumn(
                "is_new", lit(False)
            )
            with cached(
                batch_df.withColumn("is_new", lit(True)).unionByName(history_df)
            ) as affected_df:
                recoveries.merge(find_changed_recoveries(affected_df))
            scrape_log.merge(batch_df)

    return job.start(scrapes_df, process_batch)


def stream_reject_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Distinguish transient scrape failures from persistent ones.

    Returns each message rejected by the final check, with its listing's next accepted scrape within
    72 hours and the time to recovery, or nulls if there is none.
    """
    replay = Replay(spark, data_dir, output_dir, "reject_recovery")
    replay.run(start_reject_recovery)
    table = recoveries_table(spark, replay.output_dir)
    wait_seconds = seconds_between(col("sent_at"), col("recovered_at"))
    return (
        table.read()
        .withColumn("wait_seconds", wait_seconds)
        .drop("sent_at", "recovered_at")
    )


def _read_relevant_scrapes(scrape_log: KeyedTable, batch_df: DataFrame) -> DataFrame:
    """Read logged scrapes for the batch's listings in the same and relevant adjacent periods.

    Accepted scrapes need the previous period to find rejects; rejects need the next period.
    """
    adjacent_period = col("period") + when(col("outcome") == ACCEPTED, -1).otherwise(1)
    keys_df = batch_df.select(
        *_PAGE_KEY, explode(array("period", adjacent_period)).alias("period")
    )
    return skew_aware_lookup(
        scrape_log.stored_near(keys_df), keys_df.distinct(), keys_df.columns
    )
