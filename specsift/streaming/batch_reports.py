"""A streaming job that cleans messages and reports outcome counts for every micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from specsift.plans.cleaner import Cleaner
from specsift.plans.outcomes import OUTCOMES
from specsift.plans.outputs import Outputs, OutcomeStats
from specsift.sources.endpoints import Folder
from specsift.sources.storage import join_path
from specsift.streaming.replay import Replay
from specsift.streaming.runner import StreamJob

REPORT_SCHEMA = (
    "outcome string, messages bigint, first_record_id bigint, last_record_id bigint"
)


def start_reporting(
    messages: DataFrame, job: StreamJob, cleaner: Cleaner, output_dir: str
) -> StreamingQuery:
    """Clean messages into ``accepted`` and ``rejected``, with batch counts in ``batch_reports``.

    Counts are collected while the batch is published. A retried batch keeps its original report.
    """
    outputs = Outputs.below(output_dir)
    reports = Folder(join_path(output_dir, "batch_reports"))

    def publish_and_report(batch_df: DataFrame, batch: str) -> None:
        reports.write(
            _stats_to_df(batch_df.sparkSession, outputs.publish(batch_df, batch)), batch
        )

    return job.start(cleaner.envelopes(messages), publish_and_report)


def stream_batch_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay and clean the feed across a query restart, reporting outcome counts for each batch.

    Returns the reports aggregated by outcome: the message count, the record ID range, and the
    number of batches in which the outcome occurred.
    """
    replay = Replay(spark, data_dir, output_dir, "batch_reports")
    replay.run_in_portions(start_reporting)
    reports_df = Folder(join_path(replay.output_dir, "batch_reports")).read_written(
        spark, REPORT_SCHEMA
    )
    zero_counts_df = _stats_to_df(
        spark, [OutcomeStats(outcome, 0, None, None) for outcome in OUTCOMES]
    )
    return (
        reports_df.unionByName(zero_counts_df)
        .groupBy("outcome")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_record_id").alias("first_record_id"),
            F.max("last_record_id").alias("last_record_id"),
            count_if(col("messages") > 0).alias("batches"),
        )
    )


def _stats_to_df(spark: SparkSession, stats: list[OutcomeStats]) -> DataFrame:
    structs = (
        struct(*map(lit, stat)).cast(f"struct<{REPORT_SCHEMA}>") for stat in stats
    )
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))
