"""Structured Streaming version of the cleaning job."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from specsift.functions.expressions import first_match
from specsift.plans.cleaner import Cleaner
from specsift.plans.listings import load_cleaner
from specsift.plans.outcomes import ACCEPTED
from specsift.plans.outputs import Outputs, destination, publish_envelopes
from specsift.rules.record_types import CORE_SPECS, DISPLAY, DRIVE
from specsift.sources.endpoints import Endpoint, Folder
from specsift.sources.storage import join_path
from specsift.streaming.replay import Replay
from specsift.streaming.runner import StreamJob


@dataclass(frozen=True)
class TopicFlow:
    """The input stream, cleaner and accepted sink for one topic of a multi-topic job."""

    messages: DataFrame
    cleaner: Cleaner
    accepted: Endpoint


def start_cleaning(
    messages: DataFrame, job: StreamJob, cleaner: Cleaner, outputs: Outputs
) -> StreamingQuery:
    """Start a query that cleans messages and routes them to the accepted or rejected sink.

    Delivery is exactly-once for folders and at-least-once for topics. Outcomes are logged for
    each micro-batch.
    """
    return job.start(cleaner.envelopes(messages), outputs.publish)


def start_cleaning_topics(
    flows: Mapping[str, TopicFlow], job: StreamJob, rejected_sink: Endpoint
) -> StreamingQuery:
    """Clean multiple streams in one job. Rejects share a sink and are tagged with ``topic``."""
    envelope_dfs = (
        flow.cleaner.envelopes(flow.messages).withColumn("topic", lit(topic))
        for topic, flow in flows.items()
    )
    route = first_match(
        ((col("topic") == topic, i) for i, topic in enumerate(flows)), lit(0)
    )
    sinks = [*(flow.accepted for flow in flows.values()), rejected_sink]

    def publish_batch(batch_df: DataFrame, batch_name: str) -> None:
        publish_envelopes(batch_df, route, sinks, batch_name)

    return job.start(reduce(DataFrame.unionByName, envelope_dfs), publish_batch)


def clean_listings_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the display feed as a stream, writing to the accepted and rejected sinks.

    Returns all messages read back from the sinks, with selected fields populated for accepted ones.
    """
    replay = Replay(spark, data_dir, output_dir, "clean_listings")
    replay.run(_start_cleaning_to_dir)
    published_df = Outputs.below(replay.output_dir).read(spark)
    fields = ("brand", *CORE_SPECS, "hdmi", "height_adjustment")
    return replay.cleaner.unpack(published_df, fields).select(
        "record_id",
        destination().alias("destination"),
        col("listing_key").alias("out_key"),
        isnotnull("payload").alias("has_payload"),
        *(
            when(col("outcome") == ACCEPTED, col(column)).alias(column)
            for column in fields
        ),
    )


def clean_listings_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the feed with a restart midway, then restart again with no new input.

    Returns each message's destination and its number of ``copies`` in the sinks, which is one if
    the job resumed correctly from its checkpoint.
    """
    replay = Replay(spark, data_dir, output_dir, "clean_listings_restart")
    replay.run_in_portions(_start_cleaning_to_dir)
    replay.resume(_start_cleaning_to_dir)
    return (
        Outputs.below(replay.output_dir)
        .read(spark)
        .groupBy("record_id")
        .agg(
            F.min(destination()).alias("destination"),
            F.min("listing_key").alias("out_key"),
            count("*").alias("copies"),
        )
    )


def clean_mixed_topics_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the display and drive feeds in one streaming job, each with its own profile.

    The job is restarted halfway through both feeds. Returns all messages from both feeds, read
    back from the sinks.
    """
    replay = Replay(spark, data_dir, output_dir, "clean_mixed_topics")
    tables = {DISPLAY.name: "raw_listings", DRIVE.name: "raw_drives"}
    drive_cleaner = load_cleaner(spark, data_dir, record_type=DRIVE)
    cleaners = {DISPLAY.name: replay.cleaner, DRIVE.name: drive_cleaner}
    accepted_sinks = {
        topic: Folder(join_path(replay.output_dir, f"accepted_{topic}"))
        for topic in tables
    }
    rejected_sink = Folder(join_path(replay.output_dir, "rejected"))

    def start_query(*_) -> StreamingQuery:
        flows = {
            topic: TopicFlow(replay.feed(table), cleaners[topic], accepted_sinks[topic])
            for topic, table in tables.items()
        }
        return start_cleaning_topics(flows, replay.job, rejected_sink)

    def read_topic_output(topic: str) -> DataFrame:
        published_df = Outputs(accepted_sinks[topic], rejected_sink).read(
            spark, "topic string"
        )
        fields = ("brand", "model_number")
        unpacked_df = cleaners[topic].unpack(
            published_df.filter(col("topic") == topic), fields
        )
        return unpacked_df.select(
            "topic", "record_id", "outcome", "listing_key", *fields
        )

    replay.run_in_portions(start_query, tables=tuple(tables.values()))
    return reduce(DataFrame.unionByName, map(read_topic_output, tables))


def _start_cleaning_to_dir(
    messages: DataFrame, job: StreamJob, cleaner: Cleaner, output_dir: str
) -> StreamingQuery:
    return start_cleaning(messages, job, cleaner, Outputs.below(output_dir))
