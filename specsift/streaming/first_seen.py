"""Streaming deduplication: emit only the first occurrence of each payload or listing.

State never expires, so both queries store it on disk, with one row per payload or listing. They
aggregate instead of using ``dropDuplicates``, since aggregation selects the earliest message and
reduces hot keys before the shuffle.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    every,
    isnotnull,
    isnull,
    md5,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from specsift.plans.cleaner import Cleaner
from specsift.plans.listings import filter_accepted
from specsift.plans.outputs import cached
from specsift.sources.endpoints import Folder, arrival
from specsift.sources.storage import join_path
from specsift.sources.tables import MESSAGE_SCHEMA, table_path
from specsift.streaming.replay import Replay
from specsift.streaming.runner import StreamJob

PASSED_SCHEMA = f"{MESSAGE_SCHEMA}, payload_md5 string, outcome string"
ANNOUNCEMENT_SCHEMA = (
    "listing_key string, record_id bigint, sent_at timestamp_ntz, url string, brand string, "
    "price string"
)


def start_deduplication(
    messages: DataFrame, job: StreamJob, cleaner: Cleaner, output_dir: str
) -> StreamingQuery:
    """Append one message per distinct payload, with its outcome, to the ``passed`` folder.

    Only hashes and IDs go through the state store. Full messages bypass it and are semi-joined
    in each micro-batch against the IDs it reports as new.
    """
    non_null_df = messages.filter(isnotnull("payload"))
    first_seen_df = (
        _with_batch_time(non_null_df)
        .groupBy(unhex(sha2("payload", 256)).alias("digest"))
        .agg(
            F.min("record_id").alias("record_id"),
            _is_from_single_batch().alias("is_new"),
        )
        .filter("is_new")
        .select("record_id")
    )
    sink = Folder(join_path(output_dir, "passed"))

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df):
            new_ids_df = batch_df.filter(isnull("payload")).select("record_id")
            deduped_df = batch_df.filter(isnotnull("payload")).join(
                new_ids_df, "record_id", "left_semi"
            )
            hashed_df = deduped_df.withColumn("payload_md5", md5("payload"))
            sink.write(
                cleaner.table(hashed_df, columns=()).drop("listing_key"), batch_name
            )

    combined_df = non_null_df.unionByName(first_seen_df, allowMissingColumns=True)
    return job.with_state_on_disk().start(combined_df, write_batch, mode="update")


def stream_drop_resent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the scrapers' at-least-once feed by payload, including across restarts.

    Returns the messages written to the ``passed`` folder.
    """
    replay = Replay(spark, data_dir, output_dir, "drop_resent")
    replay.run_in_portions(start_deduplication)
    sink = Folder(join_path(replay.output_dir, "passed"))
    return sink.read_written(spark, PASSED_SCHEMA).select(
        "payload_md5", "record_id", "outcome"
    )


def start_new_listing_announcements(
    messages: DataFrame,
    job: StreamJob,
    cleaner: Cleaner,
    output_dir: str,
    known_path: str | None = None,
) -> StreamingQuery:
    """Append the first accepted message for each new listing to the ``new_listings`` folder.

    ``known_path`` is a Parquet table of ``listing_key`` values to exclude. They seed the state in
    the first micro-batch, so later batches do not need to reread the table.
    """
    fields = ("url", "brand", "price")
    message_struct = struct(arrival(messages), "record_id", "sent_at", *fields)
    listings_df = filter_accepted(cleaner.table(messages, fields)).select(
        "listing_key", message_struct.alias("message")
    )
    if known_path:
        known_keys_df = Folder(known_path).stream(
            messages.sparkSession, "listing_key string"
        )
        listings_df = listings_df.unionByName(known_keys_df, allowMissingColumns=True)
    is_new = every(isnotnull("message")) & _is_from_single_batch()
    first_seen_df = (
        _with_batch_time(listings_df)
        .groupBy("listing_key")
        .agg(F.min("message").alias("first"), is_new.alias("is_new"))
        .filter("is_new")
        .select("listing_key", "first.*")
        .drop("arrival")
    )
    sink = Folder(join_path(output_dir, "new_listings"))
    return job.with_state_on_disk().start(first_seen_df, sink.write, mode="update")


def stream_new_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an event when a listing is first accepted, unless it is in ``stored_listings``.

    Returns the events written to the ``new_listings`` folder.
    """
    replay = Replay(spark, data_dir, output_dir, "new_listings")
    stored_path = table_path(data_dir, "stored_listings")
    replay.run_in_portions(
        partial(start_new_listing_announcements, known_path=stored_path)
    )
    sink = Folder(join_path(replay.output_dir, "new_listings"))
    return sink.read_written(spark, ANNOUNCEMENT_SCHEMA)


def _with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp, which stays the same when a batch is retried."""
    return stream_df.withColumn("batch_time", current_timestamp())


def _is_from_single_batch() -> Column:
    """Check whether all rows for a key come from one micro-batch, meaning the key is new."""
    return F.min("batch_time") == F.max("batch_time")
