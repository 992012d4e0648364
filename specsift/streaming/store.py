"""Streaming upserts into the listing store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from specsift.plans.cleaner import Cleaner
from specsift.plans.listings import filter_accepted
from specsift.plans.outputs import cached, select_rejected
from specsift.plans.store import (
    STORE_SUMMARY_COLUMNS,
    to_store_rows,
    get_listing_store,
    seed_listing_store,
)
from specsift.sources.endpoints import Folder
from specsift.sources.storage import join_path
from specsift.streaming.replay import Replay
from specsift.streaming.runner import StreamJob


def start_store_updates(
    messages: DataFrame, job: StreamJob, cleaner: Cleaner, output_dir: str
) -> StreamingQuery:
    """Upsert each batch's accepted messages into the listing store; write rejects to ``rejected``.

    The latest scrape of a listing takes precedence, so retried or out-of-order batches are safe.
    """
    store = get_listing_store(messages.sparkSession, output_dir)
    rejected_sink = Folder(join_path(output_dir, "rejected"))

    def upsert_batch(envelopes_df: DataFrame, batch_name: str) -> None:
        with cached(envelopes_df):
            rejected_sink.write(select_rejected(envelopes_df), batch_name)
            store.merge(to_store_rows(filter_accepted(cleaner.unpack(envelopes_df))))

    return job.start(cleaner.envelopes(messages), upsert_batch)


def upsert_listing_store_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally upsert the feed into a copy of ``stored_listings``, across restarts.

    Returns the summary columns for every key in the merged table.
    """
    replay = Replay(spark, data_dir, output_dir, "store_updates")
    store = seed_listing_store(spark, data_dir, replay.output_dir)
    replay.run_in_portions(start_store_updates, portions=3)
    return store.read(columns=STORE_SUMMARY_COLUMNS)
