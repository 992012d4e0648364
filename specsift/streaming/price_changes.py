"""Streaming price change detection.

A message is *fresh* if its scrape time is later than that of all prior messages for its listing,
so the previous fresh message is the latest scrape so far. This running maximum can be computed in
blocks, whereas a per-key stateful function would process all messages for a hot key in one task.
The maximum is persisted in a table between micro-batches, and each batch reads only the buckets
that contain its keys.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bitwise_not, col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from specsift.functions.values import AMOUNT_TYPE, amount, parse_epoch_seconds
from specsift.operators.ordered import with_blocks, with_preceding_aggregates
from specsift.plans.cleaner import Cleaner
from specsift.plans.listings import filter_accepted
from specsift.plans.outputs import cached
from specsift.sources.endpoints import Folder, arrival
from specsift.sources.keyed_table import KeyedTable
from specsift.sources.storage import join_path
from specsift.streaming.replay import Replay
from specsift.streaming.runner import StreamJob

CHANGE_SCHEMA = (
    "record_id bigint, listing_key string, previous_record_id bigint, "
    f"old_amount {AMOUNT_TYPE}, new_amount {AMOUNT_TYPE}, direction string"
)

_PAGE_KEY = ["listing_key"]


def last_prices_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the ``last_prices`` table, which holds the latest fresh message per listing."""
    schema = (
        "listing_key string, arrival bigint, record_id bigint, found_at bigint, "
        f"amount {AMOUNT_TYPE}"
    )
    return KeyedTable(
        spark, join_path(output_dir, "last_prices"), schema, _PAGE_KEY, _freshness()
    )


def price_changes(prices_df: DataFrame, last_prices_df: DataFrame) -> DataFrame:
    """Return the price changes in a batch, given each listing's last price before the batch."""
    blocks_df = with_blocks(prices_df, _PAGE_KEY, col("arrival"))
    # Seed each block of a listing with the stored price, which sorts before the batch rows.
    seed_df = (
        blocks_df.select(*_PAGE_KEY, "_block")
        .distinct()
        .join(last_prices_df, _PAGE_KEY)
    )
    combined_df = blocks_df.withColumn("is_new", lit(True)).unionByName(
        seed_df, allowMissingColumns=True
    )
    order_by = ["is_new", "arrival", "record_id"]
    with_previous_df = with_preceding_aggregates(
        combined_df, _PAGE_KEY, order_by, last=(F.max, _freshness())
    )
    old_amount = col("last.amount")
    new_amount = col("amount")
    is_fresh = col("is_new") & (col("found_at") > col("last.found_at"))
    return with_previous_df.filter(is_fresh & (new_amount != old_amount)).select(
        "record_id",
        "listing_key",
        col("last.record_id").alias("previous_record_id"),
        old_amount.alias("old_amount"),
        new_amount.alias("new_amount"),
        when(new_amount > old_amount, "up").otherwise("down").alias("direction"),
    )


def start_price_changes(
    messages: DataFrame, job: StreamJob, cleaner: Cleaner, output_dir: str
) -> StreamingQuery:
    """Append an event to ``price_changes`` whenever a fresh message changes a listing's price."""
    prices_df = (
        filter_accepted(cleaner.table(messages, ["found_time", "price"]))
        .select(
            "listing_key",
            arrival(messages),
            "record_id",
            parse_epoch_seconds(col("found_time")).alias("found_at"),
            amount(col("price")).alias("amount"),
        )
        .dropna()
    )
    sink = Folder(join_path(output_dir, "price_changes"))
    last_prices = last_prices_table(messages.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        # Write events first: once prices are upserted, a retried batch would detect no changes.
        with cached(batch_df):
            sink.write(
                price_changes(batch_df, last_prices.read(matching=batch_df)), batch_name
            )
            last_prices.merge(batch_df)

    return job.start(prices_df, process_batch)


def stream_price_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an event whenever a listing's price changes, ignoring stale and duplicate scrapes.

    Returns the events written to the ``price_changes`` folder.
    """
    replay = Replay(spark, data_dir, output_dir, "price_changes")
    replay.run_in_portions(start_price_changes)
    sink = Folder(join_path(replay.output_dir, "price_changes"))
    return sink.read_written(spark, CHANGE_SCHEMA)


def _freshness() -> Column:
    """Build a sort key on scrape time. On ties, the earliest arrival ranks highest."""
    tiebreaker = array(bitwise_not("arrival"), bitwise_not("record_id")).alias(
        "earliness"
    )
    return struct("found_at", tiebreaker, "record_id", "amount")
