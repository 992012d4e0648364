"""Replay historical messages through a streaming job to backfill or test its outputs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from specsift.functions.expressions import first_match
from specsift.plans.cleaner import Cleaner
from specsift.plans.listings import load_cleaner
from specsift.sources import storage
from specsift.sources.endpoints import Folder, get_default_batch_bytes, write_routes
from specsift.sources.storage import ManagedFolder, join_path
from specsift.sources.tables import (
    read_table,
    table_path,
    repartition_to_cores,
    estimate_partition_count,
)
from specsift.streaming.runner import StreamJob

# Starts a query given a message stream, a job, a cleaner and an output directory.
StreamStarter = Callable[[DataFrame, StreamJob, Cleaner, str], StreamingQuery]

_LISTINGS_TABLE = "raw_listings"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


class Replay:
    """Replays a data directory's message tables through one streaming job in bounded batches.

    Checkpoints are stored alongside the outputs, so a second replay into the same directory
    processes only new messages.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None, name: str
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = storage.resolve_output_folder(spark, output_dir)
        settings = {
            _SHUFFLE_PARTITIONS_CONF: str(
                estimate_partition_count(spark, data_dir, _LISTINGS_TABLE)
            )
        }
        self.job = StreamJob(
            name, join_path(self.output_dir, "checkpoints"), settings=settings
        )
        self.cleaner = load_cleaner(spark, data_dir)

    def run(self, start_query: StreamStarter) -> None:
        """Run the job over the raw listing files, in no particular order."""
        source = Folder(table_path(self.data_dir, _LISTINGS_TABLE))
        num_partitions = source.read(self.spark).rdd.getNumPartitions()
        messages = repartition_to_cores(source.stream(self.spark), num_partitions)
        start_query(
            messages, self.job, self.cleaner, self.output_dir
        ).awaitTermination()

    def run_in_portions(
        self,
        start_query: StreamStarter,
        portions: int = 2,
        tables: tuple[str, ...] = (_LISTINGS_TABLE,),
    ) -> None:
        """Replay messages through :meth:`feed` in arrival order, chunked by ``record_id`` range.

        Uses at least ``portions`` chunks, none much larger than a micro-batch. Each chunk is added
        while the job is stopped, and the job is then resumed.
        """
        for _ in zip_longest(*(self._deliveries(table, portions) for table in tables)):
            self.resume(start_query)

    def resume(self, start_query: StreamStarter) -> None:
        """Start the job on the listings feed and block until all available data is processed."""
        start_query(
            self.feed(), self.job, self.cleaner, self.output_dir
        ).awaitTermination()

    def feed(self, table: str = _LISTINGS_TABLE) -> DataFrame:
        """Stream a table's chunks, one per micro-batch because a chunk's files are unordered."""
        read_options = {"maxFilesPerTrigger": str(2**31 - 1)}
        return Folder(self._feed_path(table), read_options).stream(self.spark)

    def _feed_path(self, table: str) -> str:
        return join_path(self.output_dir, "feeds", self.job.name, table)

    def _deliveries(self, table: str, portions: int) -> Iterator[None]:
        """Add one chunk to the feed before each yield, and release its files afterwards.

        Each chunk's folder is named after its maximum ID and is retained to track progress.
        """
        spark = self.spark
        feed_path = self._feed_path(table)
        record_id = col("record_id")
        storage.make_folder(spark, feed_path)
        pending_df = read_table(spark, self.data_dir, table)
        if delivered_bounds := [
            int(name) for name in storage.list_names(spark, feed_path)
        ]:
            # An interrupted replay may have left an unprocessed chunk in the feed.
            yield
            pending_df = pending_df.filter(record_id > max(delivered_bounds))
        size_bytes = storage.get_size_bytes(spark, table_path(self.data_dir, table))
        bounds = _cuts(
            pending_df,
            max(portions, math.ceil(size_bytes / get_default_batch_bytes(spark))),
        )
        chunk_index = first_match(
            ((record_id <= bound, i) for i, bound in enumerate(bounds)), lit(0)
        )
        with storage.staging_folder(spark, self.output_dir) as staging_dir:
            chunk_paths = write_routes(
                repartition_to_cores(pending_df), chunk_index, len(bounds), staging_dir
            )
            for bound, chunk_path in zip(bounds, chunk_paths):
                chunk_folder = ManagedFolder(
                    spark, join_path(feed_path, str(bound)), "portion"
                )
                storage.move(spark, chunk_path, chunk_folder.path)
                yield
                chunk_folder.release()


def _cuts(messages: DataFrame, portions: int) -> list[int]:
    """Return inclusive upper ID bounds for up to ``portions`` chunks of roughly equal size."""
    fractions = [i / portions for i in range(1, portions + 1)]
    record_id = col("record_id")
    quantiles, max_id = messages.agg(
        percentile_approx(record_id, fractions), F.max(record_id)
    ).first()
    return (
        []
        if max_id is None
        else sorted({*(min(bound, max_id) for bound in quantiles[:-1]), max_id})
    )
