"""Starting, resuming and stopping streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from specsift.sources.storage import join_path

BatchHandler = Callable[[DataFrame, str], object]

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """Configuration for a streaming job. Restarting the same job resumes from its checkpoint.

    Attributes:
        name: Job name, used as the checkpoint subdirectory for its offsets and state.
        checkpoint_dir: A durable directory shared by all executors.
        interval: Trigger interval, such as ``"10 seconds"``. If unset, the job processes all
            available data and stops.
        settings: Spark SQL settings that apply only to this job.
    """

    name: str
    checkpoint_dir: str
    interval: str | None = None
    settings: Mapping[str, str] = field(default_factory=dict)

    def with_state_on_disk(self) -> StreamJob:
        """Return a copy that stores state in RocksDB, off the heap. Existing settings override."""
        return replace(self, settings={**_ROCKSDB_STATE_SETTINGS, **self.settings})

    def start(
        self, stream_df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch and its name.

        Batch names are unique across all jobs and stable across retries. Handlers use them to
        make writes idempotent.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so it changes exactly when batch IDs reset.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, f"{self.name}-{query_id}-{batch_id:010d}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .option("checkpointLocation", join_path(self.checkpoint_dir, self.name))
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        # The query copies the session configuration at startup.
        with _temporary_conf(stream_df.sparkSession, self.settings):
            return writer.start()


def run_until(
    query: StreamingQuery, should_stop: Callable[[], bool], poll_seconds: float = 0.5
) -> None:
    """Wait for the query to terminate, or stop it gracefully once ``should_stop`` returns true.

    The in-flight micro-batch finishes first. Query failures are propagated.
    """
    while not should_stop():
        if query.awaitTermination(poll_seconds):
            return
    last_timestamp = _get_last_progress_timestamp(query)
    while (
        query.status["isTriggerActive"]
        and _get_last_progress_timestamp(query) == last_timestamp
    ):
        if query.awaitTermination(poll_seconds):
            return
    query.stop()


def _get_last_progress_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress.timestamp if progress else None


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
