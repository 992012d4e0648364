"""Message sources and sinks: Parquet folders and Kafka topics."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, shiftleft, struct, unix_micros
from pyspark.sql.types import StructType

from specsift.functions.times import from_epoch_micros, micros_since_epoch
from specsift.sources import storage
from specsift.sources.saved_tables import promote_staged_files
from specsift.sources.storage import join_path
from specsift.sources.tables import MESSAGE_SCHEMA

# Default per-core micro-batch size limits, which source options can override. Remaining input is
# deferred to the next batch.
BATCH_BYTES_PER_CORE = 256 * 2**20
BATCH_MESSAGES_PER_CORE = 500_000

_LOG = logging.getLogger(__name__)
_BATCH_PREFIX = "batch="
_ROUTE_COLUMN = "route"
_PARTITION_BITS = 16
# Column metadata key marking a record_id that reflects arrival order only within a Kafka partition.
_MONOTONIC_PER_PARTITION = "rises_per_partition"
# By default Spark skips new files dated over a week before the latest one, such as restored files.
_UNLIMITED_FILE_AGE = "1000000d"


@dataclass(frozen=True)
class Folder:
    """A file-based alternative to a Kafka topic, readable by any Parquet reader.

    Each batch is stored in a ``batch=<name>`` subfolder, which becomes visible only once complete.
    ``options`` are passed to Spark's file stream source.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, schema: StructType | str = MESSAGE_SCHEMA
    ) -> DataFrame:
        """Read all rows currently in the folder."""
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def read_written(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the folder does not exist yet."""
        path_exists = storage.exists(spark, self.path)
        return (
            self.read(spark, schema)
            if path_exists
            else storage.create_empty_df(spark, schema)
        )

    def stream(
        self, spark: SparkSession, schema: StructType | str = MESSAGE_SCHEMA
    ) -> DataFrame:
        """Stream existing and new files in size-limited micro-batches, regardless of file age."""
        options = {"recursiveFileLookup": True, "maxFileAge": _UNLIMITED_FILE_AGE}
        if "maxfilespertrigger" not in map(str.lower, self.options):
            options["maxBytesPerTrigger"] = get_default_batch_bytes(spark)
        reader = spark.readStream.schema(schema).options(**options)
        return reader.options(**self.options).parquet(self.path)

    def write(self, df: DataFrame, batch: str, replace: bool = False) -> None:
        """Write a batch. Always evaluates ``df``, since a stream only commits state if it does."""
        with storage.staging_folder(df.sparkSession, self.path) as staged:
            df.write.parquet(staged)
            self.take(df.sparkSession, staged, batch, replace)

    def take(
        self, spark: SparkSession, staged: str, batch: str, replace: bool = False
    ) -> None:
        """Commit fully written staged files as a batch. They must be on the same file system.

        An existing batch is overwritten only if ``replace`` is set. A stream that retries a batch
        keeps the existing one, so consumers never see duplicate rows.
        """
        if replace or not storage.exists(
            spark, join_path(self.path, _BATCH_PREFIX + batch)
        ):
            promote_staged_files(spark, staged, self.path, _BATCH_PREFIX + batch)
        else:
            _LOG.warning(
                "%s has the batch %s already, and keeps it as it is", self.path, batch
            )


@dataclass(frozen=True)
class Topic:
    """A Kafka topic of string keys and payloads. Requires Spark's Kafka connector on the classpath.

    Delivery is at-least-once: writes cannot be rolled back, so a batch retried after a failure is
    delivered twice. ``options`` are passed to the connector.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return from_kafka(
            spark.read.format("kafka").options(**self.read_options).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offsets, or resume from the job's checkpoint."""
        max_offsets = BATCH_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", max_offsets
        )
        return from_kafka(reader.options(**self.read_options).load())

    def write(self, df: DataFrame, batch: str, replace: bool = False) -> None:
        """Append a batch, with a ``batch`` header to detect duplicates. ``replace`` is ignored."""
        kafka_df = to_kafka(df.withColumn("batch", lit(batch)))
        kafka_df.write.format("kafka").options(**self.write_options).save()

    @property
    def read_options(self) -> dict[str, str]:
        """Kafka connector options for reading."""
        defaults = {"subscribe": self.name, "startingOffsets": "earliest"}
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    @property
    def write_options(self) -> dict[str, str]:
        """Kafka connector options for writing."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }


Endpoint = Folder | Topic


def endpoint(location: str) -> Endpoint:
    """Parse a location into an endpoint.

    ``kafka://host:port[,host:port]/topic[?option=value]`` is a topic; anything else is a folder.
    """
    if not location.startswith("kafka://"):
        return Folder(location)
    parts = urlsplit(location)
    topic_name = parts.path.strip("/")
    if not (parts.netloc and topic_name):
        raise ValueError(f"expected kafka://servers/topic, got {location!r}")
    return Topic(parts.netloc, topic_name, dict(parse_qsl(parts.query)))


def get_default_batch_bytes(spark: SparkSession) -> int:
    """Return the default micro-batch size limit for a file stream, in bytes."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def publish_by_route(
    df: DataFrame,
    route: Column,
    endpoints: Sequence[Endpoint],
    batch: str,
    replace: bool = False,
) -> None:
    """Publish each row to the endpoint at index ``route``, evaluating ``df`` only once.

    Rows are staged in a single write partitioned by route, without a shuffle or cache. Folders on
    the staging file system receive their files by rename. For other endpoints, the staged files are
    read back and written out.
    """
    spark = df.sparkSession
    folders = [sink.path for sink in endpoints if isinstance(sink, Folder)]
    with storage.staging_folder(
        spark, folders[0] if folders else storage.get_shared_folder(spark)
    ) as staged:
        for sink, route_path in zip(
            endpoints, write_routes(df, route, len(endpoints), staged)
        ):
            if isinstance(sink, Folder) and storage.is_same_filesystem(
                spark, route_path, sink.path
            ):
                sink.take(spark, route_path, batch, replace)
            else:
                sink.write(
                    spark.read.schema(df.schema).parquet(route_path), batch, replace
                )


def write_routes(
    df: DataFrame, route: Column, num_routes: int, folder: str, *partition_by: str
) -> list[str]:
    """Write ``df`` in one pass, partitioned by route.

    Returns the partition path of every route in index order, including empty routes.
    """
    spark = df.sparkSession
    df.withColumn(_ROUTE_COLUMN, route).write.parquet(
        folder, partitionBy=[_ROUTE_COLUMN, *partition_by]
    )
    route_paths = [
        join_path(folder, f"{_ROUTE_COLUMN}={index}") for index in range(num_routes)
    ]
    for route_path in route_paths:
        if not storage.exists(spark, route_path):
            storage.create_empty_df(spark, df.schema).write.parquet(route_path)
    return route_paths


def arrival(messages: DataFrame) -> Column:
    """Return a numeric sort key for arrival order. Callers should break ties by ``record_id``.

    Kafka offsets are not comparable across partitions, so topics use the record timestamp.
    """
    if messages.schema["record_id"].metadata.get(_MONOTONIC_PER_PARTITION):
        return micros_since_epoch(col("sent_at")).alias("arrival")
    return col("record_id").alias("arrival")


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``record_id`` is unique; for order see :func:`arrival`."""
    record_id = shiftleft("offset", _PARTITION_BITS) + col("partition")
    return kafka_df.select(
        record_id.alias("record_id", metadata={_MONOTONIC_PER_PARTITION: True}),
        from_epoch_micros(unix_micros("timestamp")).alias("sent_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka(df: DataFrame) -> DataFrame:
    """Convert rows to Kafka records with ``listing_key`` as the key and ``payload`` as the value.

    Non-null values in the remaining columns become headers.
    """
    headers = (
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in df.columns
        if name not in ("listing_key", "payload")
    )
    return df.select(
        col("listing_key").alias("key"),
        col("payload").alias("value"),
        F.filter(array(*headers), lambda header: header["value"].isNotNull()).alias(
            "headers"
        ),
    )
