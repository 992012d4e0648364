"""The listing store table, shared by batch and streaming upserts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from specsift.functions.values import parse_epoch_seconds
from specsift.operators.nest import nest
from specsift.rules.record_types import CORE_SPECS, DISPLAY
from specsift.sources.keyed_table import KeyedTable
from specsift.sources.storage import join_path
from specsift.sources.tables import (
    SCHEMAS,
    STORED_GROUPS,
    read_table,
    estimate_partition_count,
)

# The columns that merge jobs report for each key.
STORE_SUMMARY_COLUMNS = (
    "record_id",
    "found_time",
    "url",
    "brand",
    *CORE_SPECS,
    "price",
)


def get_listing_store(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the ``listing_store`` table, with the ``stored_listings`` schema plus ``record_id``.

    Upserts keep the latest scrape of each page regardless of arrival order; rows without a valid
    timestamp rank lowest. Ties are broken by the highest ``record_id``, which is null for seed rows
    that no message has replaced yet.
    """
    return KeyedTable(
        spark,
        join_path(output_dir, "listing_store"),
        schema=f"{SCHEMAS['stored_listings']}, record_id bigint",
        keys=["listing_key"],
        precedence=struct(parse_epoch_seconds(col("found_time")), col("record_id")),
    )


def get_sized_store(spark: SparkSession, data_dir: str, output_dir: str) -> KeyedTable:
    """Like :func:`get_listing_store`, but sizes a new table's bucket count to the input data."""
    num_buckets = estimate_partition_count(
        spark, data_dir, "raw_listings", "stored_listings"
    )
    return replace(get_listing_store(spark, output_dir), buckets=num_buckets)


def load_initial_store_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seed rows for a new store: ``stored_listings`` with a null ``record_id``."""
    stored_listings = read_table(spark, data_dir, "stored_listings")
    return stored_listings.withColumn("record_id", lit(None).cast("bigint"))


def seed_listing_store(
    spark: SparkSession, data_dir: str, output_dir: str
) -> KeyedTable:
    """Idempotently upsert ``stored_listings`` into the store in ``output_dir`` and return the store."""
    store = get_sized_store(spark, data_dir, output_dir)
    store.merge(load_initial_store_rows(spark, data_dir))
    return store


def to_store_rows(accepted: DataFrame) -> DataFrame:
    """Convert accepted listings with all their flat columns to the store's nested schema."""
    return nest(
        accepted.select("listing_key", *DISPLAY.columns, "record_id"), STORED_GROUPS
    )
