"""Standalone jobs for the decoding and key hashing stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from specsift.functions.fields import hashed_key, is_present
from specsift.functions.payloads import NESTED
from specsift.operators.decode import explode_members
from specsift.plans.listings import load_decoded_records
from specsift.rules.record_types import DISPLAY
from specsift.sources.tables import read_messages


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per field of each parseable message, classified as text, JSON null or nested."""
    kind = when(col("kind").isin(*NESTED), "nested").otherwise(col("kind"))
    return explode_members(read_messages(spark, data_dir)).select(
        "record_id",
        col("name").alias("field_name"),
        kind.alias("kind"),
        col("text").alias("field_text"),
    )


def hash_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the scraper's key with the MD5 hash of the URL for every message that has a URL."""
    url_field = DISPLAY.key_field
    return (
        load_decoded_records(spark, data_dir, [url_field])
        .filter(is_present(url_field))
        .withColumns({"old_key": col("msg_key"), "listing_key": hashed_key(url_field)})
        .select("record_id", "old_key", "listing_key")
    )
