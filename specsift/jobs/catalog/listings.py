"""Compacted, typed and faceted tables of accepted listings for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from specsift.functions.times import from_epoch_micros
from specsift.functions.values import (
    amount,
    parse_epoch_seconds,
    parse_number_pair,
    parse_double,
)
from specsift.plans.listings import accepted_listings, load_current_listings
from specsift.rules.record_types import CORE_SPECS
from specsift.sources.saved_tables import save_table

_FACETS = ("brand", "panel_type", "resolution")


def latest_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the accepted output to the latest message per key, like a compacted topic.

    Writes and returns the table ``latest_listings``; ``versions`` is the message count per key.
    """
    columns = ("url", "found_time", "brand", "model_number", "price", *CORE_SPECS)
    latest = load_current_listings(spark, data_dir, *columns)
    table = latest.select("listing_key", "record_id", "versions", *columns)
    return save_table(table, output_dir, "latest_listings")


def typed_listing_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse accepted listings into a table with typed numeric, timestamp and amount columns.

    Writes and returns the table ``typed_listings``. Values that fail to parse become null.
    """
    columns = ("brand", "found_time", "price", "curvature", *CORE_SPECS)
    width, height = parse_number_pair(
        col("resolution"), "x", number=r"\d{1,9}", as_type="int"
    )
    typed = accepted_listings(spark, data_dir, *columns).select(
        "record_id",
        "listing_key",
        "brand",
        from_epoch_micros(parse_epoch_seconds(col("found_time")) * 1_000_000).alias(
            "found_at"
        ),
        amount(col("price")).alias("amount"),
        parse_double(col("screen_size")).alias("screen_inches"),
        parse_double(col("response_time")).alias("response_ms"),
        parse_double(col("refresh_rate")).alias("refresh_hz"),
        width.alias("width_px"),
        height.alias("height_px"),
        (col("curvature") != "false").alias("is_curved"),
    )
    return save_table(typed, output_dir, "typed_listings")


def spec_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current listings for every combination of brand, panel type and resolution filters.

    ``(all)`` denotes an unset filter and ``(unknown)`` a missing value. Each row also includes the
    minimum and maximum screen size.
    """
    inches = parse_double(col("screen_size"))
    return (
        load_current_listings(spark, data_dir, *_FACETS, "screen_size")
        .fillna("(unknown)", list(_FACETS))
        # Pre-aggregate so the cube's 8x row expansion applies to facet combinations, not listings.
        .groupBy(*_FACETS)
        .agg(
            count("*").alias("n"),
            F.min(inches).alias("low"),
            F.max(inches).alias("high"),
        )
        .cube(*_FACETS)
        .agg(
            F.sum("n").alias("listings"),
            F.min("low").alias("min_inches"),
            F.max("high").alias("max_inches"),
        )
        .fillna("(all)", list(_FACETS))
    )
