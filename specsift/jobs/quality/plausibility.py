"""Plausibility checks for cleaned values that are well formed but probably incorrect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, sqrt, try_divide, when

from specsift.functions.values import amount, parse_number_pair, parse_double
from specsift.operators.ordered import compute_exact_medians
from specsift.operators.skew import skew_aware_lookup
from specsift.plans.listings import (
    PRODUCT_KEY,
    accepted_listings,
    load_current_listings,
    with_product_key,
)
from specsift.sources.storage import materialize

_CONSISTENT_RATIO_RANGE = (0.95, 1.05)


def spec_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each current listing's stated pixel density against its resolution and screen size.

    Values within 5% are consistent. Listings missing any of these numeric values are excluded.
    """
    width, height = parse_number_pair(col("resolution"), "x", number=r"\d+")
    numeric_columns = {
        "diagonal_px": sqrt(width * width + height * height),
        "inches": parse_double(col("screen_size")),
        "stated_ppi": parse_double(col("pixel_density")),
    }
    is_consistent = coalesce(col("ratio").between(*_CONSISTENT_RATIO_RANGE), lit(False))
    return (
        load_current_listings(
            spark, data_dir, "resolution", "screen_size", "pixel_density"
        )
        .withColumns(numeric_columns)
        .filter(
            isnotnull("diagonal_px") & (col("inches") > 0) & (col("stated_ppi") > 0)
        )
        .withColumn("implied_ppi", try_divide("diagonal_px", "inches"))
        .select("listing_key", "record_id", "stated_ppi", "implied_ppi")
        .withColumn("ratio", try_divide("stated_ppi", "implied_ppi"))
        .withColumn("is_consistent", is_consistent)
    )


def price_outliers(
    spark: SparkSession, data_dir: str, factor: int = 5, min_messages: int = 5
) -> DataFrame:
    """Flag outlier prices for each product, such as those with a dropped decimal point.

    A price is an outlier if it is more than ``factor`` times above or below the exact median of its
    product's messages. Products with fewer than ``min_messages`` prices are skipped.
    """
    prices = materialize(
        with_product_key(
            accepted_listings(spark, data_dir, "brand", "model_number", "price")
        )
        .select("record_id", *PRODUCT_KEY, amount(col("price")).alias("amount"))
        .filter(isnotnull("amount"))
    )
    medians = compute_exact_medians(prices, PRODUCT_KEY, "amount").filter(
        col("count") >= min_messages
    )
    price, median = col("amount"), col("median")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        skew_aware_lookup(prices, medians, PRODUCT_KEY)
        .select(
            *prices.columns,
            median.alias("median_amount"),
            col("count").alias("product_messages"),
            direction.alias("direction"),
        )
        .filter(isnotnull("direction"))
    )
