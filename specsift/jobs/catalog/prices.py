"""Prices across shops and over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    explode,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    struct,
)

from specsift.functions.times import utc_date
from specsift.functions.urls import extract_host
from specsift.functions.values import amount
from specsift.operators.skew import get_top_row_per_key, get_top_n_per_group
from specsift.plans.listings import (
    PRODUCT_KEY,
    accepted_listings,
    load_current_listings,
    with_product_key,
)
from specsift.sources.storage import materialize


def best_offers(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Find the cheapest shops for each product, and count all the shops that offer it.

    Each shop is ranked by its cheapest current listing.
    """
    offers = (
        with_product_key(
            load_current_listings(
                spark, data_dir, "brand", "model_number", "price", "url"
            )
        )
        .withColumns({"shop": extract_host(col("url")), "amount": amount(col("price"))})
        .filter((col("shop") != "") & isnotnull("amount"))
        .groupBy(*PRODUCT_KEY, "shop")
        .agg(F.min(struct("amount", "listing_key")).alias("offer"))
        .select(*PRODUCT_KEY, "shop", "offer.*")
    )
    cheapest_offers = get_top_n_per_group(
        materialize(offers),
        PRODUCT_KEY,
        ["amount", "listing_key"],
        places,
        size_as="shops",
    )
    return cheapest_offers.select(
        *PRODUCT_KEY, "place", "shop", "listing_key", "amount", "shops"
    )


def daily_brand_prices(
    spark: SparkSession, data_dir: str, valid_days: int = 7
) -> DataFrame:
    """Compute daily price statistics per brand, counting each listing once per day.

    A listing's last price of the day is forward-filled until its next scrape. It is valid for at
    most ``valid_days``, and never beyond the last day of the feed.
    """
    priced_listings = (
        accepted_listings(spark, data_dir, "brand", "price")
        .withColumns(
            {"amount": amount(col("price")), "scraped": utc_date(col("sent_at"))}
        )
        .drop("price")
        .dropna(subset=["brand", "amount"])
    )
    closing_prices = get_top_row_per_key(
        priced_listings, ["listing_key", "scraped"], struct("sent_at", "record_id")
    )
    closing_prices = materialize(closing_prices.drop("sent_at", "record_id"))
    # Each listing now has at most one row per day, so the date range bounds its window partition.
    next_scrape = lead("scraped").over(
        Window.partitionBy("listing_key").orderBy("scraped")
    )
    last_day = least(
        date_sub(next_scrape, 1),
        date_add("scraped", valid_days - 1),
        lit(closing_prices.agg(F.max("scraped")).first()[0]),
    )
    return (
        closing_prices.withColumn("last_day", last_day)
        .withColumn("day", explode(sequence("scraped", "last_day")))
        .groupBy("day", "brand")
        .agg(
            count("*").alias("listings"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            (F.sum("amount").cast("double") / count("*")).alias("mean_amount"),
        )
    )
