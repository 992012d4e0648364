"""Product master records and clusters built from listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from specsift.functions.values import parse_barcode, model_code
from specsift.operators.components import connected_components
from specsift.operators.skew import skew_aware_lookup
from specsift.plans.listings import PRODUCT_KEY, load_current_listings, with_product_key
from specsift.rules.record_types import CORE_SPECS
from specsift.sources.saved_tables import save_table
from specsift.sources.storage import materialize


def product_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one master record per product, by majority vote of its current listings on each spec.

    Ties go to the lexicographically smallest value. ``disputed_specs`` counts the core specs on
    which the listings disagree. Writes and returns the table ``products``.
    """
    votes = (
        with_product_key(
            load_current_listings(spark, data_dir, "brand", "model_number", *CORE_SPECS)
        )
        .unpivot(list(PRODUCT_KEY), list(CORE_SPECS), "spec", "value")
        .groupBy(*PRODUCT_KEY, "spec", "value")
        .agg(count("*").alias("votes"))
    )
    candidate_filters = {
        spec: (col("spec") == spec) & isnotnull("value") for spec in CORE_SPECS
    }
    sort_key = struct(-col("votes"), "value")
    most_frequent_values = (
        F.min(when(is_candidate, sort_key))["value"].alias(spec)
        for spec, is_candidate in candidate_filters.items()
    )
    conflict_flags = (
        (count_if(is_candidate) > 1).cast("int")
        for is_candidate in candidate_filters.values()
    )
    products = votes.groupBy(*PRODUCT_KEY).agg(
        F.sum(when(col("spec") == CORE_SPECS[0], col("votes"))).alias("listings"),
        *most_frequent_values,
        sum(conflict_flags).alias("disputed_specs"),
    )
    return save_table(products, output_dir, "products")


def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster current listings that are transitively linked by a shared product or barcode.

    Returns each listing with the smallest key of its cluster and the cluster's size.
    """
    current_listings = load_current_listings(
        spark, data_dir, "brand", "model_number", raw_texts={"barcode": "Barcode"}
    )
    # Normalized model numbers have no colon, so this ID is unambiguous and never matches a barcode.
    product_id = concat(model_code(col("model_number")), lit(":"), "brand")
    return cluster_listings(
        current_listings.select(
            "listing_key",
            product_id.alias("product"),
            parse_barcode(col("barcode")).alias("barcode"),
        )
    )


def cluster_listings(listings: DataFrame) -> DataFrame:
    """Cluster rows of ``listing_key``, ``product`` and ``barcode``; nulls create no edges.

    The graph's nodes are products and barcodes, not listings, so a product with a million listings
    is one node and no pairwise join of listings is needed.
    """
    listings = materialize(listings)
    roots = connected_components(listings.dropna(), "product", "barcode")
    listing_nodes = listings.select(
        "listing_key", coalesce("product", "barcode").alias("node")
    )
    linkable = listing_nodes.filter(isnotnull("node"))
    nodes = materialize(
        linkable.groupBy("node")
        .agg(F.min("listing_key").alias("first_key"), count("*").alias("listings"))
        .join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    clusters = nodes.groupBy("root").agg(
        F.min("first_key").alias("cluster_key"), F.sum("listings").alias("cluster_size")
    )
    clustered = skew_aware_lookup(
        linkable, skew_aware_lookup(nodes, clusters, ["root"]), ["node"]
    )
    singletons = listing_nodes.filter(isnull("node")).select(
        "listing_key",
        col("listing_key").alias("cluster_key"),
        lit(1).alias("cluster_size"),
    )
    return clustered.select(*singletons.columns).unionByName(singletons)
