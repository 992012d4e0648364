"""Score the reliability of each shop's specs using iterative truth discovery.

An *item* is one core spec of one product, and a *claim* is a value that a shop reports for it.
A claim's belief score is proportional to the total trust of the shops that make it, and a shop's
trust is the mean belief of its claims. The two scores are updated alternately.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    isnotnull,
    lit,
    octet_length,
    try_divide,
)

from specsift.functions.urls import extract_host
from specsift.operators import skew
from specsift.plans.listings import PRODUCT_KEY, load_current_listings, with_product_key
from specsift.rules.record_types import CORE_SPECS
from specsift.sources.storage import ScratchTable, materialize

MAX_BROADCAST_BYTES = 32 * 2**20

_ROW_OVERHEAD_BYTES = 64
_ITEM_KEYS = [*PRODUCT_KEY, "spec"]
_VALUE_KEYS = [*_ITEM_KEYS, "value"]


def shop_trust_scores(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Score each shop from 0 to 1 by how well its specs agree with those of other trusted shops."""
    current_listings = load_current_listings(
        spark, data_dir, "url", "brand", "model_number", *CORE_SPECS
    )
    claims = (
        with_product_key(current_listings)
        .withColumn("shop", extract_host(col("url")))
        .unpivot(["shop", *PRODUCT_KEY], list(CORE_SPECS), "spec", "value")
        .filter((col("shop") != "") & isnotnull("value"))
    )
    return compute_shop_trust(claims, iterations)


def compute_shop_trust(claims: DataFrame, iterations: int) -> DataFrame:
    """Compute each shop's ``claims`` count and ``trust`` over items reported by multiple shops."""
    claims = materialize(claims.distinct())
    shared_items = (
        claims.groupBy(*_ITEM_KEYS)
        .agg(
            count("*").alias("width"),
            (F.min("shop") < F.max("shop")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    claims = materialize(
        skew.skew_aware_lookup(claims, shared_items, _ITEM_KEYS).drop("is_shared")
    )
    shops = claims.groupBy("shop").agg(
        count("*").alias("claims"), F.max("width").alias("width")
    )
    shop_bytes, max_claims_per_item = shops.agg(
        F.sum(octet_length("shop") + _ROW_OVERHEAD_BYTES), F.max("width")
    ).first()

    use_broadcast = (shop_bytes or 0) <= MAX_BROADCAST_BYTES and (
        max_claims_per_item or 0
    ) <= skew.SLICE_ROWS
    claims, scratch_table = claims.drop("width"), None
    trust = shops.select("shop", "claims", lit(1.0).alias("trust"))
    for _ in range(iterations):
        if use_broadcast:
            trust = _mean_belief_by_shop(
                _compute_trust_in_partitions(claims, trust.drop("claims"))
            )
        else:
            previous_table = scratch_table
            scratch_table = _update_trust_with_joins(claims, trust.drop("claims"))
            trust = scratch_table.rows
            if previous_table:
                previous_table.release()
    return trust


def _mean_belief_by_shop(scored_claims: DataFrame) -> DataFrame:
    belief = try_divide("support", "total")
    return scored_claims.groupBy("shop").agg(
        count("*").alias("claims"), avg(belief).alias("trust")
    )


def _compute_trust_in_partitions(claims: DataFrame, trust: DataFrame) -> DataFrame:
    """Sum trust per value and per item, reusing one shuffle of the claims across all iterations.

    Requires a trust table small enough to broadcast and no heavily skewed items.
    """
    return (
        claims.repartition(*_ITEM_KEYS)
        .join(broadcast(trust), "shop")
        .withColumn("support", F.sum("trust").over(Window.partitionBy(*_VALUE_KEYS)))
        .withColumn("total", F.sum("trust").over(Window.partitionBy(*_ITEM_KEYS)))
    )


def _update_trust_with_joins(claims: DataFrame, trust: DataFrame) -> ScratchTable:
    """Run one iteration at any scale, without broadcasting shops and with hot keys split."""
    weighted_claims = skew.skew_aware_lookup(claims, trust, ["shop"])
    value_support = ScratchTable(
        weighted_claims.groupBy(*_VALUE_KEYS).agg(F.sum("trust").alias("support"))
    )
    item_totals = value_support.rows.groupBy(*_ITEM_KEYS).agg(
        F.sum("support").alias("total")
    )
    scored_claims = skew.skew_aware_lookup(
        claims,
        skew.skew_aware_lookup(value_support.rows, item_totals, _ITEM_KEYS),
        _VALUE_KEYS,
    )
    next_trust = ScratchTable(_mean_belief_by_shop(scored_claims))
    value_support.release()
    return next_trust
