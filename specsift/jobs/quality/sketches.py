"""Approximate aggregations that scan the feed once and shuffle only small sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from specsift.functions.times import utc_week_start
from specsift.functions.urls import extract_host
from specsift.functions.values import parse_double
from specsift.plans.listings import accepted_listings

_NUMERIC_SPECS = (
    "screen_size",
    "response_time",
    "refresh_rate",
    "brightness",
    "pixel_pitch",
    "pixel_density",
    "display_area",
)
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error is about 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# A sketch of this size has 2**14 slots and a maximum error of 3.5 / 2**14 of all rows, or 0.022%.
_MAX_TRACKED_KEYS = 12_000
_HOT_KEY_FRACTION = 0.001
# Per-task sketches are first merged in this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shop's distinct listing count, per week and overall (period ``all``).

    The overall estimate comes from the union of the weekly HyperLogLog sketches.
    """
    weekly = (
        accepted_listings(spark, data_dir, "url")
        .groupBy(
            extract_host(col("url")).alias("shop"),
            utc_week_start(col("sent_at")).alias("week"),
        )
        .agg(
            count("*").alias("messages"),
            hll_sketch_agg("listing_key", _HLL_PRECISION).alias("pages"),
        )
    )
    periods = array(col("week").cast("string"), lit("all"))
    return (
        weekly.withColumn("period", explode(periods))
        .groupBy("shop", "period")
        .agg(
            F.sum("messages").alias("messages"),
            hll_sketch_estimate(hll_union_agg("pages")).alias("approx_listings"),
        )
    )


def approx_spec_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentile of each numeric spec per shop.

    An outlier shop suggests that a rule captures the wrong number or unit.
    """
    quantiles = percentile_approx(
        "number", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_columns = (
        get("quantiles", i).alias(name) for i, name in enumerate(_QUANTILES)
    )
    return (
        accepted_listings(spark, data_dir, "url", *_NUMERIC_SPECS)
        .withColumn("shop", extract_host(col("url")))
        .unpivot("shop", list(_NUMERIC_SPECS), "spec", "text")
        .withColumn("number", parse_double(col("text")))
        .groupBy("shop", "spec")
        .agg(count("number").alias("n"), quantiles.alias("quantiles"))
        .filter(col("n") > 0)
        .select("shop", "spec", "n", *quantile_columns)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys in the accepted output, such as a page that a stuck scraper keeps resending."""
    return frequent_keys(accepted_listings(spark, data_dir))


def frequent_keys(messages: DataFrame) -> DataFrame:
    """Return each ``listing_key`` with at least 0.1% of the messages, and its estimated count.

    A frequent-items sketch never undercounts, so there are no false negatives.
    """
    sketch = expr(f"approx_top_k_accumulate(listing_key, {_MAX_TRACKED_KEYS})")
    combine_sql = f"approx_top_k_combine(sketch, {_MAX_TRACKED_KEYS})"
    frequent_items = expr(f"approx_top_k_estimate({combine_sql}, {_MAX_TRACKED_KEYS})")
    return (
        messages.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(count("*").alias("messages"), sketch.alias("sketch"))
        # Unlike a global aggregation, a constant grouping key yields no row if there are no sketches.
        .groupBy(lit("all"))
        .agg(
            F.sum("messages").alias("total_messages"), frequent_items.alias("frequent")
        )
        .select(
            inline("frequent").alias("listing_key", "approx_messages"), "total_messages"
        )
        .filter(col("approx_messages") >= col("total_messages") * _HOT_KEY_FRACTION)
    )
