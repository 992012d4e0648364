"""Pairwise product matching, trained on manually labelled pairs of messages."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    isnotnull,
    levenshtein,
    lit,
    log,
    lower,
    struct,
    transform,
    when,
)

from specsift.functions.fields import clean, raw
from specsift.functions.text import keep_alphanumeric, null_if_empty
from specsift.functions.values import amount, parse_barcode, model_code
from specsift.jobs.learning.classifier import with_probability
from specsift.operators.decode import decode
from specsift.operators.normalize import normalize
from specsift.operators.skew import skew_aware_lookup
from specsift.rules.record_types import CORE_SPEC_FIELDS
from specsift.rules.rule_set import RuleSet
from specsift.sources.storage import materialize
from specsift.sources.tables import read_rules, read_table

# Reviews whose id is divisible by this are held out for evaluation.
HOLD_OUT_EVERY = 5

_COMPARED_FIELDS = (
    "Brand",
    *CORE_SPEC_FIELDS,
    "PanelType",
    "AspectRatio",
    "PixelPitch",
    "PixelDensity",
    "Brightness",
    "DisplayArea",
    "VesaMount",
)
_MAX_EDIT_DISTANCE = 2


def learn_product_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reviewed pair of messages by the probability that both describe the same product.

    The model uses only symmetric comparison features, so order within a pair does not matter. If
    there is no training data, every score is 0.5.
    """
    reviews = read_table(spark, data_dir, "match_reviews").distinct()
    record_id = explode(array("record_id_a", "record_id_b")).alias("record_id")
    pair_members = materialize(reviews.select("review_id", "same_product", record_id))
    reviewed = read_table(spark, data_dir, "raw_listings").join(
        pair_members.select("record_id").distinct(), "record_id", "left_semi"
    )
    descriptions = collect_list("description")
    pairs = materialize(
        skew_aware_lookup(
            pair_members,
            _build_descriptions(reviewed, read_rules(spark, data_dir)),
            ["record_id"],
            "left",
        )
        # Each review collects two descriptions, or fewer if a message is missing.
        .groupBy("review_id", col("same_product").alias("label"))
        .agg(get(descriptions, 0).alias("a"), get(descriptions, 1).alias("b"))
        .select(
            "review_id",
            "label",
            (col("review_id") % HOLD_OUT_EVERY == 0).alias("is_held_out"),
            array_to_vector(_comparison_features(col("a"), col("b"))).alias("features"),
        )
    )
    train_df = pairs.filter(~col("is_held_out") & isnotnull("label"))
    return (
        with_probability(pairs, train_df, regularization=0.005)
        .select(
            "review_id", "is_held_out", coalesce("probability", lit(0.5)).alias("score")
        )
        .withColumn("predicted_same", col("score") >= 0.5)
    )


def _build_descriptions(messages: DataFrame, rules: RuleSet) -> DataFrame:
    records = decode(
        messages, ["URL", "ModelNumber", "Barcode", "Price", *_COMPARED_FIELDS]
    )
    description = struct(
        raw("URL").alias("url"),
        model_code(raw("ModelNumber")).alias("model"),
        null_if_empty(lower(keep_alphanumeric(raw("Brand")))).alias("brand_text"),
        log(amount(raw("Price"))).alias("log_amount"),
        array(parse_barcode(raw("Barcode")), *map(clean, _COMPARED_FIELDS)).alias(
            "values"
        ),
    )
    normalized = normalize(records, rules, _COMPARED_FIELDS)
    return normalized.select("record_id", description.alias("description"))


def _comparison_features(a: Column, b: Column) -> Column:
    """Build symmetric 0/1 match and mismatch indicators. Both are 0 if a value is missing."""
    model_distance = levenshtein(a["model"], b["model"], _MAX_EDIT_DISTANCE)
    is_variant = a["model"].startswith(b["model"]) | b["model"].startswith(a["model"])
    brand_distance = levenshtein(a["brand_text"], b["brand_text"], _MAX_EDIT_DISTANCE)
    log_price_diff = F.abs(a["log_amount"] - b["log_amount"])
    indicators = [
        a["url"] == b["url"],
        model_distance == 0,
        model_distance > 0,
        is_variant,
        (model_distance < 0) & ~is_variant,
        brand_distance >= 0,
        brand_distance < 0,
        log_price_diff < 0.15,
        log_price_diff > 0.4,
    ]
    for index in range(1 + len(_COMPARED_FIELDS)):
        is_equal = get(a["values"], index) == get(b["values"], index)
        indicators += [is_equal, ~is_equal]
    return transform(array(*indicators), lambda flag: when(flag, 1.0).otherwise(0.0))
