"""Suggest new rules from raw values that the current rules do not resolve."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    levenshtein,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    try_divide,
    when,
)

from specsift.functions.expressions import pushdown_barrier
from specsift.functions.fields import clean, raw
from specsift.functions.resolution import apply_by_field, apply_to_column, resolve
from specsift.functions.text import (
    ascii_lower,
    keep_alphanumeric,
    null_if_empty,
    text_array,
)
from specsift.functions.urls import extract_host
from specsift.functions.values import NUMBER, model_code
from specsift.operators.decode import explode_field_texts
from specsift.operators.normalize import normalize
from specsift.operators.skew import skew_aware_lookup
from specsift.plans.listings import (
    PRODUCT_KEY,
    load_expanded_records,
    load_decoded_records,
)
from specsift.sources.storage import materialize
from specsift.sources.tables import read_rules

# Regex templates for suggested patterns. UNIT is a word or symbol extracted from each raw value.
_PATTERN_TEMPLATES = (
    r"\s*(NUMBER)\s*",
    r"\D*(NUMBER)\s*UNIT[\s\S]*",
    r"\D*\d[\s\S]*[^\d.,](NUMBER)\s*UNIT\D*",
    r"\D*(NUMBER)\s*UNIT\s*(NUMBER)\D*",
)
_UNIT = r"([^\d\s.][^\d\s]*+)"
_JOINER = " "
_ITEM_KEYS = [*PRODUCT_KEY, "field_name"]


def suggest_brand_aliases(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest the nearest known brand for each raw brand value that the rules do not resolve.

    Uses Levenshtein distance, ignoring case, spaces and punctuation. A value with no brand within
    ``max_distance`` is listed without a suggestion.
    """
    rules = read_rules(spark, data_dir).for_field("Brand")
    brands = text_array(sorted({rule.label for rule in rules.labels}))

    def score_brand(brand: Column) -> Column:
        distance = levenshtein("reduced", lower(keep_alphanumeric(brand)), max_distance)
        return when(
            distance >= 0, struct(distance.alias("distance"), brand.alias("brand"))
        )

    return (
        load_decoded_records(spark, data_dir, ["Brand"])
        .groupBy(raw("Brand").alias("raw_text"))
        .agg(count("*").alias("messages"))
        .withColumn(
            "resolved", pushdown_barrier(apply_to_column(resolve, "raw_text", rules))
        )
        .filter(isnotnull("raw_text") & isnull("resolved"))
        .withColumn("reduced", lower(keep_alphanumeric("raw_text")))
        .withColumn("nearest", array_min(transform(brands, score_brand)))
        .select(
            "raw_text",
            "messages",
            col("nearest.brand").alias("suggested_brand"),
            "nearest.distance",
        )
    )


def suggest_capture_rules(
    spark: SparkSession,
    data_dir: str,
    min_confirmed: int = 3,
    min_precision: float = 0.8,
) -> DataFrame:
    """Infer capture patterns for unresolved raw values and validate them against other shops.

    Each unresolved value generates candidate patterns, such as "the number before ``zoll``". A
    value captured from one shop's text is *checked* if another shop has a resolved value for the
    same product and field, and *confirmed* if any such value matches. Each raw value counts once
    per shop and product, regardless of how often it was scraped.

    Returns the patterns that meet both thresholds, ready for the capture rules table, with the
    number of unresolved ``messages`` each would resolve and an example.
    """
    claims = materialize(_load_claims(spark, data_dir))
    candidates = materialize(
        claims.filter(isnull("value"))
        .drop("value")
        .select(
            "*",
            inline(
                array(
                    *(
                        _try_pattern_template(col("raw_text"), template)
                        for template in _PATTERN_TEMPLATES
                    )
                )
            ),
        )
        .filter(isnotnull("value"))
    )
    resolved_claims = claims.dropna()
    candidates = materialize(
        _with_other_shop_flag(candidates, resolved_claims, _ITEM_KEYS, "is_checked")
    )
    candidates = _with_other_shop_flag(
        candidates, resolved_claims, [*_ITEM_KEYS, "value"], "is_confirmed"
    )
    return (
        candidates.groupBy("field_name", "pattern", lit(_JOINER).alias("joiner"))
        .agg(
            F.sum("messages").alias("messages"),
            count_if("is_checked").alias("checked"),
            count_if("is_confirmed").alias("confirmed"),
            F.max(struct("is_confirmed", "messages", "raw_text", "value")).alias(
                "example"
            ),
        )
        .withColumn("precision", try_divide("confirmed", "checked"))
        .filter(
            (col("confirmed") >= min_confirmed) & (col("precision") >= min_precision)
        )
        .withColumn("example_text", col("example.raw_text"))
        .withColumn("example_value", col("example.value"))
        .drop("example")
    )


def _load_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load distinct raw values per shop, product and capture field, with their resolved values."""
    rules = read_rules(spark, data_dir)
    field_names = rules.capture_fields
    records = load_expanded_records(
        spark, data_dir, rules, ["URL", "Brand", "ModelNumber", *field_names]
    )
    key_columns = {
        "shop": null_if_empty(extract_host(raw("URL"))),
        "brand": clean("Brand"),
        "model_code": model_code(raw("ModelNumber")),
    }
    return (
        explode_field_texts(
            normalize(records, rules, ["Brand"]).withColumns(key_columns),
            field_names,
            *key_columns,
        )
        .groupBy(*key_columns, "field_name", "raw_text")
        .agg(count("*").alias("messages"))
        .withColumn("value", apply_by_field(resolve, rules, field_names))
    )


def _try_pattern_template(text: Column, template: str) -> Column:
    """Build a ``pattern`` from the template and return it with the captured ``value``, if any."""
    prefix, has_unit, suffix = template.replace("NUMBER", NUMBER).partition("UNIT")
    regex = rf"\A{prefix}{_UNIT if has_unit else '()'}{suffix}\z"
    first_number, unit = (regexp_extract(text, regex, group) for group in (1, 2))
    value = null_if_empty(first_number)
    if template.count("NUMBER") > 1:
        value = concat(value, lit(_JOINER), regexp_extract(text, regex, 3))
    escaped_unit = regexp_replace(ascii_lower(unit), r"[\\.^$|?*+()\[\]{}]", r"\\$0")
    pattern = concat(lit(prefix), escaped_unit, lit(suffix))
    return struct(pattern.alias("pattern"), value.alias("value"))


def _with_other_shop_flag(
    candidates: DataFrame, claims: DataFrame, join_keys: list[str], flag_name: str
) -> DataFrame:
    """Flag candidates for which a different shop has a claim with the same join keys."""
    shops = claims.groupBy(*join_keys).agg(
        F.min("shop").alias("first"), F.max("shop").alias("last")
    )
    has_other_shop = (col("first") != col("shop")) | (col("last") != col("shop"))
    joined = skew_aware_lookup(candidates, shops, join_keys, "left")
    return joined.withColumn(flag_name, coalesce(has_other_shop, lit(False))).drop(
        "first", "last"
    )
