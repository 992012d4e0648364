"""Normalization and type conversion for each kind of value in display listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    struct,
    try_divide,
    when,
)

from specsift.functions.resolution import apply_by_field, resolve
from specsift.functions.text import snake_case
from specsift.functions.values import parse_number_pair, parse_double, parse_int
from specsift.operators.decode import explode_field_texts
from specsift.operators.expand import get_expansion_candidates
from specsift.operators.normalize import resolve_columns
from specsift.operators.skew import skew_aware_lookup
from specsift.plans.listings import (
    accepted_listings,
    load_expanded_records,
    load_decoded_records,
)
from specsift.rules.record_types import PORT_FIELDS, PRESENTATION_PROFILE, STAND_FIELDS
from specsift.rules.rule_set import RuleSet
from specsift.sources.storage import materialize
from specsift.sources.tables import read_rules

_LABELLED_FIELDS = ("Brand", "PanelType", "AdaptiveSync", "Resolution")
_MEASUREMENT_FIELDS = (
    "ScreenSize",
    "ResponseTime",
    "RefreshRate",
    "Brightness",
    "DisplayArea",
    "PixelPitch",
    "PixelDensity",
    "AspectRatio",
)
_STAND_FEATURES = ("Curvature", *STAND_FIELDS)
_PRESENTATION_FIELDS = ("Brand", "AdaptiveSync", "VesaMount", "Price")


def norm_label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table from scraped spellings to canonical labels.

    Covers brand, panel type, adaptive sync and resolution. ``label_share`` is the fraction of a
    label's messages that use the spelling; a field's unresolved spellings count as one label.
    """
    rules = read_rules(spark, data_dir)
    spellings = materialize(
        explode_field_texts(
            load_decoded_records(spark, data_dir, _LABELLED_FIELDS), _LABELLED_FIELDS
        )
        .groupBy("field_name", "raw_text")
        .agg(F.count("*").alias("messages"))
        .withColumn("label", apply_by_field(resolve, rules, _LABELLED_FIELDS))
        # A struct join key is null-safe, so unresolved spellings (null label) still match.
        .withColumn("meaning", struct("field_name", "label"))
    )
    totals = spellings.groupBy("meaning").agg(F.sum("messages").alias("total"))
    share = (col("messages") / col("total")).alias("label_share")
    return skew_aware_lookup(spellings, totals, ["meaning"]).select(
        "field_name", "raw_text", "label", "messages", share
    )


def norm_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip units from measurements, ranges and unit lists, returning clean text and a number.

    A ratio such as ``16:9`` is parsed as its quotient. Units are not converted.
    """
    records = load_decoded_records(spark, data_dir, _MEASUREMENT_FIELDS)
    text = col("measure_text")
    number = coalesce(parse_double(text), try_divide(*parse_number_pair(text, ":")))
    measures = _resolve_fields(
        records, read_rules(spark, data_dir), _MEASUREMENT_FIELDS, "measure_text"
    )
    return measures.withColumn("measure_number", number)


def norm_port_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse port fields and connector lists into a presence flag and, where given, a count.

    ``origin`` indicates whether the text came from the packed list or from the port's own field.
    """
    rules = read_rules(spark, data_dir)
    records = load_decoded_records(
        spark, data_dir, [*PORT_FIELDS, *rules.expansion_fields]
    )
    value = col("port_value")
    count = col("port_count")
    has_port = when(value.isin("true", "false"), value == "true").otherwise(count > 0)
    return (
        get_expansion_candidates(records, rules, PORT_FIELDS, "record_id")
        .withColumn("raw_text", coalesce("token", "own_text"))
        .filter(isnotnull("raw_text"))
        .select(
            "record_id",
            col("field_name").alias("port"),
            when(isnull("token"), "direct").otherwise("packed").alias("origin"),
            apply_by_field(resolve, rules, PORT_FIELDS).alias("port_value"),
        )
        .withColumn("port_count", parse_int(value))
        .withColumn("has_port", has_port)
    )


def norm_stand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize curvature and the stand's flags, angles, heights and mount dimensions.

    ``form`` classifies each value as a flag, a measure, two dimensions or none of these.
    """
    rules = read_rules(spark, data_dir)
    records = load_expanded_records(spark, data_dir, rules, _STAND_FEATURES)
    value = col("feature_value")
    measure = parse_double(value)
    width, height = parse_number_pair(value, " ")
    form = (
        when(value.isin("true", "false"), "flag")
        .when(isnotnull("second_number"), "dimensions")
        .when(isnotnull("first_number"), "measure")
    )
    return (
        _resolve_fields(records, rules, _STAND_FEATURES, "feature_value")
        .withColumns(
            {"first_number": coalesce(measure, width), "second_number": height}
        )
        .select(
            "record_id",
            "field_name",
            "feature_value",
            form.otherwise("none").alias("form"),
            "first_number",
            "second_number",
            when(form.isNotNull(), value != "false").alias("has_feature"),
        )
    )


def norm_presentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format accepted listings for presentation: longer labels, a bare price, mounts like 100x150.

    The active rule set still determines which messages are accepted and what their keys are.
    """
    presentation_rules = read_rules(spark, data_dir, PRESENTATION_PROFILE)
    raw_texts = {snake_case(name): name for name in _PRESENTATION_FIELDS}
    accepted = accepted_listings(spark, data_dir, raw_texts=raw_texts)
    return resolve_columns(accepted, presentation_rules, raw_texts).drop("sent_at")


def _resolve_fields(
    records: DataFrame, rules: RuleSet, fields: Sequence[str], output_col: str
) -> DataFrame:
    texts = explode_field_texts(records, fields, "record_id")
    return texts.select(
        "record_id",
        "field_name",
        apply_by_field(resolve, rules, fields).alias(output_col),
    )
