"""Standalone label matching, capture and normalization stages, without validation or expansion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, get, size, when

from specsift.functions.fields import clean
from specsift.functions.resolution import (
    apply_by_field,
    capture,
    matching_captures,
    matching_labels,
)
from specsift.operators.decode import decode, explode_field_texts
from specsift.operators.normalize import (
    has_nested_value,
    normalize,
    null_fields_with_rules,
    with_resolution,
)
from specsift.plans.listings import load_decoded_records
from specsift.rules.record_types import DISPLAY
from specsift.sources.tables import read_messages, read_rules


def match_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw value to a canonical label by pattern search, preferring the longest label.

    Returns one row per message and field with label rules: the selected label and rule, and the
    number of distinct labels that matched.
    """
    rules = read_rules(spark, data_dir)
    fields = rules.label_fields
    best_match = get("matches", 0)
    return (
        explode_field_texts(
            load_decoded_records(spark, data_dir, fields), fields, "record_id"
        )
        .withColumn("matches", apply_by_field(matching_labels, rules, fields))
        .select(
            "record_id",
            "field_name",
            best_match["label"].alias("label"),
            best_match["rule_id"].alias("rule_id"),
            size(array_distinct("matches.label")).alias("labels_matched"),
        )
    )


def capture_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a value from each raw text using the last pattern that fully matches it.

    Returns one row per message and field with capture rules: the captured value and the rule used.
    """
    rules = read_rules(spark, data_dir)
    fields = rules.capture_fields
    return explode_field_texts(
        load_decoded_records(spark, data_dir, fields), fields, "record_id"
    ).select(
        "record_id",
        "field_name",
        apply_by_field(capture, rules, fields).alias("captured"),
        get(apply_by_field(matching_captures, rules, fields), 0).alias("rule_id"),
    )


def resolve_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every field that has rules, preferring captures to labels, and report the method."""
    rules = read_rules(spark, data_dir)
    fields = rules.ruled_fields
    texts = explode_field_texts(
        load_decoded_records(spark, data_dir, fields), fields, "record_id"
    )
    return with_resolution(texts, rules).drop("raw_text")


def normalize_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize flat records: resolve fields with rules, copy passthrough fields and drop the rest.

    A record is marked as failed, with all values null, if it is unreadable, has a nested value or
    has JSON null in a field with rules.
    """
    rules = read_rules(spark, data_dir)
    records = decode(read_messages(spark, data_dir), DISPLAY.fields)
    failed = (
        ~col("readable")
        | has_nested_value()
        | (size(null_fields_with_rules(rules)) > 0)
    )
    succeeded = ~col("failed")
    value_cols = (
        when(succeeded, clean(name)).alias(column)
        for column, name in DISPLAY.columns.items()
    )
    return (
        normalize(records, rules, DISPLAY.fields, DISPLAY.passthrough)
        .withColumn("failed", failed)
        .select("record_id", "failed", *value_cols)
    )
