"""Audits of label and capture rules against the raw values in the feed.

Raw values repeat often, so they are aggregated first and the rules run once per distinct value.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    concat,
    count,
    desc,
    explode,
    get,
    inline,
    isnull,
    length,
    lit,
    struct,
    transform,
    when,
)

from specsift.functions.expressions import pushdown_barrier
from specsift.functions.resolution import (
    apply_by_field,
    capture,
    matching_captures,
    matching_labels,
    resolve,
)
from specsift.operators.decode import explode_field_texts
from specsift.operators.skew import get_top_n_per_group
from specsift.plans.listings import load_expanded_records
from specsift.rules.record_types import DISPLAY
from specsift.rules.rule_set import RuleSet
from specsift.sources.tables import read_rules, read_table


def unresolved_values_top(
    spark: SparkSession, data_dir: str, places: int = 20
) -> DataFrame:
    """Rank each field's most frequent unresolved raw values, to show which rules to write next."""
    rules = read_rules(spark, data_dir)
    unresolved = (
        _count_raw_values(spark, data_dir, rules, rules.ruled_fields)
        .withColumn(
            "resolved",
            pushdown_barrier(apply_by_field(resolve, rules, rules.ruled_fields)),
        )
        .filter(isnull("resolved"))
    )
    top_values = get_top_n_per_group(
        unresolved, ["field_name"], [desc("messages"), "raw_text"], places
    )
    return top_values.select(
        "field_name", "place", "raw_text", "messages", "first_record_id"
    )


def rule_usage(
    spark: SparkSession, data_dir: str, profile: str = DISPLAY.name
) -> DataFrame:
    """Count how often each label and capture rule matches, and how often it determines the value.

    A rule that never matches is ``dead``; one that matches but is always outranked is ``shadowed``.
    """
    rules = read_rules(spark, data_dir, profile)
    is_captured = col("is_captured")
    matches = concat(
        _rule_match_structs(
            "capture",
            apply_by_field(matching_captures, rules, rules.capture_fields),
            is_captured,
        ),
        _rule_match_structs(
            "label",
            apply_by_field(matching_labels, rules, rules.label_fields)["rule_id"],
            ~is_captured,
        ),
    )
    usage = (
        _count_raw_values(spark, data_dir, rules, rules.ruled_fields)
        .withColumn(
            "is_captured",
            apply_by_field(capture, rules, rules.capture_fields).isNotNull(),
        )
        .select("field_name", "messages", inline(matches))
    )
    for kind in ("label", "capture"):
        declared_rules = read_table(spark, data_dir, f"{kind}_rules").filter(
            col("profile") == profile
        )
        rule_keys = declared_rules.select(
            lit(kind).alias("rule_kind"), "rule_id", "field_name"
        )
        usage = usage.unionByName(
            rule_keys.withColumn("messages", lit(0)), allowMissingColumns=True
        )
    status = when(col("hits") == 0, "dead").when(col("wins") == 0, "shadowed")
    return (
        usage.groupBy("rule_kind", "rule_id", "field_name")
        .agg(
            F.sum("messages").alias("hits"),
            F.sum(when(col("decides"), col("messages")).otherwise(0)).alias("wins"),
        )
        .withColumn("status", status.otherwise("live"))
    )


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicting labels that match the same raw value.

    ``is_tie`` marks labels of equal length, where declaration order breaks the tie.
    """
    rules = read_rules(spark, data_dir)
    labels = array_distinct(
        apply_by_field(matching_labels, rules, rules.label_fields)["label"]
    )
    candidate_labels = when(
        apply_by_field(capture, rules, rules.label_fields).isNull(), labels
    )
    return (
        _count_raw_values(spark, data_dir, rules, rules.label_fields)
        .withColumn("labels", pushdown_barrier(candidate_labels))
        .withColumn("winning_label", get("labels", 0))
        .withColumn(
            "losing_label", explode(array_remove("labels", col("winning_label")))
        )
        .groupBy("field_name", "winning_label", "losing_label")
        .agg(F.sum("messages").alias("messages"), count("*").alias("spellings"))
        .withColumn("is_tie", length("winning_label") == length("losing_label"))
    )


def _count_raw_values(
    spark: SparkSession, data_dir: str, rules: RuleSet, field_names: tuple[str, ...]
) -> DataFrame:
    return (
        explode_field_texts(
            load_expanded_records(spark, data_dir, rules, field_names),
            field_names,
            "record_id",
        )
        .groupBy("field_name", "raw_text")
        .agg(count("*").alias("messages"), F.min("record_id").alias("first_record_id"))
    )


def _rule_match_structs(
    kind: str, rule_ids: Column, kind_has_precedence: Column
) -> Column:
    return transform(
        rule_ids,
        lambda rule_id, rank: struct(
            lit(kind).alias("rule_kind"),
            rule_id.alias("rule_id"),
            (kind_has_precedence & (rank == 0)).alias("decides"),
        ),
    )
