"""Audit packed list expansion for dropped tokens and overwritten values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    count_if,
    equal_null,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from specsift.functions.expressions import pushdown_barrier
from specsift.functions.resolution import apply_by_field, resolve
from specsift.functions.text import ascii_lower, strip_blanks
from specsift.operators.expand import (
    matches_any_pattern,
    get_expansion_candidates,
    split_tokens,
)
from specsift.plans.listings import load_decoded_records
from specsift.rules.rule_set import PackedField
from specsift.sources.tables import read_rules


def lost_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count packed list tokens that match no target field and are dropped during expansion.

    Tokens are trimmed and lowercased in the output.
    """
    packed_fields = read_rules(spark, data_dir).packed_fields
    dropped_by_field = array(
        *(
            struct(lit(name), _dropped_tokens(field))
            for name, field in packed_fields.items()
        )
    )
    # The arrays are sorted, so a token's first occurrence in a message differs from its predecessor.
    is_first_occurrence = ~col("token").eqNullSafe(get("lost", col("position") - 1))
    return (
        load_decoded_records(spark, data_dir, packed_fields)
        .select(
            inline(
                dropped_by_field.cast(
                    "array<struct<packed_field:string,lost:array<string>>>"
                )
            )
        )
        .select("*", posexplode("lost").alias("position", "token"))
        .groupBy("packed_field", "token")
        .agg(
            count("*").alias("occurrences"),
            count_if(is_first_occurrence).alias("messages"),
        )
    )


def expansion_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages where a packed list changes the normalized value of an explicitly set field.

    ``packed_value`` takes precedence during cleaning.
    """
    rules = read_rules(spark, data_dir)
    records = load_decoded_records(spark, data_dir, rules.expansion_fields)
    resolved_values = struct(
        apply_by_field(resolve, rules, rules.target_fields, "own_text").alias(
            "own_value"
        ),
        apply_by_field(resolve, rules, rules.target_fields, "token").alias(
            "packed_value"
        ),
    )
    return (
        get_expansion_candidates(records, rules, rules.target_fields, "record_id")
        .dropna(subset=["own_text", "token"])
        .withColumn("values", pushdown_barrier(resolved_values))
        .select("record_id", "field_name", "own_text", "token", "values.*")
        .filter(~equal_null("own_value", "packed_value"))
    )


def _dropped_tokens(packed_field: PackedField) -> Column:
    patterns = [
        pattern for patterns in packed_field.targets.values() for pattern in patterns
    ]
    unmatched = F.filter(
        split_tokens(packed_field), lambda token: ~matches_any_pattern(token, patterns)
    )
    normalized = transform(unmatched, lambda token: ascii_lower(strip_blanks(token)))
    return sort_array(array_remove(normalized, ""))
