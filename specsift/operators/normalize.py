"""Record-level normalization."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    isnotnull,
    size,
    struct,
    when,
)

from specsift.functions.expressions import struct_pushdown_barrier
from specsift.functions.fields import clean_column_name, raw, raw_column_name
from specsift.functions.resolution import (
    apply_by_field,
    capture,
    label,
    apply_to_column,
    resolve,
)
from specsift.functions.text import text_array
from specsift.rules.rule_set import RuleSet


def normalize(
    records: DataFrame,
    rules: RuleSet,
    names: Iterable[str],
    passthrough: Collection[str] = (),
) -> DataFrame:
    """Add a clean column for each field in ``names``.

    Passthrough fields are copied as is, regardless of the rules. Other fields are resolved, and are
    null if they are missing, have no rules or match no rule.
    """

    def normalize_field(name: str) -> Column:
        if name in passthrough:
            return raw(name)
        return apply_to_column(resolve, raw_column_name(name), rules.for_field(name))

    return records.withColumns(
        {clean_column_name(name): normalize_field(name) for name in names}
    )


def resolve_columns(
    df: DataFrame, rules: RuleSet, columns: Mapping[str, str]
) -> DataFrame:
    """Replace raw text with resolved values. ``columns`` maps each column to its rule field."""
    if not columns:
        return df
    values = (
        apply_to_column(resolve, column, rules.for_field(name))
        for column, name in columns.items()
    )
    other_columns = [column for column in df.columns if column not in columns]
    return df.select(*other_columns, struct_pushdown_barrier(struct(*values), columns))


def has_nested_value() -> Column:
    """Return whether any field of the record, with or without rules, is an object or an array."""
    return size("nested_names") > 0


def null_fields_with_rules(rules: RuleSet) -> Column:
    """Return the JSON null fields that have rules. A record with any cannot be normalized."""
    return array_intersect("null_names", text_array(rules.ruled_fields))


def with_resolution(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Add the ``resolved`` value and its ``method`` to rows of ``field_name`` and ``raw_text``.

    The method is ``capture``, ``label`` or ``none``.
    """
    method = when(isnotnull("_capture"), "capture").when(isnotnull("resolved"), "label")
    return (
        df.withColumn("_capture", apply_by_field(capture, rules, rules.capture_fields))
        .withColumn(
            "resolved",
            coalesce("_capture", apply_by_field(label, rules, rules.label_fields)),
        )
        .withColumn("method", method.otherwise("none"))
        .drop("_capture")
    )
