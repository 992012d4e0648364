"""Decode JSON payloads into records; see :mod:`specsift.functions.fields` for the record schema."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    get,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from specsift.functions import payloads
from specsift.functions.expressions import (
    pushdown_barrier,
    first_match,
    null_string,
    memoize_expression,
    bind_once,
)
from specsift.functions.fields import is_present, raw, raw_column_name
from specsift.functions.text import text_array

_CORRUPT_RECORD_COLUMN = "_corrupt_record"


def string_struct(names: Iterable[str]) -> StructType:
    """Build a schema with one string field per name."""
    return StructType([StructField(name, StringType()) for name in names])


def decode(messages: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add ``readable``, ``null_names``, ``nested_names`` and a raw column for each requested field.

    Most payloads contain only string values. These are parsed once, skipping fields that were not
    requested. Only the remaining payloads are first split into members and rewritten as strings.
    """
    names = list(dict.fromkeys(names))
    corrupt_column = _CORRUPT_RECORD_COLUMN + max(names, key=len, default="")
    options = {**payloads.STRICT_JSON, "columnNameOfCorruptRecord": corrupt_column}
    normalized_payload = coalesce("_irregular.as_strings", "payload")
    parsed = from_json(
        normalized_payload, string_struct([*names, corrupt_column]), options
    )
    renamed = parsed.cast(
        string_struct([*map(raw_column_name, names), _CORRUPT_RECORD_COLUMN])
    )
    return (
        messages.select("*", _irregular_payload())
        .select("*", pushdown_barrier(renamed).alias("_parsed"))
        .selectExpr(
            "*",
            f"IF(_parsed.{_CORRUPT_RECORD_COLUMN} IS NULL, _parsed, NULL) AS _record",
        )
        .selectExpr(
            "* EXCEPT (_irregular, _parsed, _record)",
            "_record IS NOT NULL AS readable",
            "coalesce(_irregular.null_names, array()) AS null_names",
            "coalesce(_irregular.nested_names, array()) AS nested_names",
            *(f"_record.{raw_column_name(name)}" for name in names),
        )
    )


def explode_members(messages: DataFrame) -> DataFrame:
    """Explode readable messages by top-level field, adding ``name``, ``kind`` and ``text``."""
    return messages.select("*", inline(payloads.members(col("payload"))))


def explode_field_texts(
    records: DataFrame, names: Iterable[str], *keep: str | Column
) -> DataFrame:
    """Return one row per record and non-null field: ``keep``, ``field_name`` and ``raw_text``."""
    names = list(names)
    raw_values = array(*map(raw_column_name, names)).cast("array<string>")
    field_name = get(text_array(names), "_position")
    return (
        records.select("*", posexplode(raw_values).alias("_position", "raw_text"))
        .filter("raw_text IS NOT NULL")
        .select(*keep, field_name.alias("field_name"), "raw_text")
    )


def restore_renamed_fields(
    records: DataFrame, former_names: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Fill each missing field from the first of its former names that is present.

    A field that is present, even as JSON null, is never overwritten. Adds a ``repaired`` flag that
    indicates whether any field was renamed.
    """
    records = records.withColumn("repaired", lit(False))
    for name, candidates in former_names.items():
        records = _restore_renamed_field(records, name, candidates)
    return records


def _restore_renamed_field(
    records: DataFrame, name: str, candidates: Sequence[str]
) -> DataFrame:
    matched_name = first_match(
        ((is_present(former), former) for former in candidates), null_string()
    )
    source = col("_source")

    def rename_field(field_name: Column) -> Column:
        return when(field_name == source, name).otherwise(field_name)

    restored_value = first_match(
        ((source == former, raw(former)) for former in candidates), raw(name)
    )
    former_columns = {
        raw_column_name(old): when(~source.eqNullSafe(old), raw(old))
        for old in candidates
    }
    updates = {
        raw_column_name(name): restored_value,
        "null_names": transform("null_names", rename_field),
        "nested_names": transform("nested_names", rename_field),
        "repaired": col("repaired") | source.isNotNull(),
    }
    return (
        records.withColumn("_source", when(~is_present(name), matched_name))
        .withColumns(former_columns | updates)
        .drop("_source")
    )


@memoize_expression
def _irregular_payload() -> Column:
    """Normalize a payload for :func:`decode` if it may have non-string values, else return null."""

    def normalize_members(members: Column) -> Column:
        return struct(
            to_json(map_from_arrays(members["name"], members["text"])).alias(
                "as_strings"
            ),
            payloads.names_of_kind(members, payloads.JSON_NULL).alias("null_names"),
            payloads.names_of_kind(members, *payloads.NESTED).alias("nested_names"),
        )

    payload = col("payload")
    normalized = bind_once(payloads.members(payload), normalize_members)
    return when(payloads.may_contain_unquoted_value(payload), normalized).alias(
        "_irregular"
    )
