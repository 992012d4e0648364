"""Nest flat fields into groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    map_filter,
    octet_length,
    struct,
    substr,
    to_json,
    transform_values,
    when,
)

from specsift.functions.expressions import bind_once
from specsift.functions.payloads import json_object, parse_marked_values, scalar_text
from specsift.functions.text import snake_case


def nest(df: DataFrame, groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Move each group's columns into a struct, in the group's field order.

    Groups and fields are identified by their payload names. A group's struct is never null and
    replaces any column of the same name. For JSON output, see
    :func:`specsift.functions.payloads.nested_json`.
    """
    group_columns = {
        snake_case(group): list(map(snake_case, names))
        for group, names in groups.items()
    }
    excluded = {
        *group_columns,
        *(column for columns in group_columns.values() for column in columns),
    }
    return df.select(
        *(column for column in df.columns if column not in excluded),
        *(struct(*columns).alias(group) for group, columns in group_columns.items()),
    )


def nest_payload(messages: DataFrame, groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Apply :func:`nest` to the JSON ``payload`` column. Ungrouped fields keep their JSON value.

    Grouped values are converted to strings: JSON null becomes ``"null"``, and objects and arrays
    become the empty string. Empty groups are included. An unparseable payload becomes null.
    """
    grouped_names = [*groups, *(name for names in groups.values() for name in names)]

    def serialize_groups(string_values: Column) -> Column:
        group_structs = (
            struct(*(string_values[name].alias(name) for name in names)).alias(group)
            for group, names in groups.items()
        )
        return to_json(struct(*group_structs), {"ignoreNullFields": "true"})

    def build_nested_json(values: Column) -> Column:
        if not groups:
            return json_object(values)
        ungrouped = map_filter(values, lambda name, _: ~name.isin(grouped_names))
        grouped = map_filter(values, lambda name, _: name.isin(grouped_names))
        groups_json = bind_once(transform_values(grouped, _as_string), serialize_groups)
        return bind_once(
            bind_once(ungrouped, json_object),
            lambda obj: _merge_json_objects(obj, groups_json),
        )

    return messages.withColumn(
        "payload", bind_once(parse_marked_values(col("payload")), build_nested_json)
    )


def _as_string(_: Column, value: Column) -> Column:
    return when(isnull(value), "null").otherwise(coalesce(scalar_text(value), lit("")))


def _merge_json_objects(left: Column, right: Column) -> Column:
    """Concatenate the members of two JSON object strings. ``right`` must not be an empty object."""
    # Slice bytes rather than characters to avoid scanning the whole string.
    prefix = substr(left.cast("binary"), lit(1), octet_length(left) - 1).cast("string")
    merged = concat(prefix, lit(","), substr(right, lit(2)))
    return when(left == "{}", right).otherwise(merged)
