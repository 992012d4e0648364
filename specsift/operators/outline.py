"""Summarize the structure of published payloads to verify what consumers will receive."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    map_entries,
    size,
    sort_array,
    transform,
    transform_keys,
)

from specsift.functions import payloads
from specsift.functions.expressions import pushdown_barrier, bind_once

_JSON_OBJECT_TYPE = "map<string,string>"


def with_member_paths(published: DataFrame, groups: Iterable[str]) -> DataFrame:
    """Parse each ``payload`` and add ``member_paths`` and ``null_members``.

    ``member_paths`` is a sorted, comma-separated list of the top-level keys and the ``Group.Field``
    paths of group members. ``null_members`` counts the paths whose value is JSON null.
    """
    members = concat(map_entries("_top_level"), *map(_group_members, groups))
    return (
        published.withColumn("_top_level", from_json("payload", _JSON_OBJECT_TYPE))
        .withColumn("_members", members)
        .select(
            *published.columns,
            array_join(sort_array("_members.key"), ",").alias("member_paths"),
            (size("_members") - size(array_compact("_members.value"))).alias(
                "null_members"
            ),
        )
    )


def with_member_texts(messages: DataFrame, groups: Iterable[str] = ()) -> DataFrame:
    """Add ``members``, with one line per member of the ``payload`` and its groups, sorted.

    Each line is ``path=text``, or just the path if the member has no text value.
    """

    def format_entry(entry: Column) -> Column:
        return _format_member(entry["key"], payloads.scalar_text(entry["value"]))

    def format_group(group: str) -> Column:
        def parse_entries(value: Column) -> Column:
            json = coalesce(payloads.scalar_text(value), payloads.strip_markers(value))
            return map_entries(from_json(json, _JSON_OBJECT_TYPE))

        return transform(
            bind_once(col("_top_level")[group], parse_entries),
            lambda entry: _format_member(
                concat(lit(f"{group}."), entry["key"]), entry["value"]
            ),
        )

    lines = concat(
        transform(map_entries("_top_level"), format_entry), *map(format_group, groups)
    )
    return (
        messages.withColumn("payload", pushdown_barrier(col("payload")))
        .withColumn("_top_level", payloads.parse_marked_values(col("payload")))
        .withColumn("members", array_join(sort_array(lines), "\n"))
        .drop("_top_level")
    )


def _format_member(path: Column, text: Column) -> Column:
    return coalesce(concat(path, lit("="), text), path)


def _group_members(group: str) -> Column:
    members = from_json(col("_top_level")[group], _JSON_OBJECT_TYPE)
    return map_entries(
        transform_keys(members, lambda key, _: concat(lit(f"{group}."), key))
    )
