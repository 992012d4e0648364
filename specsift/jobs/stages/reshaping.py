"""Standalone expansion and nesting stages. Both restructure records without normalizing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from specsift.functions.fields import raw
from specsift.functions.text import snake_case
from specsift.operators.expand import expand, expand_payload, split_tokens
from specsift.operators.nest import nest, nest_payload
from specsift.operators.outline import with_member_texts
from specsift.plans.listings import load_decoded_records
from specsift.rules.record_types import DISPLAY, PORT_FIELDS
from specsift.rules.rule_set import PackedField
from specsift.sources.tables import read_messages, read_rules

_ADJUSTMENTS = (
    "HeightAdjustment",
    "TiltAdjustment",
    "SwivelAdjustment",
    "PivotAdjustment",
)


def expand_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ``Ergonomics`` on newlines into one field per stand adjustment."""
    return _unpack(spark, data_dir, "Ergonomics", "\n", _ADJUSTMENTS)


def expand_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ``Connectors`` on newlines and commas into one field per port type."""
    return _unpack(spark, data_dir, "Connectors", "\n,", PORT_FIELDS)


def nest_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest the raw values of every readable message into the groups of the output record.

    Compare with a published record to see what the source page stated directly for each field.
    """
    groups = read_rules(spark, data_dir).groups
    fields = dict.fromkeys(
        [*DISPLAY.fields, *(name for members in groups.values() for name in members)]
    )
    raw_cols = (raw(name).alias(snake_case(name)) for name in fields)
    return nest(
        load_decoded_records(spark, data_dir, fields).select("record_id", *raw_cols),
        groups,
    )


def expand_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand packed fields within each JSON payload, preserving unknown fields.

    Returns each message with its new payload and a listing of that payload's ``members``.
    """
    messages = read_messages(spark, data_dir).drop("sent_at")
    packed_fields = read_rules(spark, data_dir).packed_fields.values()
    return with_member_texts(expand_payload(messages, packed_fields))


def nest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest fields into groups within each JSON payload, preserving ungrouped fields.

    Returns each message with its new payload and a listing of that payload's ``members``.
    """
    messages = read_messages(spark, data_dir).drop("sent_at")
    groups = read_rules(spark, data_dir).groups
    return with_member_texts(nest_payload(messages, groups), groups)


def _unpack(
    spark: SparkSession,
    data_dir: str,
    field_name: str,
    default_separators: str,
    output_fields: Sequence[str],
) -> DataFrame:
    fallback = PackedField(field_name, default_separators, targets={})
    packed = read_rules(spark, data_dir).packed_fields.get(field_name, fallback)
    records = load_decoded_records(
        spark, data_dir, [field_name, *packed.targets, *output_fields]
    )
    return expand(
        records.withColumn("tokens", size(split_tokens(packed))), [packed]
    ).select(
        "record_id",
        "tokens",
        *(raw(target).alias(snake_case(target)) for target in output_fields)
    )
