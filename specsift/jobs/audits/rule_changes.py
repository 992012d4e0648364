"""Impact analysis for switching to a different rule set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    equal_null,
    inline,
    isnull,
    size,
    struct,
    when,
)

from specsift.functions.fields import raw, raw_column_name
from specsift.functions.text import text_array
from specsift.operators.decode import decode
from specsift.plans.cleaner import Cleaner
from specsift.plans.listings import load_cleaner
from specsift.plans.outcomes import EARLY_REJECTS, NON_SCALAR_VALUE
from specsift.rules.record_types import DISPLAY, NEXT_DISPLAY_PROFILE
from specsift.sources.tables import read_messages

_RULE_INDEPENDENT_REJECTS = (*EARLY_REJECTS, NON_SCALAR_VALUE)


def rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    old_profile: str = DISPLAY.name,
    new_profile: str = NEXT_DISPLAY_PROFILE,
) -> DataFrame:
    """List every outcome and cleaned value that would be gained, lost or changed by the new rules.

    Each message is parsed once and cleaned under both profiles in the same task, avoiding a join.
    Messages and fields that cannot differ between the profiles are pruned early.
    """
    compared_columns = ["outcome", *DISPLAY.columns]
    old_cleaner, new_cleaner = (
        load_cleaner(spark, data_dir, profile) for profile in (old_profile, new_profile)
    )
    records = decode(
        read_messages(spark, data_dir),
        [*old_cleaner.names_read(), *new_cleaner.names_read()],
    )
    records = _mask_unaffected_fields(records.drop("payload"), old_cleaner, new_cleaner)
    # Expansion overwrites these columns, so keep a copy for the second profile.
    overwritten_columns = sorted(
        {"null_names", *map(raw_column_name, old_cleaner.rules.expansion_fields)}
    )
    passthrough_columns = [
        column for column in records.columns if column not in overwritten_columns
    ]
    records = records.withColumn("as_decoded", struct(*overwritten_columns))
    baseline = (
        old_cleaner.table_of_records(records, DISPLAY.columns)
        .filter(~col("outcome").isin(*_RULE_INDEPENDENT_REJECTS))
        .select(
            *passthrough_columns,
            "as_decoded.*",
            array(*compared_columns).alias("old_value")
        )
    )
    comparison = new_cleaner.table_of_records(baseline, DISPLAY.columns).withColumn(
        "new_value", array(*compared_columns)
    )
    value_pairs = arrays_zip(
        text_array(compared_columns).alias("item"), "old_value", "new_value"
    )
    change_kind = when(isnull("old_value"), "gained").when(isnull("new_value"), "lost")
    return (
        comparison.select("record_id", inline(value_pairs))
        .filter(~equal_null("old_value", "new_value"))
        .withColumn("change_kind", change_kind.otherwise("changed"))
    )


def _mask_unaffected_fields(
    records: DataFrame, old_cleaner: Cleaner, new_cleaner: Cleaner
) -> DataFrame:
    """Null out fields that both profiles resolve identically and no check or expansion reads.

    Such a field differs only if one profile rejects the message for a JSON null and the other does
    not, so messages containing a JSON null keep all their raw values.
    """
    always_read_fields = {
        *old_cleaner.names_read(fields=()),
        *new_cleaner.names_read(fields=()),
    }
    unaffected_fields = [
        name
        for name in DISPLAY.fields
        if name not in always_read_fields
        and _ranked_rules(old_cleaner, name) == _ranked_rules(new_cleaner, name)
    ]
    has_null = size("null_names") > 0
    masked_columns = {
        raw_column_name(name): when(has_null, raw(name)) for name in unaffected_fields
    }
    return records.withColumns(masked_columns)


def _ranked_rules(cleaner: Cleaner, field_name: str) -> list[list[tuple]]:
    """Return a field's capture and label rules by priority, zeroing IDs as they only set order."""
    rules = cleaner.rules.for_field(field_name)
    return [
        [rule._replace(rule_id=0) for rule in rule_group]
        for rule_group in (rules.captures, rules.labels)
    ]
