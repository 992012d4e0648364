"""Standalone stages for validating, routing and quarantining messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sort_array, when

from specsift.functions.expressions import first_match, null_string
from specsift.functions.fields import is_present, is_resolved, raw
from specsift.operators.decode import decode
from specsift.operators.normalize import normalize, null_fields_with_rules
from specsift.operators.route import route
from specsift.plans.listings import load_cleaner
from specsift.plans.outcomes import MALFORMED_JSON, NON_SCALAR_VALUE, NULL_VALUE
from specsift.rules.checks import missing_names
from specsift.rules.record_types import DISPLAY, ENOUGH_CORE_SPECS
from specsift.sources.saved_tables import save_table
from specsift.sources.tables import read_messages, read_rules

_FAILING_STAGE = {
    MALFORMED_JSON: "decode",
    NON_SCALAR_VALUE: "expand",
    NULL_VALUE: "normalize",
}


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each message has the required fields, and report any that are missing.

    Only presence is checked. An unreadable payload fails, with null ``missing_names``.
    """
    check = DISPLAY.first_check
    return decode(read_messages(spark, data_dir), check.names).select(
        "record_id",
        check.holds(is_present).alias("passes"),
        when(col("readable"), missing_names(check, is_present)).alias("missing_names"),
    )


def require_k_of_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the two-of-four check on core specs before and after normalization.

    Failing both means the source page lists too few specs; failing only the second means the
    message has spellings that the rules do not cover.
    """
    check = ENOUGH_CORE_SPECS
    records = decode(read_messages(spark, data_dir), check.names)
    return normalize(records, read_rules(spark, data_dir), check.names).select(
        "record_id",
        check.count(is_present).alias("present_specs"),
        check.count(is_resolved).alias("resolved_specs"),
        check.holds(is_present).alias("passes_raw"),
        check.holds(is_resolved).alias("passes"),
    )


def route_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route raw messages, unchanged, to the invalid, television, monitor or other branch.

    Saves and returns the ``branches`` table, partitioned by branch.
    """
    check = DISPLAY.first_check
    records = decode(read_messages(spark, data_dir), [*check.names, "Category"])
    branch_conditions = {
        "invalid": ~check.holds(is_present),
        "television": raw("Category") == "Television",
        "monitor": raw("Category") == "Monitor",
    }
    routed = route(records, branch_conditions, otherwise="other")
    messages = routed.select("record_id", "sent_at", "branch", "msg_key", "payload")
    return save_table(messages, output_dir, "branches", partition_by="branch").drop(
        "sent_at"
    )


def quarantine_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine messages that cannot be processed, recording the failing stage and invalid fields.

    Saves and returns the ``quarantine`` table, which includes each original payload.
    """
    cleaner = load_cleaner(spark, data_dir)
    records = decode(read_messages(spark, data_dir), cleaner.names_read(fields=()))
    outcome = col("outcome")
    stage_cases = (
        (outcome == reason, stage) for reason, stage in _FAILING_STAGE.items()
    )
    bad_fields = when(outcome == NON_SCALAR_VALUE, col("nested_names")).when(
        outcome == NULL_VALUE, null_fields_with_rules(cleaner.rules)
    )
    quarantined = (
        cleaner.assess(records)
        .filter(outcome.isin(*_FAILING_STAGE))
        .select(
            "record_id",
            outcome.alias("reject_reason"),
            first_match(stage_cases, null_string()).alias("stage"),
            array_join(sort_array(bad_fields), ",").alias("bad_fields"),
            col("payload").alias("raw_payload"),
        )
    )
    return save_table(quarantined, output_dir, "quarantine")
