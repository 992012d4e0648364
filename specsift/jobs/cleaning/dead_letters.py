"""Triage and replay messages exported from a dead-letter topic that recorded no reject reasons."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    size,
    when,
)

from specsift.functions import payloads
from specsift.functions.fields import is_present
from specsift.functions.times import utc_week_start
from specsift.operators.decode import decode, restore_renamed_fields
from specsift.operators.normalize import has_nested_value
from specsift.plans.cleaner import Cleaner
from specsift.plans.listings import load_cleaner
from specsift.plans.outcomes import MISSING_REQUIRED
from specsift.plans.outputs import (
    ACCEPTED_SCHEMA,
    select_accepted,
    to_envelopes,
    select_rejected,
)
from specsift.rules.checks import missing_names
from specsift.rules.record_types import CORE_SPECS, DISPLAY, NEXT_DISPLAY_PROFILE
from specsift.sources.endpoints import Folder
from specsift.sources.saved_tables import save_table
from specsift.sources.storage import join_path, materialize, resolve_output_folder
from specsift.sources.tables import STORED_GROUPS, read_messages, read_table

SKIPPED = "skipped"

# Field names that scrapers have used by mistake, in order of preference.
FORMER_NAMES = {"FoundTime": ("FoundEpoch",), "URL": ("url", "Url")}


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer why dead letters failed, and count them by week, cause and set of missing fields."""
    check = DISPLAY.first_check
    cause = (
        when(isnull("payload"), "no_payload")
        .when(~col("readable"), "unreadable")
        .when(_is_already_nested(), "already_nested")
        .when(~check.holds(is_present), MISSING_REQUIRED)
        .otherwise("other")
    )
    missing_fields = when(
        col("cause") == MISSING_REQUIRED, missing_names(check, is_present)
    )
    return (
        decode(read_messages(spark, data_dir, "dead_letters"), check.names)
        .withColumns({"week": utc_week_start(col("sent_at")), "cause": cause})
        .withColumn("missing_names", missing_fields.otherwise(""))
        .select("letter_id", "msg_key", "week", "cause", "missing_names")
        .distinct()
        .groupBy("week", "cause", "missing_names")
        .agg(
            count("*").alias("letters"),
            count_distinct("msg_key").alias("distinct_keys"),
            F.min("letter_id").alias("first_letter_id"),
        )
    )


def replay(dead_letters: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Restore renamed fields and reprocess messages. Returns envelopes with a ``repaired`` flag.

    A message that is unreadable, or is an output record rather than a raw scrape, gets the outcome
    ``skipped`` and keeps its original key and payload.
    """
    field_aliases = [name for names in FORMER_NAMES.values() for name in names]
    records = decode(
        dead_letters, [*cleaner.names_read(), *FORMER_NAMES, *field_aliases]
    )
    records = records.withColumn("skipped", ~col("readable") | _is_already_nested())
    envelopes = cleaner.envelopes_of_records(
        restore_renamed_fields(records, FORMER_NAMES),
        carried=["record_id", "sent_at", "msg_key", "skipped", "repaired"],
    )
    skipped_overrides = {
        "outcome": lit(SKIPPED),
        "repaired": lit(False),
        "listing_key": col("msg_key"),
        "payload": col("raw_payload"),
    }
    is_skipped = col("skipped")
    return envelopes.withColumns(
        {
            name: when(is_skipped, value).otherwise(col(name))
            for name, value in skipped_overrides.items()
        }
    ).drop("msg_key", "skipped")


def replay_dead_letters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    profile: str = NEXT_DISPLAY_PROFILE,
) -> DataFrame:
    """Recover dead letters by restoring their field names and cleaning them with newer rules.

    Recovered messages are appended to the accepted output ``recovered`` and never replayed again.
    The table ``still_rejected`` is overwritten with the messages that still fail, so the job can be
    rerun as the rules improve. Returns one row per dead letter.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    recovered_sink = Folder(join_path(output_dir, "recovered"))
    schema = f"{ACCEPTED_SCHEMA}, repaired boolean"
    cleaner = load_cleaner(spark, data_dir, profile)
    pending = (
        read_table(spark, data_dir, "dead_letters")
        .withColumnRenamed("letter_id", "record_id")
        .dropDuplicates(["record_id"])
        .join(recovered_sink.read_written(spark, schema), "record_id", "left_anti")
    )
    envelopes = materialize(replay(pending, cleaner))
    recovered_sink.write(select_accepted(envelopes), batch=f"replay-{uuid.uuid4().hex}")
    rejected = save_table(select_rejected(envelopes), output_dir, "still_rejected")

    output_columns = ("found_time", "brand", *CORE_SPECS)
    published = to_envelopes(recovered_sink.read_written(spark, schema), rejected)
    return cleaner.unpack(published, output_columns).select(
        col("record_id").alias("letter_id"),
        "repaired",
        "outcome",
        "listing_key",
        *output_columns,
    )


def _is_already_nested() -> Column:
    object_names = payloads.names_of_kind(
        payloads.members(col("payload")), payloads.OBJECT
    )
    has_every_group = size(array_except(lit(list(STORED_GROUPS)), object_names)) == 0
    return when(has_nested_value(), has_every_group).otherwise(False)
