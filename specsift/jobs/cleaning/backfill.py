"""Build a cleaned table partitioned by day, and backfill date ranges with different rules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from specsift.functions.times import utc_date, in_date_range
from specsift.plans.listings import load_cleaner
from specsift.rules.record_types import CORE_SPECS, DISPLAY, NEXT_DISPLAY_PROFILE
from specsift.sources.saved_tables import save_table
from specsift.sources.storage import resolve_output_folder
from specsift.sources.tables import read_messages


def clean_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    profile: str,
    days: tuple[date, date] | None = None,
) -> DataFrame:
    """Clean messages under a profile into the table ``cleaned_by_day``, and return the table.

    If ``days`` (an inclusive UTC date range) is given, only messages sent in that range are read,
    and only their partitions are overwritten. Otherwise, the whole table is overwritten.
    """
    messages = read_messages(spark, data_dir)
    if days:
        start_date, end_date = days
        if start_date > end_date:
            raise ValueError(
                f"the first day {start_date} is after the last day {end_date}"
            )
        messages = messages.filter(in_date_range(col("sent_at"), start_date, end_date))
    cleaned = (
        load_cleaner(spark, data_dir, profile)
        .table(messages)
        .drop("msg_key", "payload")
    )
    cleaned_by_day = cleaned.withColumns(
        {"profile": lit(profile), "day": utc_date(col("sent_at"))}
    )
    return save_table(
        cleaned_by_day,
        output_dir,
        "cleaned_by_day",
        partition_by="day",
        keep_other_partitions=bool(days),
    )


def backfill_rule_change(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    profile: str = NEXT_DISPLAY_PROFILE,
    days: tuple[date, date] = (date(2025, 2, 15), date(2025, 3, 15)),
) -> DataFrame:
    """Build the cleaned table with the current rules, then backfill a date range with new rules.

    Returns every message in the table with the profile that last cleaned it.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    clean_days(spark, data_dir, output_dir, DISPLAY.name)
    return clean_days(spark, data_dir, output_dir, profile, days).select(
        "record_id",
        "day",
        "profile",
        "outcome",
        "listing_key",
        "brand",
        "panel_type",
        *CORE_SPECS,
    )
