"""Field coverage and schema drift reports for scraped data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    get,
    inline_outer,
    isnotnull,
    lag,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from specsift.functions import payloads
from specsift.functions.fields import raw, raw_column_name
from specsift.functions.text import text_array
from specsift.functions.times import utc_week_start
from specsift.functions.urls import extract_host
from specsift.operators.normalize import with_resolution
from specsift.plans.listings import load_expanded_records, load_cleaner
from specsift.rules.rule_set import RuleSet
from specsift.sources.tables import read_messages, read_rules

# Weeks with fewer messages than this are too small a sample to flag a coverage drop.
_MIN_WEEKLY_MESSAGES = 20


def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each field with rules, measure how often it is scraped and how often it is resolved."""
    rules = read_rules(spark, data_dir)
    records = load_expanded_records(
        spark, data_dir, rules, rules.ruled_fields
    ).withColumn("listed", concat("null_names", "nested_names"))
    all_fields = spark.range(1).select(
        explode(text_array(rules.ruled_fields)).alias("field_name")
    )
    has_text = isnotnull("raw_text")
    method = col("method")
    is_null_or_nested = array_contains("listed", col("field_name"))
    resolve_rate = try_divide(
        _count_messages_where(method != "none"), _count_messages_where(has_text)
    )
    return (
        _count_raw_values(records, rules, is_present=has_text | is_null_or_nested)
        .unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            _count_messages_where(~col("is_present")).alias("absent"),
            _count_messages_where(col("is_present") & ~has_text).alias("not_text"),
            _count_messages_where(method == "capture").alias("by_capture"),
            _count_messages_where(method == "label").alias("by_label"),
            _count_messages_where(has_text & (method == "none")).alias("unresolved"),
            count_distinct("resolved").alias("distinct_values"),
            resolve_rate.alias("resolve_rate"),
        )
    )


def field_coverage_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect broken scrapers from week-over-week drops in a shop's field coverage.

    Returns coverage per shop and week for each field with rules. A drop is flagged if the previous
    week's coverage was at least 50% and the current week's is less than half of that.
    """
    rules = read_rules(spark, data_dir)
    records = load_expanded_records(
        spark, data_dir, rules, ["URL", *rules.ruled_fields]
    ).withColumns(
        {"shop": extract_host(raw("URL")), "week": utc_week_start(col("sent_at"))}
    )
    # Window partitions stay small: after aggregation, each has only one row per week.
    week_window = Window.partitionBy("shop", "field_name").orderBy("week")
    prev_row = lag(struct("week", "messages", "resolved")).over(week_window)
    weekly = (
        _count_raw_values(records, rules, shop=col("shop"), week=col("week"))
        .groupBy("shop", "week", "field_name")
        .agg(
            F.sum("messages").alias("messages"),
            _count_messages_where(isnotnull("resolved")).alias("resolved"),
        )
        .withColumn(
            "before", when(date_add(prev_row["week"], 7) == col("week"), prev_row)
        )
    )
    messages = col("messages")
    resolved = col("resolved")
    prev_messages = col("before.messages")
    prev_resolved = col("before.resolved")
    is_drop = (
        (messages >= _MIN_WEEKLY_MESSAGES)
        & (prev_messages >= _MIN_WEEKLY_MESSAGES)
        & (2 * prev_resolved >= prev_messages)
        & (
            _multiply_exact(2 * resolved, prev_messages)
            < _multiply_exact(prev_resolved, messages)
        )
    )
    return weekly.select(
        "shop",
        "week",
        "field_name",
        messages,
        resolved,
        (resolved / messages).alias("coverage"),
        (prev_resolved / prev_messages).alias("previous_coverage"),
        coalesce(is_drop, lit(False)).alias("is_drop"),
    )


def unknown_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payload fields that cleaning silently drops, by shop, to detect schema drift."""
    known_names = load_cleaner(spark, data_dir).known_names
    url = get(F.filter("members", lambda member: member["name"] == "URL"), 0)["text"]
    unknown_members = F.filter(
        "members", lambda member: ~member["name"].isin(known_names)
    )
    return (
        read_messages(spark, data_dir)
        .select("sent_at", payloads.members(col("payload")).alias("members"))
        .select(
            "sent_at", extract_host(url).alias("shop"), unknown_members.alias("unknown")
        )
        .select("sent_at", "shop", inline_outer("unknown"))
        .filter(isnotnull("name"))
        .groupBy("shop", col("name").alias("field_name"))
        .agg(
            count("*").alias("messages"),
            count_if(col("kind").isin(*payloads.NESTED)).alias("nested_values"),
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
        )
    )


def _count_raw_values(
    records: DataFrame, rules: RuleSet, **group_by: Column
) -> DataFrame:
    """Count messages by field, nullable raw value and ``group_by``; resolve once per group."""
    raw_values = array(*map(raw_column_name, rules.ruled_fields)).cast("array<string>")
    counts = (
        records.select("*", posexplode(raw_values).alias("position", "raw_text"))
        .withColumn("field_name", get(text_array(rules.ruled_fields), "position"))
        .groupBy(
            "field_name",
            "raw_text",
            *(column.alias(name) for name, column in group_by.items())
        )
        .agg(count("*").alias("messages"))
    )
    return with_resolution(counts, rules)


def _count_messages_where(condition: Column) -> Column:
    return F.sum(when(condition, col("messages")).otherwise(0))


def _multiply_exact(left: Column, right: Column) -> Column:
    """Multiply two counts as exact decimals to avoid bigint overflow."""
    return left.cast("decimal(19,0)") * right.cast("decimal(19,0)")
