"""Schemas and readers for the tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from specsift.functions.text import snake_case
from specsift.rules.record_types import DISPLAY, PORT_FIELDS, STAND_FIELDS
from specsift.rules.rule_set import (
    CaptureRule,
    ExpandRule,
    GroupRule,
    LabelRule,
    RuleSet,
)
from specsift.sources.storage import join_path

# Rules are compiled into query plan expressions, so a profile must stay small.
MAX_RULES = 10_000

MESSAGE_SCHEMA = (
    "record_id bigint, sent_at timestamp_ntz, msg_key string, payload string"
)

# Database table schema: these groups are structs, and all other fields are top-level columns.
STORED_GROUPS = {"Ergonomics": STAND_FIELDS, "Connectivity": PORT_FIELDS}
STORED_FLAT_FIELDS = tuple(
    name for name in DISPLAY.fields if name not in (*STAND_FIELDS, *PORT_FIELDS)
)


def _string_columns_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"{snake_case(name)} string" for name in names)


SCHEMAS = {
    "raw_listings": MESSAGE_SCHEMA,
    "raw_drives": MESSAGE_SCHEMA,
    "dead_letters": "letter_id bigint, sent_at timestamp_ntz, msg_key string, payload string",
    "stored_listings": (
        f"listing_key string, {_string_columns_ddl(STORED_FLAT_FIELDS)}, "
        f"ergonomics struct<{_string_columns_ddl(STAND_FIELDS)}>, "
        f"connectivity struct<{_string_columns_ddl(PORT_FIELDS)}>"
    ),
    "brand_reviews": "review_id bigint, record_id bigint, brand string",
    "match_reviews": (
        "review_id bigint, record_id_a bigint, record_id_b bigint, same_product boolean"
    ),
    "label_rules": (
        "rule_id bigint, profile string, field_name string, label string, pattern string"
    ),
    "capture_rules": (
        "rule_id bigint, profile string, field_name string, pattern string, joiner string"
    ),
    "expand_rules": (
        "rule_id bigint, profile string, packed_field string, separators string, pattern string, "
        "target_field string"
    ),
    "group_rules": "rule_id bigint, profile string, group_name string, field_name string",
}

_RULE_TABLES = {
    "label_rules": LabelRule,
    "capture_rules": CaptureRule,
    "expand_rules": ExpandRule,
    "group_rules": GroupRule,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data folder. It may be one file or a folder of files."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_messages(
    spark: SparkSession, data_dir: str, name: str = "raw_listings"
) -> DataFrame:
    """Read a table of messages with at least one partition per core."""
    return repartition_to_cores(read_table(spark, data_dir, name))


def repartition_to_cores(messages: DataFrame, splits: int | None = None) -> DataFrame:
    """Repartition messages to one partition per core if there are fewer input splits than cores.

    Cleaning a message costs far more than shuffling it, so a small input is worth one shuffle. Pass
    ``splits`` when Spark cannot determine the number of non-empty splits, such as for a stream.
    """
    num_cores = messages.sparkSession.sparkContext.defaultParallelism
    splits = messages.rdd.getNumPartitions() if splits is None else splits
    return messages if splits >= num_cores else messages.repartition(num_cores)


def estimate_partition_count(spark: SparkSession, data_dir: str, *names: str) -> int:
    """Return the configured shuffle partition count, or a lower one if the tables are small.

    Used to size streaming state and buckets, whose partition counts Spark cannot adjust later.
    """
    splits = sum(
        read_table(spark, data_dir, name).rdd.getNumPartitions() for name in names
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(shuffle_partitions, max(splits, spark.sparkContext.defaultParallelism))


def read_rules(
    spark: SparkSession, data_dir: str, profile: str = DISPLAY.name
) -> RuleSet:
    """Load one profile from the four rule tables.

    The tables are read in one scan, and each rule's type is inferred from its non-null columns.
    """
    columns = dict.fromkeys(
        column for name in _RULE_TABLES for column in SCHEMAS[name].split(", ")
    )
    rows = (
        spark.read.schema(", ".join(columns))
        .parquet(*(table_path(data_dir, name) for name in _RULE_TABLES))
        .filter(col("profile") == profile)
        .coalesce(1)
        .take(MAX_RULES + 1)
    )
    if len(rows) > MAX_RULES:
        raise ValueError(f"profile {profile!r} has more than {MAX_RULES} rules")

    def extract_rules(rule_type: type) -> list:
        rules = (
            rule_type(*(row[column] for column in rule_type._fields)) for row in rows
        )
        return [rule for rule in rules if None not in rule]

    return RuleSet(*map(extract_rules, _RULE_TABLES.values()))
