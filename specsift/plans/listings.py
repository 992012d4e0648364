"""Base views of the display feed for reports.

Each view takes the names of the clean columns a report needs and cleans only those.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from specsift.functions.values import model_code
from specsift.operators.decode import decode
from specsift.operators.expand import expand
from specsift.operators.normalize import resolve_columns
from specsift.operators.skew import get_top_row_per_key
from specsift.plans.cleaner import Cleaner
from specsift.plans.outcomes import ACCEPTED
from specsift.rules.record_types import DISPLAY, RecordType
from specsift.rules.rule_set import RuleSet
from specsift.sources.tables import read_messages, read_rules

PRODUCT_KEY = ("brand", "model_code")


def load_cleaner(
    spark: SparkSession,
    data_dir: str,
    profile: str | None = None,
    record_type: RecordType = DISPLAY,
) -> Cleaner:
    """Create a cleaner with the rules of ``profile``, which defaults to the record type's name."""
    return Cleaner(
        record_type, read_rules(spark, data_dir, profile or record_type.name)
    )


def load_decoded_records(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> DataFrame:
    """Load all parseable messages and decode the given fields, without validation."""
    return decode(read_messages(spark, data_dir), names).filter("readable")


def load_expanded_records(
    spark: SparkSession, data_dir: str, rules: RuleSet, names: Iterable[str]
) -> DataFrame:
    """Load records with :func:`load_decoded_records` and expand their packed fields."""
    records = load_decoded_records(spark, data_dir, [*names, *rules.expansion_fields])
    return expand(records, rules.packed_fields.values())


def cleaned_listings(
    spark: SparkSession,
    data_dir: str,
    *columns: str,
    raw_texts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load all messages as ``record_id``, ``sent_at``, ``outcome``, ``listing_key`` and ``columns``."""
    cleaner = load_cleaner(spark, data_dir)
    cleaned = cleaner.table(read_messages(spark, data_dir), columns, raw_texts)
    return cleaned.drop("msg_key", "payload")


def filter_accepted(cleaned: DataFrame) -> DataFrame:
    """Filter a cleaned DataFrame to its accepted rows and drop ``outcome``."""
    return cleaned.filter(col("outcome") == ACCEPTED).drop("outcome")


def accepted_listings(
    spark: SparkSession,
    data_dir: str,
    *columns: str,
    raw_texts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load all accepted messages without deduplicating resent ones."""
    return filter_accepted(
        cleaned_listings(spark, data_dir, *columns, raw_texts=raw_texts)
    )


def load_current_listings(
    spark: SparkSession,
    data_dir: str,
    *columns: str,
    raw_texts: Mapping[str, str] | None = None,
    precedence: Column | str = "record_id",
) -> DataFrame:
    """Load accepted messages deduplicated by page, keeping the last to arrive by default.

    ``versions`` counts each page's accepted messages. Pages are scraped repeatedly, so fields that
    do not affect acceptance are resolved only after deduplication.
    """
    cleaner = load_cleaner(spark, data_dir)
    eager_fields = (*DISPLAY.passthrough, *DISPLAY.last_check.names)
    eager_columns = [
        column for column in columns if DISPLAY.columns[column] in eager_fields
    ]
    deferred_columns = {
        column: DISPLAY.columns[column]
        for column in columns
        if column not in eager_columns
    }
    cleaned = cleaner.table(
        read_messages(spark, data_dir),
        eager_columns,
        {**deferred_columns, **(raw_texts or {})},
    )
    accepted = filter_accepted(cleaned).drop("sent_at", "msg_key", "payload")
    deduplicated = get_top_row_per_key(
        accepted, ["listing_key"], precedence, count("*").alias("versions")
    )
    return resolve_columns(deduplicated, cleaner.rules, deferred_columns)


def with_product_key(listings: DataFrame) -> DataFrame:
    """Replace ``model_number`` with ``model_code`` and drop listings with an incomplete product key.

    The product key consists of a known brand and a model code.
    """
    with_model_code = listings.withColumn("model_code", model_code(col("model_number")))
    return with_model_code.drop("model_number").dropna(subset=list(PRODUCT_KEY))
