"""History of each listing's core specs.

A continuously scraped listing can have a very long history, so these jobs scan listings in blocks;
see :mod:`specsift.operators.ordered`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    lit,
    struct,
    when,
)

from specsift.functions.text import snake_case
from specsift.operators.ordered import with_blocks, with_preceding_aggregates
from specsift.plans import outcomes
from specsift.plans.listings import accepted_listings, cleaned_listings
from specsift.rules.record_types import CORE_SPECS, ENOUGH_CORE_SPECS
from specsift.sources.saved_tables import save_table
from specsift.sources.storage import materialize

_LISTING_KEYS = ["listing_key"]


def listing_spec_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each listing's core specs.

    A version covers consecutive accepted messages with identical specs. It is valid from its first
    message until the next version's first message. Writes and returns the table ``spec_history``.
    """
    accepted = accepted_listings(spark, data_dir, *CORE_SPECS)
    specs = struct(*CORE_SPECS).alias("specs")
    messages = materialize(accepted.select(*_LISTING_KEYS, "record_id", specs))
    blocks = with_blocks(messages, _LISTING_KEYS, col("record_id"))
    with_previous = with_preceding_aggregates(
        blocks,
        _LISTING_KEYS,
        ["record_id"],
        previous=(F.max, struct("record_id", "specs")),
        seen=(F.sum, lit(1)),
    )
    version_starts = with_previous.filter(~equal_null("specs", "previous.specs")).drop(
        "previous"
    )
    # A sentinel boundary after each listing's last message closes its final version.
    end_sentinels = blocks.groupBy(*_LISTING_KEYS).agg(
        F.max("_block").alias("_block"), count("*").alias("seen")
    )
    boundaries = version_starts.fillna(0, ["seen"]).unionByName(
        end_sentinels, allowMissingColumns=True
    )
    # Every boundary except a listing's first produces the row for the version it closes.
    versions = with_preceding_aggregates(
        materialize(boundaries),
        _LISTING_KEYS,
        ["seen"],
        start=(F.max, struct("seen", "record_id", "specs")),
        version=(F.sum, lit(1)),
    )
    history = versions.filter(isnotnull("start")).select(
        *_LISTING_KEYS,
        col("version").cast("int"),
        col("start.record_id").alias("from_record_id"),
        col("record_id").alias("to_record_id"),
        (col("seen") - col("start.seen")).alias("messages"),
        "start.specs.*",
    )
    return save_table(history, output_dir, "spec_history")


def fill_specs_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing core specs in partial scrapes from the listing's earlier messages.

    Returns every message that was rejected for too few fields, with the most recent prior value of
    each missing spec, and whether it would now pass validation.
    """
    messages = materialize(
        cleaned_listings(spark, data_dir, *CORE_SPECS)
        .filter(outcomes.is_normalized())
        .drop("sent_at")
    )
    latest_value_aggs = {
        f"latest_{spec}": (F.max, when(isnotnull(spec), struct("record_id", spec)))
        for spec in CORE_SPECS
    }
    blocks = with_blocks(messages, _LISTING_KEYS, col("record_id"))
    return (
        with_preceding_aggregates(
            blocks, _LISTING_KEYS, ["record_id"], **latest_value_aggs
        )
        .filter(col("outcome") == outcomes.TOO_FEW_FIELDS)
        .withColumn("own_specs", ENOUGH_CORE_SPECS.count(_has_value))
        .withColumns(
            {spec: coalesce(spec, f"latest_{spec}.{spec}") for spec in CORE_SPECS}
        )
        .select(
            "record_id",
            "listing_key",
            *CORE_SPECS,
            (ENOUGH_CORE_SPECS.count(_has_value) - col("own_specs")).alias(
                "filled_specs"
            ),
            ENOUGH_CORE_SPECS.holds(_has_value).alias("rescued"),
        )
    )


def _has_value(name: str) -> Column:
    return isnotnull(snake_case(name))
