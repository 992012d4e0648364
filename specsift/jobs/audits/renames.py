"""Detect known fields that a scraper has started sending under a different name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    lower,
    posexplode,
    size,
    struct,
    translate,
    when,
)

from specsift.functions.expressions import pushdown_barrier
from specsift.functions.payloads import members
from specsift.functions.text import text_array
from specsift.operators.skew import get_top_row_per_key, skew_aware_lookup
from specsift.plans.listings import load_cleaner
from specsift.sources.storage import materialize
from specsift.sources.tables import read_messages


def suggest_field_renames(
    spark: SparkSession, data_dir: str, margin: float = 0.4
) -> DataFrame:
    """Suggest which known field each unknown payload field should be mapped to.

    A message supports a candidate field if that field is missing and the unknown field's text
    matches a value seen for the candidate elsewhere in the feed, treating all digits as equal.
    Sparse fields are often missing anyway, so the ``share`` of supporting messages must exceed the
    candidate's overall missing rate by ``margin``. Returns the best candidate per unknown field.
    """
    known_names = load_cleaner(spark, data_dir).known_names
    text_counts = materialize(_count_texts(read_messages(spark, data_dir), known_names))
    record_count = text_counts.agg(F.sum("records")).first()[0]
    field_counts = text_counts.groupBy("name").agg(F.sum("messages").alias("messages"))
    is_known = col("name").isin(*known_names)
    # The rules bound the number of known names, which keeps this table and the `owners` sets small.
    missing_rates = field_counts.filter(is_known).select(
        col("name").alias("suggested_field"),
        (1 - col("messages") / lit(record_count)).alias("usually_lacking"),
    )
    fields_by_shape = (
        text_counts.filter(is_known)
        .groupBy("shape")
        .agg(collect_set("name").alias("owners"))
    )
    # Exclude uninformative placeholders: bare punctuation and values like "n/a" seen in most fields.
    informative_shapes = fields_by_shape.filter(
        col("shape").rlike(r"[\p{L}\d]") & (2 * size("owners") < len(known_names))
    )
    excess_share = col("share") - col("usually_lacking")
    candidates = (
        skew_aware_lookup(text_counts.filter(~is_known), informative_shapes, ["shape"])
        .withColumn("suggested_field", explode(array_intersect("lacking", "owners")))
        .groupBy("name", "suggested_field")
        .agg(F.sum("messages").alias("supporting"))
        .join(field_counts, "name")
        .join(broadcast(missing_rates), "suggested_field")
        .withColumn("share", col("supporting") / col("messages"))
        .filter(excess_share >= margin)
    )
    return get_top_row_per_key(
        candidates, ["name"], struct(excess_share, "suggested_field")
    ).select(
        col("name").alias("field_name"),
        "suggested_field",
        "messages",
        "share",
        "usually_lacking",
    )


def _count_texts(messages: DataFrame, known_names: list[str]) -> DataFrame:
    """Count JSON members by name, text shape and, for unknown names, the missing known fields.

    ``records`` counts only the first member of each message, so it sums to the message count.
    """
    shape = translate(lower("member.text"), "123456789", "0" * 9)
    missing_fields = array_except(text_array(known_names), col("members.name"))
    name = col("member.name")
    return (
        messages.select(pushdown_barrier(members(col("payload"))).alias("members"))
        .select(missing_fields.alias("lacking"), "members")
        .select("lacking", posexplode("members").alias("position", "member"))
        .withColumn("lacking", when(~name.isin(*known_names), col("lacking")))
        .groupBy(name.alias("name"), shape.alias("shape"), "lacking")
        .agg(
            count("*").alias("messages"),
            count_if(col("position") == 0).alias("records"),
        )
    )
