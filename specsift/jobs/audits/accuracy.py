"""Evaluate brand rules against manually reviewed labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count_distinct,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from specsift.functions.fields import raw
from specsift.functions.resolution import resolve
from specsift.operators.decode import decode
from specsift.rules.record_types import DISPLAY, NEXT_DISPLAY_PROFILE
from specsift.sources.tables import read_messages, read_rules, read_table


def brand_rule_accuracy(
    spark: SparkSession,
    data_dir: str,
    profiles: tuple[str, ...] = (DISPLAY.name, NEXT_DISPLAY_PROFILE),
) -> DataFrame:
    """Evaluate the brand rules of the current and proposed profiles against manual reviews.

    Returns one row per profile and brand assigned by a reviewer or predicted by a rule. ``reviews``
    is broken down into ``correct``, ``mislabeled`` and ``unresolved``. ``labeled`` counts reviews
    whose text resolves to that brand. Reviews are aggregated before the rules are applied.
    """
    messages = decode(read_messages(spark, data_dir), ["Brand"])
    brand_texts = messages.select("record_id", raw("Brand").alias("text")).dropna()
    review_counts = (
        read_table(spark, data_dir, "brand_reviews")
        .dropna(subset="brand")
        .groupBy("record_id", col("brand").alias("named"))
        .agg(count_distinct("review_id").alias("reviews"))
        .join(brand_texts, "record_id")
        .groupBy("text", "named")
        .agg(F.sum("reviews").alias("reviews"))
    )
    rules = {
        name: read_rules(spark, data_dir, name).for_field("Brand") for name in profiles
    }
    predictions = (
        struct(lit(name), resolve(col("text"), rules[name])) for name in profiles
    )
    brand = col("brand")
    expected = col("named")
    predicted = col("label")
    metric_conditions = {
        "reviews": brand == expected,
        "correct": (brand == expected) & (predicted == expected),
        "mislabeled": (brand == expected) & (predicted != expected),
        "unresolved": (brand == expected) & predicted.isNull(),
        "labeled": brand == predicted,
    }
    return (
        review_counts.select("*", inline(array(*predictions)).alias("profile", "label"))
        .withColumn(
            "brand", explode(array_distinct(array_compact(array(expected, predicted))))
        )
        .groupBy("profile", "brand")
        .agg(
            *(
                F.sum(when(condition, col("reviews")).otherwise(0)).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
        .withColumn("label_precision", try_divide("correct", "labeled"))
        .withColumn("label_recall", try_divide("correct", "reviews"))
    )
