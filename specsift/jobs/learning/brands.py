"""Brand classification trained on manually labelled messages.

The model is stored as a table rather than a matrix, so it scales to any number of brands and
spellings. For each feature in the labelled messages (a brand text n-gram, a title token, a model
number or a barcode, held in the ``clue`` column) it records how strongly that feature predicts a
brand. New messages are classified by a weighted vote of their features.
"""

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    explode,
    flatten,
    isnotnull,
    lit,
    lower,
    min_by,
    octet_length,
    overlay,
    regexp_extract,
    regexp_extract_all,
    sha2,
    split,
    struct,
    to_json,
    transform,
    translate,
    unhex,
    when,
)

from specsift.functions.expressions import null_string
from specsift.functions.fields import is_resolved, raw
from specsift.functions.text import keep_alphanumeric
from specsift.functions.values import parse_barcode, model_code
from specsift.operators.normalize import normalize
from specsift.operators.skew import skew_aware_lookup
from specsift.plans.listings import load_decoded_records
from specsift.sources.storage import materialize
from specsift.sources.tables import read_rules, read_table

# Messages whose id is divisible by this are held out for evaluation.
HOLD_OUT_EVERY = 5

# A feature votes only for brands with at least this share of its examples; the rest is noise.
_MIN_SHARE = 0.1
# Character n-gram length. The features are the single-deletion variants of each n-gram, so two
# spellings that differ by one typo share most of their features, even around the typo.
_NGRAM_LENGTH = 6
# Total weight of a name's n-gram features, regardless of its length. Other features each weigh 1.
_NGRAM_WEIGHT = 6
# Votes are fixed-point integers at this scale, so that totals do not depend on summation order.
_VOTE_SCALE = 1_000_000

# Translation table from accented Latin letters to their unaccented forms.
_ACCENTED = "".join(map(chr, range(0xC0, 0x180)))
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def learn_brand_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the brand of every message whose brand text the rules cannot resolve.

    ``confidence`` is the top brand's share of the votes, discounted when there are few. A message
    with no known features falls back to the most common brand, with confidence 0. Both columns are
    null if there is no training data.
    """
    records = load_decoded_records(
        spark, data_dir, ["Brand", "Title", "ModelNumber", "Barcode"]
    )
    evidence = struct(
        raw("Brand").alias("text"),
        raw("Title").alias("title"),
        model_code(raw("ModelNumber")).alias("model_code"),
        parse_barcode(raw("Barcode")).alias("barcode"),
    )
    messages = materialize(
        normalize(
            records.filter(raw("Brand").isNotNull()),
            read_rules(spark, data_dir),
            ["Brand"],
        )
        .withColumns({"evidence": evidence, "is_resolved": is_resolved("Brand")})
        .select("record_id", "evidence", "is_resolved")
    )
    train_df = materialize(
        read_table(spark, data_dir, "brand_reviews")
        .filter(isnotnull("brand") & (col("record_id") % HOLD_OUT_EVERY != 0))
        .groupBy("record_id", "brand")
        .agg(count_distinct("review_id").alias("reviews"))
        .join(messages, "record_id")
    )
    unresolved = messages.filter(~col("is_resolved"))
    fallback_brand = _select_top_brands(
        train_df.withColumnRenamed("reviews", "votes"), []
    ).first()["brand"]
    if fallback_brand is None:
        null_predictions = {
            "predicted_brand": null_string(),
            "confidence": lit(None).cast("double"),
        }
        return unresolved.select("record_id").withColumns(null_predictions)

    # Key features by a digest of the evidence to avoid repeating long text on every exploded row.
    unresolved = unresolved.withColumn("digest", unhex(sha2(to_json("evidence"), 224)))
    features = materialize(
        _extract_features(unresolved.select("evidence", "digest").distinct(), "digest")
    )
    weighted_votes = (col("votes") * col("weight")).cast("bigint")
    votes = skew_aware_lookup(features, _train(train_df), ["clue"]).withColumn(
        "votes", weighted_votes
    )
    predictions = _select_top_brands(votes, ["digest"])
    return skew_aware_lookup(
        unresolved.drop("evidence"), predictions, ["digest"], "left"
    ).select(
        "record_id",
        coalesce("brand", lit(fallback_brand)).alias("predicted_brand"),
        coalesce("confidence", lit(0.0)).alias("confidence"),
    )


def _train(train_df: DataFrame) -> DataFrame:
    """Compute ``votes`` per ``clue`` and ``brand``. High values require high support and purity."""
    features = _extract_features(train_df, "brand", "reviews")
    counts = materialize(
        features.groupBy("clue", "brand").agg(F.sum("reviews").alias("reviews"))
    )
    totals = counts.groupBy("clue").agg(F.sum("reviews").alias("total"))
    strength = F.pow(col("reviews") / (col("total") + 1), 2)
    return (
        skew_aware_lookup(counts, totals, ["clue"])
        .filter(col("reviews") >= col("total") * _MIN_SHARE)
        .select("clue", "brand", (strength * _VOTE_SCALE).cast("bigint").alias("votes"))
    )


def _select_top_brands(votes: DataFrame, keys: list[str]) -> DataFrame:
    vote_totals = votes.groupBy(*keys, "brand").agg(F.sum("votes").alias("votes"))
    return vote_totals.groupBy(*keys).agg(
        min_by("brand", struct(-col("votes"), "brand")).alias("brand"),
        (F.max("votes") / (F.sum("votes") + _VOTE_SCALE // 10)).alias("confidence"),
    )


def _extract_features(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    name = col("name")
    padded = concat(lit("<<"), name, lit(">>"))
    ngrams = regexp_extract_all(padded, lit(f"(?=(.{{{_NGRAM_LENGTH}}}))"))
    ngram_features = flatten(transform(ngrams, _ngram_features))
    ngram_feature_weight = _NGRAM_WEIGHT / (_NGRAM_LENGTH * octet_length(name))
    weight = when(col("clue").startswith("piece:"), ngram_feature_weight).otherwise(1.0)
    tokens = split(
        _fold_case_and_accents(concat_ws(" ", "evidence.text", "evidence.title")),
        "[^a-z]+",
    )
    identifiers = array(
        concat(lit("model:"), "evidence.model_code"),
        concat(lit("series:"), regexp_extract("evidence.model_code", "^[A-Z]*", 0)),
        concat(lit("barcode:"), "evidence.barcode"),
    )
    features = array_distinct(concat(array(name), ngram_features, tokens, identifiers))
    return (
        df.withColumn(
            "name", keep_alphanumeric(_fold_case_and_accents(col("evidence.text")))
        )
        .withColumn("clue", explode(features))
        .select(*passthrough_columns, "clue", weight.alias("weight"))
        .filter(col("clue") != "")
    )


def _ngram_features(stretch: Column) -> Column:
    deletion_variants = (
        overlay(stretch, lit(""), i + 1, 1) for i in range(_NGRAM_LENGTH)
    )
    return array(*(concat(lit("piece:"), variant) for variant in deletion_variants))


def _fold_case_and_accents(text: Column) -> Column:
    return lower(translate(text, _ACCENTED, _UNACCENTED))
