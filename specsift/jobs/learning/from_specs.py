"""Models that predict a listing's category and price from its cleaned specs alone."""

import math
import sys

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    when,
)

from specsift.functions.values import amount, parse_double
from specsift.jobs.learning.classifier import fit_to_convergence, with_probability
from specsift.plans.listings import load_current_listings
from specsift.rules.record_types import DISPLAY
from specsift.sources.storage import materialize

# Listings whose hashed key starts with one of these digits are held out for evaluation.
HOLDOUT_KEY_PATTERN = "^[012]"

_SPEC_COLUMNS = [
    column
    for column, name in DISPLAY.columns.items()
    if name not in DISPLAY.passthrough
]
# These are also encoded as numeric features, so the models generalize to values unseen in training.
_NUMERIC_SPECS = (
    "screen_size",
    "refresh_rate",
    "brightness",
    "pixel_pitch",
    "pixel_density",
)
# Clamping an exponent to plus or minus this bound keeps exp() finite and positive as a double.
_MAX_EXPONENT = math.floor(math.log(sys.float_info.max))
# Values are hashed into this many features, so a model's size does not grow with the data.
_NUM_FEATURES = 2**13


def learn_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify listings as monitors or televisions, to impute a missing or ``Display`` category.

    Every current listing gets a prediction, which is null only if there is no training data.
    """
    category = col("category")
    listings = _with_spec_features(spark, data_dir, "category").withColumn(
        "known_category", when(category.isin("Monitor", "Television"), category)
    )
    train_df = listings.filter(~col("is_held_out") & isnotnull("known_category"))
    train_df = train_df.withColumn("label", category == "Television")
    is_television = col("probability") >= 0.5
    predicted = when(is_television, "Television").when(~is_television, "Monitor")
    return with_probability(listings, train_df, regularization=0.01).select(
        "listing_key",
        "known_category",
        "is_held_out",
        predicted.alias("predicted_category"),
    )


def learn_expected_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each current listing's price, to impute missing prices and detect bargains.

    Specs have a multiplicative effect on price, so the model is log-linear. Huber loss makes it
    robust to outliers such as prices with a dropped decimal point. Estimates are finite and
    positive, and null only if there are no prices to train on.
    """
    listings = _with_spec_features(spark, data_dir, "price")
    listings = listings.withColumn("amount", amount(col("price")))
    train_df = listings.filter(~col("is_held_out") & isnotnull("amount"))
    log_amount = log("amount")
    log_min, log_mean, log_max = train_df.agg(
        F.min(log_amount), avg(log_amount), F.max(log_amount)
    ).first()
    log_estimate = lit(log_mean).cast("double")
    if log_min != log_max:
        regression = LinearRegression(loss="huber", regParam=0.02)
        model = fit_to_convergence(
            regression, train_df.withColumn("label", log_amount - log_mean)
        )
        listings = model.transform(listings)
        max_exponent = lit(_MAX_EXPONENT)
        log_estimate = least(
            greatest(col("prediction") + log_mean, -max_exponent), max_exponent
        )
    return listings.select(
        "listing_key",
        "amount",
        "is_held_out",
        exp(log_estimate).alias("expected_amount"),
    )


def _with_spec_features(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Load current listings with ``listing_key``, ``is_held_out``, ``features`` and the target."""
    derived = {}
    for spec in _NUMERIC_SPECS:
        value = parse_double(col(spec))
        derived[f"log_{spec}"] = when(value < math.inf, log1p(value))
        derived[f"has_{spec}"] = isnotnull(spec)
    hasher = FeatureHasher(
        inputCols=[*_SPEC_COLUMNS, *derived],
        outputCol="features",
        numFeatures=_NUM_FEATURES,
    )
    listings = load_current_listings(
        spark, data_dir, target, *_SPEC_COLUMNS
    ).withColumns(derived)
    is_held_out = col("listing_key").rlike(HOLDOUT_KEY_PATTERN).alias("is_held_out")
    return materialize(
        hasher.transform(listings).select(
            "listing_key", is_held_out, "features", target
        )
    )
