"""Helpers for fitting linear models to convergence and for binary classification on small data."""

import json
import logging

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    avg,
    bround,
    coalesce,
    col,
    exp,
    from_json,
    lit,
    transform,
    unwrap_udt,
)

# MLlib requires an iteration limit. This is far above the few dozen iterations that a fit takes.
MAX_ITERATIONS = 10_000

_LOG = logging.getLogger(__name__)
_ROUNDING_DIGITS = 6


def fit_to_convergence(
    estimator: LogisticRegression | LinearRegression, train_df: DataFrame
) -> Model:
    """Fit until the estimator's tolerance is met, and warn if the iteration limit is reached."""
    model = estimator.setMaxIter(MAX_ITERATIONS).fit(train_df)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        _LOG.warning(
            "%s did not converge in %d iterations", estimator.uid, MAX_ITERATIONS
        )
    return model


def with_probability(
    df: DataFrame, train_df: DataFrame, regularization: float
) -> DataFrame:
    """Add the positive-class ``probability``, using logistic regression on the ``features`` vector.

    ``train_df`` has a boolean ``label``. If it contains a single class, the probability is 0 or 1;
    if it is empty, the probability is null. The problem is convex and the result is rounded, so it
    does not depend on how the training data is partitioned.
    """
    train_df = train_df.select("features", col("label").cast("double"))
    positive_rate = train_df.agg(avg("label")).first()[0]
    if positive_rate in (None, 0.0, 1.0):
        return df.withColumn("probability", lit(positive_rate).cast("double"))
    model = fit_to_convergence(
        LogisticRegression(regParam=regularization, tol=1e-4), train_df
    )
    margin = model.intercept + _dot(
        col("features"), model.coefficients.toArray().tolist()
    )
    return df.withColumn(
        "probability", bround(1 / (1 + exp(-margin)), _ROUNDING_DIGITS)
    )


def _dot(vector: Column, weights: list[float]) -> Column:
    """Compute the dot product of a dense or sparse vector with ``weights``.

    This avoids sending the fitted model to the executors. The model references its session, which
    cannot be serialized once any job has observed a metric in it.
    """
    vector_struct = unwrap_udt(vector)
    weight_array = from_json(lit(json.dumps(weights)), "array<double>")
    terms = transform(
        vector_struct["values"],
        lambda value, i: value * weight_array[coalesce(vector_struct["indices"][i], i)],
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)
