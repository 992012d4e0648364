"""Route the rows of a feed to branches by condition."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from specsift.functions.expressions import first_match


def route(df: DataFrame, branches: Mapping[str, Column], otherwise: str) -> DataFrame:
    """Add a ``branch`` column naming the first matching branch, or ``otherwise`` if none matches.

    Every row gets exactly one branch, so ``partitionBy("branch")`` writes all outputs in a single
    pass.
    """
    cases = ((condition, name) for name, condition in branches.items())
    return df.withColumn("branch", first_match(cases, otherwise))
