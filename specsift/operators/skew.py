"""Skew-aware joins and rankings for data where one key holds a large share of the rows.

These functions scan their input more than once, so pass a DataFrame that is cheap to re-read: a
table, or the result of :func:`specsift.sources.storage.materialize`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

# Row count above which a key is considered hot and split into slices.
SLICE_ROWS = 5_000
# Caps both the number of hot keys and the slices per key. The largest keys are selected first, so
# a key or slice affected by the cap holds at most 1 / MAX_SLICES of the rows.
MAX_SLICES = 10_000
# Broadcast threshold for :func:`broadcast_if_small`, in bytes of raw values.
BROADCAST_BYTES = 16 << 20


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_slice: int | None = None
) -> DataFrame:
    """Return each hot key's ``_key_hash`` and the number of ``_slices`` to split it into.

    The result has two numeric columns and at most :data:`MAX_SLICES` rows, so it is safe to
    broadcast. A hash collision only splits a key unnecessarily. Use a smaller ``rows_per_slice``
    for wide rows.
    """
    rows_per_slice = rows_per_slice or SLICE_ROWS
    num_slices = least(ceil(col("count") / rows_per_slice), lit(MAX_SLICES))
    return (
        df.groupBy(xxhash64(*keys).alias("_key_hash"))
        .count()
        .filter(col("count") > rows_per_slice)
        .orderBy(desc("count"), "_key_hash")
        .limit(MAX_SLICES)
        .select("_key_hash", num_slices.alias("_slices"))
    )


def with_slice_counts(df: DataFrame, keys: Sequence[str], hot: DataFrame) -> DataFrame:
    """Add ``_slices`` from the result of :func:`find_hot_keys`, defaulting to 1 for other keys."""
    return (
        df.withColumn("_key_hash", xxhash64(*keys))
        .join(broadcast(hot), "_key_hash", "left")
        .withColumn("_slices", coalesce("_slices", lit(1)))
        .drop("_key_hash")
    )


def skew_aware_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join a large DataFrame to a large lookup table with one row per key, salting hot keys.

    ``how`` must be inner or left. Hot keys are detected in ``df`` unless ``hot`` is provided.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    df = with_slice_counts(df, keys, hot)
    lookup_df = with_slice_counts(lookup_df, keys, hot)
    return salted_join(df, lookup_df, keys, how, salt_by)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join on salted keys. Both sides must have the same ``_slices`` for each key.

    A key's rows are salted across its slices, and its lookup row is replicated to each. The salt is
    a hash of the ``salt_by`` columns (default: all), so rows should differ in at least one of them.
    """
    salt = pmod(xxhash64(*(salt_by or df.columns)), col("_slices"))
    all_salts = explode(sequence(lit(0), col("_slices") - 1))
    salted = df.withColumn("_salt", salt).drop("_slices")
    replicated = lookup_df.withColumn("_salt", all_salts).drop("_slices")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise leave it for a shuffle join."""
    return broadcast(df) if size_bytes <= BROADCAST_BYTES else df


def get_top_row_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Column | str, *aggregates: Column
) -> DataFrame:
    """Return the full row with the highest precedence for each key, plus any extra aggregates.

    Uses an aggregation instead of a window, so each task partially aggregates before the shuffle.
    The input is scanned only once.
    """
    value_columns = [column for column in df.columns if column not in keys]
    top_row = max_by(struct(*value_columns), precedence).alias("_best")
    return (
        df.groupBy(*keys).agg(top_row, *aggregates).select("*", "_best.*").drop("_best")
    )


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    size_as: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows per group with their rank in ``place``.

    If ``size_as`` is set, the group's row count is added under that name. Keys must not be null.

    Spark applies a small row-number limit within each task before the shuffle, so a group receives
    at most ``n`` rows per task, regardless of its size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("place", row_number).filter(col("place") <= n)
    if size_as is None:
        return top_rows
    return top_rows.join(df.groupBy(*keys).agg(count("*").alias(size_as)), list(keys))
