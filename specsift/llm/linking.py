"""Similarity join helpers: tiling skewed buckets, reducing edges and labelling components."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from specsift.operators.components import connected_components
from specsift.operators.skew import broadcast_if_small, skew_aware_lookup
from specsift.sources.storage import ScratchTable, write_scratch_table

TILE_KEYS = ("low_part", "high_part")


def split_into_tiles(
    df: DataFrame,
    bucket_cols: Sequence[str],
    member_col: str,
    sizes: DataFrame,
    rows_per_part: int,
) -> DataFrame:
    """Split buckets into bounded-size tiles so each pair of members is compared in exactly one.

    ``sizes`` holds the ``count`` of each bucket. An oversized bucket is hash-partitioned into parts
    of about ``rows_per_part`` members, with one tile per pair of parts, keyed by :data:`TILE_KEYS`.
    If ``low_part`` equals ``high_part``, compare all members of the tile; otherwise, compare the
    ``high`` members with the rest. Inaccurate sizes can skew the tiles but never drop a pair.
    """
    num_parts = ceil(col("count") / rows_per_part).cast("int").alias("parts")
    hot_buckets = ScratchTable(
        sizes.filter(col("count") > rows_per_part)
        .select(xxhash64(*bucket_cols).alias("crowd"), num_parts)
        .groupBy("crowd")
        .agg(F.max("parts").alias("parts")),
        buckets=count("*"),
    )
    part_counts = broadcast_if_small(
        hot_buckets.rows, 16 * hot_buckets.totals["buckets"]
    )
    joined = df.withColumn("crowd", xxhash64(*bucket_cols)).join(
        part_counts, "crowd", "left"
    )
    joined = joined.fillna(1, ["parts"])
    member_part = pmod(F.hash(member_col), col("parts"))
    other_part = col("other")
    return joined.withColumn(
        "other", explode(sequence(lit(0), col("parts") - 1))
    ).select(
        *df.columns,
        least(member_part, other_part).alias("low_part"),
        greatest(member_part, other_part).alias("high_part"),
        (member_part > other_part).alias("high"),
    )


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into a task-local union-find forest, in place.

    ``roots[i]`` is the smallest index connected to i. Tasks emit this forest instead of their
    edges, so a group of n near-duplicates produces n rows rather than n * n.
    """
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def with_component_min(
    members: DataFrame, edges: DataFrame, member_col: str
) -> DataFrame:
    """Add ``smallest``, the minimum ``member_col`` value in each row's connected component.

    Each row has a ``node``, which need not be unique. ``edges`` connects ``node`` to ``other``.
    """
    with_roots = skew_aware_lookup(
        members, connected_components(edges, "node", "other"), ["node"], "left"
    )
    with_roots = write_scratch_table(
        with_roots.withColumn("root", coalesce("root", "node"))
    )
    component_mins = with_roots.groupBy("root").agg(F.min(member_col).alias("smallest"))
    return skew_aware_lookup(with_roots, component_mins, ["root"]).drop("root")
