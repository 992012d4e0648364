"""Skew-aware running aggregates that spread a hot key across tasks.

A window partitioned by key sorts all rows of a key in a single task. Here, hot keys are first
range-partitioned into consecutive *blocks*. Each block is aggregated independently, seeded with the
partial aggregates of the preceding blocks, which gives exactly the result of a single window::

    blocks = with_blocks(materialize(df), ["listing_key"], F.col("record_id"))
    with_preceding_aggregates(blocks, ["listing_key"], ["record_id"], highest=(F.max, F.col("amount")))
"""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from specsift.operators import skew

RunningAggregate = tuple[Callable[[Column | str], Column], Column]

_UNSPLIT_BLOCK = -1


def with_blocks(df: DataFrame, keys: Sequence[str], position: Column) -> DataFrame:
    """Add a ``_block`` column that splits hot keys at quantiles of a numeric position.

    ``position`` must be non-decreasing in the sort order of downstream windows. If ``keys`` is
    empty, all rows are treated as one hot key. The input is scanned more than once.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = min(4 * num_partitions, skew.MAX_SLICES)
    blocks = df.withColumn("_position", position.cast("double"))
    quantiles = blocks.approxQuantile(
        "_position", [i / num_blocks for i in range(1, num_blocks)], 0.25 / num_blocks
    )
    splits = [-math.inf, *sorted(set(quantiles or [0.0])), math.inf]
    blocks = Bucketizer(
        splits=splits, inputCol="_position", outputCol="_block"
    ).transform(blocks)
    block_id = col("_block").cast("int")
    if keys:
        blocks = skew.with_slice_counts(blocks, keys, skew.find_hot_keys(df, keys))
        block_id = when(col("_slices") > 1, block_id).otherwise(_UNSPLIT_BLOCK)
    return blocks.select(*df.columns, block_id.alias("_block"))


def with_preceding_aggregates(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over each row's preceding rows per key; null if there are none.

    Args:
        blocks: The result of :func:`with_blocks`.
        keys: The columns to partition by.
        order_by: The sort order within each key.
        aggregates: An (aggregate function, input expression) pair for each new column. The function
            must give the same result when applied to partial aggregates, as max, min and sum do.
    """

    def build_running_aggregates(window: Window) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_func(name).over(frame)
            for name, (agg_func, _) in aggregates.items()
        }

    df = blocks.withColumns({name: value for name, (_, value) in aggregates.items()})
    # This window has one row per block, so it stays small regardless of the key's row count.
    block_seeds = (
        df.filter(col("_block") != _UNSPLIT_BLOCK)
        .groupBy(*keys, "_block")
        .agg(
            *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items())
        )
        .withColumns(
            build_running_aggregates(Window.partitionBy(*keys).orderBy("_block"))
        )
    )
    return (
        df.withColumn("_is_row", lit(True))
        .unionByName(
            block_seeds.withColumn("_is_row", lit(False)), allowMissingColumns=True
        )
        .withColumns(
            build_running_aggregates(
                Window.partitionBy(*keys, "_block").orderBy("_is_row", *order_by)
            )
        )
        .filter("_is_row")
        .drop("_is_row")
    )


def compute_exact_medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the row ``count`` and the lower ``median`` of a non-null numeric column per key.

    Block sizes are used to locate the block containing the median, and only that block is sorted.
    Keys must not be null. The input is scanned more than once.
    """
    histogram = (
        with_blocks(df, keys, col(column)).groupBy(*keys, "_block", column).count()
    )
    key_window = Window.partitionBy(*keys)
    block_offset = F.sum("_size").over(key_window.orderBy("_block")) - col("_size")
    median_blocks = (
        histogram.groupBy(*keys, "_block")
        .agg(F.sum("count").alias("_size"))
        .withColumn("_total", F.sum("_size").over(key_window))
        .withColumn("_place", expr("(_total + 1) DIV 2") - block_offset)
        .filter(col("_place").between(1, col("_size")))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "_block").orderBy(column)
    )
    return (
        histogram.join(median_blocks, [*keys, "_block"])
        .withColumn("_reached", cumulative_count >= col("_place"))
        .filter("_reached")
        .groupBy(*keys)
        .agg(F.max("_total").alias("count"), F.min(column).alias("median"))
    )
