"""Consecutive row numbers for a table of any size, without a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    shiftright,
)

from specsift.sources.storage import write_scratch_table

# The low bits of monotonically_increasing_id() hold the row index within a partition.
_ROW_BITS = 33


def with_row_number(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``number``, a zero-based row number in the given sort order.

    Rows are range-partitioned, sorted and materialized, so the numbers are stable across retries.
    """
    indexed = write_scratch_table(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    indexed = indexed.withColumn("_range", shiftright("_id", _ROW_BITS))
    # This global window sees only one row per partition, regardless of table size.
    offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets = (
        indexed.groupBy("_range").count().select("_range", offset.alias("_earlier"))
    )
    row_num = col("_earlier") + col("_id") % (1 << _ROW_BITS)
    return indexed.join(broadcast(offsets), "_range").select(
        *df.columns, row_num.alias("number")
    )
