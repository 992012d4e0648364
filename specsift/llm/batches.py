"""Helpers for running Python functions on text columns in small Arrow batches to limit memory."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 19

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def apply_text_udf(
    func: Callable[[str], object], return_type: pa.DataType, text_col: Column | str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF. Nulls are passed as empty strings."""

    @arrow_udf(from_arrow_type(return_type))
    def text_udf(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.array([func(value.as_py() or "") for value in texts], return_type)

    _set_default_batch_size(SparkSession.active())
    return text_udf(text_col)


def map_chunks(
    df: DataFrame,
    text_col: str,
    func: Callable[[Batches], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` on chunks whose text exceeds :data:`CHUNK_BYTES` by at most one value."""
    _set_default_batch_size(df.sparkSession)
    return df.mapInArrow(lambda batches: func(_iter_chunks(batches, text_col)), schema)


def release_memory() -> None:
    """Return freed memory to the OS. Workers outlive their tasks and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _iter_chunks(batches: Batches, text_col: str) -> Batches:
    for batch in batches:
        sizes = (
            pc.binary_length(batch[text_col]).fill_null(0).to_numpy().astype(np.int64)
        )
        _, chunk_starts = np.unique(
            (np.cumsum(sizes) - sizes) // CHUNK_BYTES, return_index=True
        )
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)
    release_memory()


def _set_default_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size, unless it is already configured.

    Text data fills Spark's default 64 MB batches, and both the JVM and the Python worker buffer
    several copies of each batch off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(4 * CHUNK_BYTES))
