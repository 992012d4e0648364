"""Read the corpus tables of a data directory, each stored as ``<name>.parquet``.

- ``documents``: doc_id, text, lang, source, n_chars
- ``labels``, for a subset of documents: doc_id, quality and toxic, each 0 or 1
- ``pages``: page_id, url, html
- ``embeddings``: vec_id, embedding, label
- ``conversations``: conv_id, turn, role, text
"""

from pyspark.sql import DataFrame, SparkSession

from specsift.sources.storage import get_size_bytes
from specsift.sources.tables import table_path, repartition_to_cores

# Spark's default minimum file split size.
_SMALLEST_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as stored, repartitioning it if it has too few splits to use all cores."""
    path = table_path(data_dir, name)
    num_splits = get_size_bytes(spark, path) // _SMALLEST_SPLIT_BYTES
    return repartition_to_cores(spark.read.parquet(path), num_splits)
