"""Apply deduplication results to the source documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct, xxhash64

from specsift.operators.skew import broadcast_if_small
from specsift.sources.storage import ScratchTable

_ROW_KEY_BYTES = 48


def row_key() -> Column:
    """Build a key that identifies a document row, even if its ``doc_id`` is null or not unique."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def select_retained_documents(
    documents: DataFrame, dedup_results: DataFrame
) -> DataFrame:
    """Return the retained documents with all their columns, keeping one row per key.

    ``dedup_results`` has ``row`` (the :func:`row_key`) and ``kept`` for every row of ``documents``.
    No text is shuffled as long as the list of rows to drop is small enough to broadcast.
    """
    by_key = dedup_results.groupBy("row").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    affected = ScratchTable(
        by_key.filter(~col("kept") | (col("rows") > 1)),
        keys=count("*"),
        repeated=count_if("kept"),
    )
    keyed = documents.select(struct("*").alias("document"), row_key().alias("row"))
    affected_keys = broadcast_if_small(
        affected.rows, affected.totals["keys"] * _ROW_KEY_BYTES
    )
    retained = keyed.join(affected_keys, "row", "left_anti")
    if affected.totals["repeated"]:
        duplicates = keyed.join(affected_keys.filter("kept"), "row", "left_semi")
        canonical = min_by("document", xxhash64(col("document").cast("string"))).alias(
            "document"
        )
        retained = retained.unionByName(duplicates.groupBy("row").agg(canonical))
    return retained.select("document.*")
