"""Selection of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64


def in_fold(num_folds: int, fold: int) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id`` as a string. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def with_labels(df: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Return rows with their ``label`` for up to ``max_examples`` labelled IDs, sampled by hash.

    Labels other than 0 and 1 are ignored, as are null IDs and IDs with conflicting labels.
    Only the sampled IDs are broadcast, so ``df`` is not shuffled.
    """
    valid = labels.filter(col("label").isin(0, 1) & col("doc_id").isNotNull())
    consistent = (
        valid.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    sampled = consistent.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    return df.join(broadcast(sampled), "doc_id")
