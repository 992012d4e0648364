"""Training corpus pipeline: toxicity filtering, exact and near dedup, resampling and tokenization.

Each stage consumes the previous stage's output. All stages except the last preserve the input
schema, including any extra columns. Every stage processes the full text, treats null text as empty
unless documented otherwise, and returns empty output for empty input. See the operators for how
null ids and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from specsift.llm import queries
from specsift.llm.exact_dedup import drop_exact_duplicates
from specsift.llm.pieces import encode_pieces
from specsift.llm.simhash import drop_near_duplicates
from specsift.llm.tables import read_corpus_table
from specsift.sources.storage import ScratchTable


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Duplicate rows get the same prediction.
    """
    return queries.fit_toxicity_model(spark, sf_dir).drop_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, toward its target. Ids are preserved."""
    return queries.SOURCE_MIX.apply(docs)


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``piece_ids`` (null for null text) and ``lossless``."""
    return encode_pieces(docs, queries.load_piece_vocabulary())


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mix_sources", resample_sources),
    ("sentencepiece", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared folder, so losing an executor does
    not recompute earlier stages. Each scratch table is released once the next one is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    current_table = None
    for _, stage in STAGES:
        previous_table = current_table
        current_table = ScratchTable(stage(spark, docs, sf_dir))
        docs = current_table.rows
        if previous_table:
            previous_table.release()
    return docs
