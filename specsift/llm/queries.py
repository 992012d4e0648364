"""Queries that run each operator with production settings on the full tables of a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from specsift.llm.embedding_dedup import find_similar_vectors
from specsift.llm.exact_dedup import find_exact_duplicates
from specsift.llm.html_extraction import extract_main_text, train_block_labeller
from specsift.llm.labelled import in_fold
from specsift.llm.lattice import Vocabulary
from specsift.llm.mixing import SourceMixer, round_robin_weights
from specsift.llm.pieces import encode_pieces
from specsift.llm.pii import detect_pii
from specsift.llm.pii_kinds import PII_KINDS
from specsift.llm.quality import train_quality
from specsift.llm.simhash import find_near_duplicates
from specsift.llm.survivors import row_key
from specsift.llm.tables import read_corpus_table
from specsift.llm.text import ascii_lower
from specsift.llm.toxicity import ToxicityModel, train_toxicity

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
MIN_COSINE = 0.98
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
PIECE_MODEL = "piece_bpe_32k.model"
SOURCE_MIX = SourceMixer(round_robin_weights([5, 2, 1]), share=1.0, max_repeats=3)
# (number of folds, index of the holdout fold)
QUALITY_HOLDOUT_FOLD = (4, 2)
TOXICITY_HOLDOUT_FOLD = (5, 0)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's retained copy and the SHA-256 digest of its normalized text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    digest = sha2(ascii_lower("text"), 256).alias("text_sha256")
    digests = documents.select(row_key().alias("row"), digest).distinct()
    return find_exact_duplicates(documents).join(digests, "row").drop("row")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    documents = read_corpus_table(spark, data_dir, "documents")
    groups = find_near_duplicates(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, and its component's minimum id."""
    return find_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    return SOURCE_MIX.plan(read_corpus_table(spark, data_dir, "documents"))


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout fold."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return train_toxicity(
        documents,
        _load_training_labels(spark, data_dir, "toxic", TOXICITY_HOLDOUT_FOLD),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    score = fit_toxicity_model(spark, data_dir).score("text")
    scores = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", score.alias("score")
    )
    return _apply_threshold(scores, TOXICITY_HOLDOUT_FOLD, TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_quality(
        documents,
        _load_training_labels(spark, data_dir, "quality", QUALITY_HOLDOUT_FOLD),
    )
    return _apply_threshold(
        model.score(documents, score_at_cut=QUALITY_THRESHOLD),
        QUALITY_HOLDOUT_FOLD,
        QUALITY_THRESHOLD,
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base spans."""

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint")

    return detect_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_spans(kind.name).alias(f"n_{kind.name}")
            for kind in PII_KINDS
            if kind.is_base
        ),
        sha2(format_spans(F.filter("spans", lambda span: span["is_base"])), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_block_labeller(pages))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def load_piece_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a SentencePiece model, defaulting to :data:`PIECE_MODEL` in ``TOKENIZER_DIR``."""
    return Vocabulary(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return a sampled segmentation of each document and whether it round-trips to the text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_pieces(documents, load_piece_vocabulary(model_file))
    return encoded.withColumn("n_pieces", array_size("piece_ids").cast("bigint"))


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_column: str, holdout_fold: tuple[int, int]
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(*holdout_fold)
    )
    return labels.select("doc_id", col(label_column).alias("label"))


def _apply_threshold(
    scores: DataFrame, holdout_fold: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id",
        in_fold(*holdout_fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
