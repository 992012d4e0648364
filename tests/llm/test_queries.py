"""Tests that run the operators on the sample tables with production settings."""

import hashlib
import html
import re
import zlib

import pytest
from pyspark.sql.functions import col, transform

from specsift.llm import queries
from specsift.llm.tables import read_corpus_table
from specsift.sql_specs import load_sql_specs
from tests.comparison import assert_same_result, run_sql
from tests.llm.test_pii import REFERENCE_DETECTORS, reference_spans
from tests.llm.test_simhash import reference_fingerprint


def collect_with_source_rows(spark, data_dir, query, table_name):
    source_df = read_corpus_table(spark, data_dir, table_name)
    rows = query(spark, data_dir).join(source_df, source_df.columns[0]).collect()
    assert len(rows) == source_df.count()
    return rows


def test_exact_duplicates_match_sql_spec(spark, sample_dir):
    expected = run_sql(sample_dir, load_sql_specs()["exact_duplicates"])
    assert not all(expected["kept"].to_pylist())
    assert_same_result(queries.exact_duplicates(spark, sample_dir), expected)


def test_embedding_duplicates_match_sql_spec(spark, sample_dir, tmp_path):
    source_df = read_corpus_table(spark, sample_dir, "embeddings")
    # The sample has no similar pairs, so add a near-duplicate of each vector close to the threshold.
    shifted_embedding = transform(
        "embedding", lambda value: (value + 0.025).cast("float")
    )
    near_duplicates_df = source_df.withColumns(
        {"vec_id": -1 - col("vec_id"), "embedding": shifted_embedding}
    )
    source_df.union(near_duplicates_df).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    expected = run_sql(str(tmp_path), load_sql_specs()["embedding_duplicates"])
    assert set(expected["n_links"].to_pylist()) >= {0, 1}
    assert_same_result(queries.embedding_duplicates(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "query, label, folds, held_out, threshold, least_recall",
    [
        (queries.quality_scores, "quality", 4, 2, 0.7, {0: 0.95, 1: 0.99}),
        (queries.toxicity_scores, "toxic", 5, 0, 0.5, {0: 0.99, 1: 0.8}),
    ],
    ids=["quality", "toxicity"],
)
def test_held_out_recall_meets_minimum(
    spark, large_sample_dir, query, label, folds, held_out, threshold, least_recall
):
    rows = collect_with_source_rows(spark, large_sample_dir, query, "labels")
    for row in rows:
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == held_out)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    for true_label, min_recall in least_recall.items():
        predictions = [
            row.predicted for row in rows if row.held_out and row[label] == true_label
        ]
        assert predictions.count(true_label) >= min_recall * len(predictions) > 0


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path, query):
    baseline_rows = sorted(query(spark, sample_dir).collect())
    is_held_out = (
        col("doc_id")
        .isin([row.doc_id for row in baseline_rows if row.held_out])
        .cast("int")
    )
    flipped_labels = {
        name: col(name).bitwiseXOR(is_held_out) for name in ("quality", "toxic")
    }
    labels_df = read_corpus_table(spark, sample_dir, "labels").withColumns(
        flipped_labels
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert sorted(query(spark, str(tmp_path)).collect()) == baseline_rows


def test_fingerprints_are_hex_encoded(spark, sample_dir):
    rows = collect_with_source_rows(
        spark, sample_dir, queries.near_duplicates, "documents"
    )
    assert all(
        row.fingerprint == f"{reference_fingerprint(row.text):016x}"
        for row in rows[::5]
    )


def test_pii_counts_and_digests_match_reference(spark, sample_dir):
    for row in collect_with_source_rows(
        spark, sample_dir, queries.personal_data, "documents"
    ):
        spans = reference_spans(row.text)
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert all(
            row[f"n_{kind}"] == sum(s[0] == kind for s in spans)
            for kind in REFERENCE_DETECTORS
        )


def test_extracted_page_text_matches_article_text(spark, sample_dir):
    for row in collect_with_source_rows(spark, sample_dir, queries.page_texts, "pages"):
        article = re.search("(?s)<article>(.*)</article>", row.html)[1]
        parts = (
            re.sub("<[^>]*>", "", part) for part in re.split("</?(?:p|h1)>", article)
        )
        expected = "\n".join(
            " ".join(html.unescape(p).split()) for p in parts if p.strip()
        )
        assert (row.text, row.n_chars) == (expected, len(expected))


def test_encodes_sample_documents_losslessly(spark, sample_dir, tokenizer_dir):
    rows = collect_with_source_rows(
        spark, sample_dir, queries.sampled_pieces, "documents"
    )
    assert all(row.lossless and row.n_pieces == len(row.piece_ids) for row in rows)
