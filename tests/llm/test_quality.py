"""Tests for quality ranking. Low-quality text is generated by corrupting synthetic prose."""

import numpy as np
import pytest

from specsift.llm.logistic import sigmoid
from specsift.llm.quality import fit_bradley_terry, train_quality
from tests.comparison import sort_rows
from tests.llm.corpus import make_documents, labels, make_edge_case_rows, make_prose


def make_text(doc_id):
    """Generate prose, corrupting it in one of three ways if the ID is a multiple of four."""
    words = make_prose(doc_id, 20 + doc_id % 7 * 30).split()
    corrupted_texts = (
        " ".join(words[:1] * len(words)),
        "!! ".join(words).upper(),
        " | ".join(words),
    )
    return " ".join(words) if doc_id % 4 else corrupted_texts[doc_id % 3]


def make_numbered_documents(spark, doc_ids, extra_rows=()):
    return make_documents(
        spark, [*((doc_id, make_text(doc_id)) for doc_id in doc_ids), *extra_rows]
    )


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(n, int(n % 4 > 0)) for n in range(100, 400)] + [
        (1, 0),
        (2, None),
        (11, 1),
        (12, 1),
    ]
    return train_quality(
        make_numbered_documents(spark, range(100, 400), make_edge_case_rows()),
        labels(spark, label_rows),
    )


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    features = rng.normal(size=(5_000, 3))
    left, right = rng.integers(len(features), size=(2, 20_000))
    left_wins = rng.random(len(left)) < sigmoid(
        (features[left] - features[right]) @ true_weights
    )
    winners, losers = np.where(left_wins, [left, right], [right, left])
    assert fit_bradley_terry(features, winners, losers) == pytest.approx(
        true_weights, abs=0.1
    )


@pytest.mark.parametrize("step", [1, 2], ids=["a quarter is junk", "half is junk"])
def test_threshold_adapts_to_low_quality_fraction_of_unseen_texts(spark, model, step):
    scored_rows = model.score(
        make_numbered_documents(spark, range(1_000, 1_200, step)), score_at_cut=0.7
    ).collect()
    assert all((row.score >= 0.7) == (row.doc_id % 4 > 0) for row in scored_rows)


def test_explicit_low_quality_fraction_sets_threshold_quantile(spark, model):
    scored_rows = model.score(
        make_numbered_documents(spark, range(1_000, 1_200)), poor_share=0.6
    ).collect()
    assert sum(row.score < 0.5 for row in scored_rows) == pytest.approx(120, abs=2)
    ranked_scores = [
        row.score for row in sorted(scored_rows, key=lambda row: row.merit)
    ]
    assert ranked_scores == sorted(ranked_scores)


def test_edge_case_rows(spark, model):
    trailing_spam_row = (20, make_prose(1, 30_000) + " BUY!!" * 60_000)
    rows = [*make_edge_case_rows(), trailing_spam_row]
    scored_rows = model.score(make_documents(spark, rows)).collect()
    assert sort_rows(row[:1] for row in scored_rows) == sort_rows(
        row[:1] for row in rows
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert len({row.score for row in scored_rows if row.doc_id == 11}) == 1
    raw_scores = {row.doc_id: row.merit for row in scored_rows}
    assert raw_scores[1] == raw_scores[2] and raw_scores[20] < raw_scores[8]


@pytest.mark.parametrize(
    "marks, is_good", [([], True), ([(1, 1)], True), ([(1, 0)], False)]
)
def test_predicts_single_class_without_preference_pairs(spark, marks, is_good):
    df = make_numbered_documents(spark, range(5))
    scored_rows = train_quality(df, labels(spark, marks)).score(df).collect()
    assert {row.score >= 0.5 for row in scored_rows} == {is_good}


def test_empty_input(spark, model):
    assert model.score(make_documents(spark, [])).collect() == []
