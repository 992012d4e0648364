"""Tests for the toxicity classifier. All toxic text is synthetic."""

import numpy as np
import pytest

from specsift.llm import toxicity
from specsift.llm.labelled import with_labels
from specsift.llm.toxicity import FtrlConfig, extract_hashed_features, train_toxicity
from tests.comparison import evaluate_column_function, get_physical_plan, collect_sorted
from tests.llm.corpus import (
    make_documents,
    make_toxic_text,
    labels,
    make_edge_case_rows,
    make_prose,
)

EXAMPLES = [
    (n, make_toxic_text(n) if n % 5 == 0 else make_prose(n))
    for n in range(1_000, 1_600)
]
LABELS = [(n, int(n % 5 == 0)) for n, _ in EXAMPLES]


@pytest.fixture(scope="module")
def model(spark):
    label_rows = LABELS + [(1, 0), (2, 0), (3, None), (None, 1), (11, 0), (11, 0)]
    return train_toxicity(
        make_documents(spark, EXAMPLES + make_edge_case_rows()),
        labels(spark, label_rows),
    )


def test_classifies_unseen_texts(spark, model):
    clean, toxic = (
        [make_text(seed) for seed in range(50, 110)]
        for make_text in (make_prose, make_toxic_text)
    )
    scores = evaluate_column_function(spark, model.score, clean + toxic)
    assert (
        max(scores[text] for text in clean) < 0.5 < min(scores[text] for text in toxic)
    )


def test_drops_only_toxic_rows_without_shuffle(spark, model):
    long_toxic_row = (20, make_toxic_text(1, words=30_000).upper())
    filtered_df = model.drop_toxic(
        make_documents(spark, [*make_edge_case_rows(), long_toxic_row])
    )
    assert collect_sorted(filtered_df) == collect_sorted(
        make_documents(spark, make_edge_case_rows())
    )
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_model_weights_are_sparse(model):
    training_features = {
        feature
        for _, text in EXAMPLES
        for feature in extract_hashed_features(text).tolist()
    }
    assert len(model.features) < len(training_features) / 20


@pytest.mark.parametrize("between", ["", "{} "], ids=["adjacent", "one word apart"])
def test_learns_word_order(between):
    def make_features(index):
        first, second = ("get", "lost") if index % 2 else ("lost", "get")
        return extract_hashed_features(f"{first} {between.format(index)}{second}")

    fitted_model = FtrlConfig().fit(
        [make_features(index) for index in range(200)], np.arange(200) % 2
    )
    weights = dict(zip(fitted_model.features, fitted_model.weights))
    clean, toxic = (
        fitted_model.bias + sum(weights.get(f, 0) for f in make_features(n))
        for n in (500, 501)
    )
    assert clean < 0 < toxic


def test_sharded_training_is_independent_of_row_order(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARD_BYTES", 100_000)
    first, second = (
        train_toxicity(make_documents(spark, rows), labels(spark, LABELS))
        for rows in (EXAMPLES, EXAMPLES[::-1])
    )
    assert first.bias == second.bias and np.array_equal(first.weights, second.weights)
    scores = evaluate_column_function(
        spark, first.score, [None, "", make_prose(1), make_toxic_text(1)]
    )
    assert (
        scores[None] == scores[""]
        and scores[make_prose(1)] < 0.5 < scores[make_toxic_text(1)]
    )


def test_with_labels_caps_examples_and_drops_conflicting_labels(spark):
    doc_ids_df = make_documents(spark, EXAMPLES).select("doc_id")
    assert with_labels(doc_ids_df, labels(spark, LABELS), max_examples=7).count() == 7
    noisy_labels_df = labels(
        spark, [(1_000, 0), (1_000, 1), (1_001, 1), (1_001, 1), (1_002, 7)]
    )
    assert collect_sorted(with_labels(doc_ids_df, noisy_labels_df, max_examples=7)) == [
        (1_001, 1)
    ]


def test_raises_when_model_is_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="more than 2 weights"):
        train_toxicity(
            make_documents(spark, EXAMPLES), labels(spark, LABELS), max_weights=2
        )


def test_empty_training_set_gives_zero_scores(spark):
    untrained = train_toxicity(make_documents(spark, []), labels(spark, []))
    assert set(
        evaluate_column_function(
            spark, untrained.score, [None, make_toxic_text(1)]
        ).values()
    ) == {0.0}
    assert untrained.drop_toxic(make_documents(spark, [])).collect() == []
