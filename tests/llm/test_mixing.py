"""Tests for source mixing: hand-computed targets and the resulting document copy counts."""

import random
from collections import Counter
from dataclasses import replace

import pytest

from specsift.llm.mixing import SourceMixer, named_weights, round_robin_weights
from specsift.operators import skew
from tests.comparison import collect_sorted
from tests.llm.corpus import make_documents, make_edge_case_rows

MIX = SourceMixer(round_robin_weights([5, 2, 1]))


def make_documents_by_source(spark, counts_by_source):
    sources = [
        source for source, count in counts_by_source.items() for _ in range(count)
    ]
    return make_documents(
        spark, [(n, "two\x0bwords", source) for n, source in enumerate(sources)]
    )


def targets(plan):
    return {row.source: row.target for row in plan}


def test_redistributes_shortfall_from_small_sources(spark):
    # In code point order, the weights are Z=5, a=2, é=1 and null=5. "Z" is exhausted first, then "a".
    plan = MIX.plan(
        make_documents_by_source(spark, {"a": 350, "Z": 50, None: 3_600, "é": 2_000})
    ).collect()
    assert targets(plan) == pytest.approx(
        {"Z": 300, "a": 2_100, "é": 1_600, None: 8_000}
    )
    sampled_sizes, copy_counts = Counter(), {}
    for row in plan:
        sampled_sizes[row.source] += row.taken
        copy_counts.setdefault(row.source, set()).add(row.copies)
    assert sampled_sizes == pytest.approx(targets(plan), rel=0.06)
    assert copy_counts == {"Z": {3}, "a": {3}, "é": {0, 1}, None: {1, 2}}


def test_small_sources_with_skewed_document_sizes_approximate_targets(spark):
    def compute_relative_errors(mixer):
        plan = mixer.plan(df).collect()
        sampled_sizes = Counter()
        for row in plan:
            sampled_sizes[row.source] += row.taken
            assert row.copies - row.target // row.source_size in (0, 1)
        return [
            abs(sampled_sizes[source] / target - 1)
            for source, target in targets(plan).items()
        ]

    rng = random.Random(0)
    rows = [
        (n, "word " * int(rng.lognormvariate(4, 1)), f"s{n % 12}") for n in range(600)
    ]
    df = make_documents(spark, rows)
    assert (
        max(compute_relative_errors(MIX))
        < 0.05
        < 0.15
        < max(compute_relative_errors(replace(MIX, attempts=1)))
    )


def test_different_seed_samples_different_documents(spark):
    df = make_documents_by_source(spark, {"a": 100, "b": 100})
    assert collect_sorted(MIX.plan(df)) != collect_sorted(replace(MIX, seed=1).plan(df))


def test_round_robin_weights_cycle_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sources_df = session.range(300).selectExpr("format_string('s%03d', id) AS source")
    source_weights = collect_sorted(round_robin_weights([5, 2, 1])(sources_df))
    assert [weight for _, weight in source_weights] == [5, 2, 1] * 100


def test_named_weights_may_leave_budget_unfilled(spark):
    mixer = SourceMixer(named_weights({"a": 1, None: 1}), share=2.0, max_repeats=2)
    plan = mixer.plan(
        make_documents_by_source(spark, {"a": 5, "b": 10, None: 1})
    ).collect()
    assert targets(plan) == {"a": 20, "b": 0, None: 4}


def test_copy_counts_match_plan_regardless_of_join_strategy(
    spark, monkeypatch, tiny_slices
):
    df = make_documents_by_source(spark, {"a": 90, "b": 20, None: 40})
    planned_copies = Counter({row.doc_id: row.copies for row in MIX.plan(df).collect()})
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    mixed_df = MIX.apply(df.repartition(7))
    assert mixed_df.dtypes == df.dtypes
    assert (
        Counter(row.doc_id for row in mixed_df.filter("copies = 'own'").collect())
        == planned_copies
    )


def test_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (20, None, "silent"), (21, " ", "silent")]
    plan = MIX.plan(make_documents(spark, rows)).collect()
    word_counts = [len((row[1] or "").split()) for row in rows]
    assert sorted(row.size for row in plan) == sorted(word_counts)
    assert targets(plan) == {None: sum(word_counts), "silent": 0}
    assert all(row.taken == row.size for row in plan)


def test_empty_input(spark):
    assert MIX.plan(make_documents(spark, [])).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        round_robin_weights([1, -1])


def test_rejects_zero_attempts():
    with pytest.raises(ValueError, match="attempts"):
        replace(MIX, attempts=0)
