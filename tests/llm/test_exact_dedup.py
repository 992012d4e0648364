"""Tests for exact deduplication against a reference that groups by the full text."""

import random
from collections import defaultdict

import pytest

from specsift.llm import exact_dedup
from specsift.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from specsift.operators import skew
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import make_documents, lowercase_ascii, make_edge_case_rows


def assert_groups_match_reference(spark, rows, block_bytes):
    groups, expected = defaultdict(list), []
    for doc_id, text in rows:
        groups[lowercase_ascii(text)].append((doc_id,))
    for members in groups.values():
        *duplicates, (keep_id,) = sort_rows(members)
        expected += [(doc_id, keep_id, len(members), False) for (doc_id,) in duplicates]
        expected.append((keep_id, keep_id, len(members), True))
    result_df = find_exact_duplicates(make_documents(spark, rows), block_bytes)
    assert collect_sorted(result_df.drop("row")) == sort_rows(expected)


def test_edge_case_rows(spark):
    assert_groups_match_reference(spark, make_edge_case_rows(), block_bytes=32_768)


def test_groups_match_reference_when_shared_blocks_are_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SLICE_BLOCKS", 8)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aAé", [8, 8, 1], k=rng.randrange(14))) for _ in range(400)
    ]
    rows = list(enumerate(texts + ["a" * 9] * 200))
    assert_groups_match_reference(spark, rows + rows[::50], block_bytes=2)


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, -1])
def test_keeps_one_row_per_text_and_preserves_columns(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (1, "A"),
        (2, "a"),
        (2, "a"),
        (1, "b"),
        (None, "b"),
        (None, "c"),
        (3, ""),
        (4, None),
    ]
    df = make_documents(spark, rows)
    deduplicated_df = drop_exact_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    expected = [(None, "c"), (1, "b"), (2, "a"), (4, None)]
    assert collect_sorted(deduplicated_df) == collect_sorted(
        make_documents(spark, expected)
    )


def test_empty_input(spark):
    assert drop_exact_duplicates(make_documents(spark, [])).collect() == []
