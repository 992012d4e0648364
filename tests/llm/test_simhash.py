"""Tests for SimHash deduplication and its Golay join keys against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from specsift.llm import simhash
from specsift.llm.golay import GolayKeys
from specsift.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import (
    WORDS,
    reference_components,
    make_documents,
    lowercase_ascii,
    make_edge_case_rows,
    make_prose,
)


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))
    shingle_starts = range(max(len(words) - 3, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42)
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def assert_groups_match_brute_force(spark, rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    components = reference_components(
        len(rows),
        (p for p in pairs if hamming_distance(*(fingerprints[i] for i in p)) <= 4),
    )
    member_ids = [
        [rows[i][0] for i in component if rows[i][0] is not None]
        for component in components
    ]
    expected = [
        (row[0], fingerprint, min(ids, default=None))
        for row, fingerprint, ids in zip(rows, fingerprints, member_ids)
    ]
    result_rows = find_near_duplicates(make_documents(spark, rows)).collect()
    unsigned_rows = (
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result_rows
    )
    assert sort_rows(unsigned_rows) == sort_rows(expected)
    return components


def all_keys(golay, fingerprints):
    routes, route_fingerprints = golay.routes(fingerprints)
    keys, route_indices = golay.keys(routes, route_fingerprints)
    return keys.tolist(), route_fingerprints[route_indices].tolist()


def hamming_distance(left, right):
    return (left ^ right).bit_count()


def test_every_word_has_one_or_six_codewords_within_four_bits():
    codeword_counts = (GolayKeys(4).nearby_codewords(np.arange(2048)) >= 0).sum(axis=1)
    assert np.bincount(codeword_counts).tolist() == [0, 1 + 23 + 253, 0, 0, 0, 0, 1771]


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4, 5, 8])
def test_similar_fingerprints_share_canonical_join_key(distance):
    rng = random.Random(distance)
    golay = GolayKeys(distance)
    left = np.array([rng.getrandbits(64) for _ in range(1_500)], np.uint64).view(
        np.int64
    )
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), distance)) for _ in left
    ]
    right = left ^ np.array(flip_masks, np.uint64).view(np.int64)
    join_keys = golay.meeting_keys(left, right).tolist()
    assert join_keys == golay.meeting_keys(right, left).tolist()
    for side in (left, right):
        assert set(zip(*all_keys(golay, side))) >= set(zip(join_keys, side.tolist()))


def test_unrelated_fingerprints_rarely_share_join_keys():
    keys, _ = all_keys(
        GolayKeys(4), np.random.default_rng(0).integers(-(2**63), 2**63, 3_000)
    )
    assert len(keys) - len(set(keys)) < 100


def test_rejects_unsupported_max_distance():
    with pytest.raises(ValueError, match="max_distance"):
        GolayKeys(9)


def test_edge_case_rows(spark):
    assert_groups_match_brute_force(
        spark, [*make_edge_case_rows(), (20, "a\x0bb\xa0c\x1cd e"), (21, "a b c d")]
    )


def test_large_tiled_near_duplicate_cluster_matches_brute_force(
    spark, monkeypatch, tiny_slices
):
    monkeypatch.setattr(simhash, "PART_ROWS", 10)
    monkeypatch.setattr(simhash, "SIZING_STRIDE", 2)
    rng = random.Random(2)
    texts = [make_prose(seed) for seed in range(100, 150)]
    for _ in range(250):
        words = make_prose(rng.choice([7, 7, 7, 8]), 150).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts.append(" ".join(words))
    component_sizes = [
        len(component)
        for component in assert_groups_match_brute_force(spark, list(enumerate(texts)))
    ]
    assert max(component_sizes) > 80 and component_sizes[50:].count(1) > 10


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (2, "a  b"),
        (1, "A b"),
        (1, "A b"),
        (None, "a b"),
        (None, "c"),
        (3, None),
        (4, " "),
    ]
    deduplicated_df = drop_near_duplicates(make_documents(spark, rows))
    assert collect_sorted(deduplicated_df) == collect_sorted(
        make_documents(spark, [(None, "c"), (1, "A b"), (3, None)])
    )


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
