"""Tests for the subspace similarity join against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from specsift.llm import embedding_dedup
from specsift.llm.embedding_dedup import find_similar_vectors
from specsift.llm.subspaces import Subspaces
from specsift.operators import skew
from tests.comparison import collect_sorted
from tests.llm.corpus import reference_components, with_conflicting_columns


def make_embeddings(spark, rows):
    schema = "vec_id bigint, embedding array<double>, label int"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def make_clustered_vectors(n_vectors, dims, noise):
    """Generate clustered vectors of varying magnitude, with about a third in a single cluster."""
    rng = np.random.default_rng(dims)
    centroids = rng.normal(size=(n_vectors // 4, dims))
    cluster_ids = np.where(
        rng.random(n_vectors) < 1 / 3, 0, rng.integers(len(centroids), size=n_vectors)
    )
    return (
        centroids[cluster_ids] + noise * rng.normal(size=(n_vectors, dims))
    ) * rng.uniform(1, 9, (n_vectors, 1))


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize(
    "dims, min_cosine, noise", [(64, 0.98, 0.14), (13, 0.9, 0.4), (3, 0.5, 1)]
)
def test_similar_pairs_share_midpoint_cell(dims, min_cosine, noise):
    vectors = make_clustered_vectors(300, dims, noise)
    subspaces = Subspaces(dims, 10**6, min_cosine, block_dims=4, cell_rows=100)
    points = subspaces.rotate(vectors)
    all_indices = np.arange(len(vectors))
    candidates = np.zeros((len(vectors),) * 2, bool)
    for block in range(len(subspaces.blocks)):
        candidates |= (
            is_close := subspaces.within_budget(points, all_indices, all_indices, block)
        )
        left, right = np.nonzero(is_close)
        midpoint_assignments = zip(
            subspaces.midpoint_cells(points, left, right, block), left
        )
        assert set(midpoint_assignments) <= set(
            zip(*subspaces.nearby_cells(points, block))
        )
    assert (
        candidates[cosine_similarity_matrix(vectors) >= min_cosine].all()
        and candidates.mean() < 0.5
    )


def test_grid_resolution_scales_with_label_row_count():
    vectors = np.random.default_rng(0).normal(size=(20_000, 64))
    for n_rows in (1_000, 5_000, 20_000):
        subspaces = Subspaces(64, n_rows, 0.98, block_dims=8, cell_rows=300)
        cells, _ = subspaces.nearby_cells(subspaces.rotate(vectors[:n_rows]), block=0)
        assert 150 < np.bincount(cells).max() < 400


@pytest.mark.parametrize(
    "cell_rows, broadcast_bytes",
    [
        (embedding_dedup.CELL_ROWS, skew.BROADCAST_BYTES),
        (60, skew.BROADCAST_BYTES),
        (30, 0),
    ],
    ids=[
        "whole labels",
        "one label tiled and one gridded",
        "both gridded without broadcast",
    ],
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, cell_rows, broadcast_bytes
):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    vectors = make_clustered_vectors(400, dims=20, noise=0.14)
    vectors = np.vstack([vectors, vectors[:20], vectors[:4]])
    labels = (np.arange(len(vectors)) % 4 == 0).astype(int)
    adjacency = (cosine_similarity_matrix(vectors) >= 0.98) & (
        labels[:, None] == labels
    )
    components = reference_components(len(vectors), zip(*np.nonzero(adjacency)))
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    assert collect_sorted(find_similar_vectors(make_embeddings(spark, rows))) == [
        (n, adjacency[n].sum() - 1, min(component), n == min(component))
        for n, component in enumerate(components)
    ]


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    invalid_rows = [
        (n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, start=20)
    ]
    rows = [
        *[
            (1, [1.0, 1.0], 1),
            (1, [1.0, 1.0], 1),
            (2, [1e300, 1e300], 1),
            (None, [1e-300] * 2, 1),
        ],
        *[(3, [1.0, 1.0], 2), (4, [1.0, 1.0], None), (5, [1.0, 1.0], None)],
        *[(6, [1.0, 1.0, 0.0], 1), (7, [-1.0, -1.0], 1), (8, [2.0], 1), (9, [3.0], 1)],
    ]
    assert collect_sorted(
        find_similar_vectors(make_embeddings(spark, rows + invalid_rows))
    ) == [
        *[(None, 3, 1, False), (1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False)],
        *((n, 0, n, True) for n in range(3, 8)),
        *[(8, 1, 8, True), (9, 1, 8, False)],
        *((n, 0, n, True) for n, _, _ in invalid_rows),
    ]


def test_empty_input(spark):
    assert find_similar_vectors(make_embeddings(spark, [])).collect() == []
