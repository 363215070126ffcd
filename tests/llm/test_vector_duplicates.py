"""Test cover tree similarity search against a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest

from jobtrail.llm import queries
from jobtrail.llm.cover_tree import (
    CoverTree,
    find_similar_node_pairs,
    find_intersecting_balls,
    normalize_rows,
)
from jobtrail.llm.vector_duplicates import similar_vector_pairs, vector_components
from tests.comparing import as_tuples, assert_same_rows, run_reference_sql
from tests.llm.corpus import table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(count: int, dimensions: int, seed: int) -> np.ndarray:
    """Generate clusters whose spread ranges from zero (exact duplicates) to beyond the threshold."""
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(0, 12, count)
    noise_scale = np.array([0, 1e-9, 0.02, 0.2, 0.3, 1])[cluster_ids % 6, None]
    centres = rng.normal(size=(12, dimensions))
    return centres[cluster_ids] + noise_scale * rng.normal(size=(count, dimensions))


def test_nesting_covering_and_separation_invariants():
    points = normalize_rows(make_clustered_vectors(400, 5, 0))
    tree = CoverTree(points)
    for node in np.flatnonzero(tree.radius > 0):
        children, level_radius = tree.children(node[None]), 2 ** np.floor(
            np.log2(tree.radius[node])
        )
        _, members = tree.members(node[None])
        distances = np.linalg.norm(points[members] - points[tree.centre[node]], axis=1)
        assert distances.max() == pytest.approx(tree.radius[node])
        assert tree.centre[children[0]] == tree.centre[node]
        assert (tree.radius[children] < level_radius).all()
        centres = points[tree.centre[children]]
        assert all(
            np.linalg.norm(a - b) > 0.999 * level_radius
            for a, b in combinations(centres, 2)
        )


@pytest.mark.parametrize(
    "dimensions, threshold", [(2, 0.999), (5, 0.93), (64, 0.93), (8, -0.2)]
)
def test_traversal_yields_each_similar_pair_once(dimensions, threshold):
    points = normalize_rows(make_clustered_vectors(500, dimensions, 1))
    left = CoverTree(points[:300])
    right = CoverTree(points[300:])
    pair_counts = np.zeros((300, 200), int)
    for left_nodes, right_nodes in find_similar_node_pairs(left, right, threshold):
        for left_node, right_node in zip(left_nodes, right_nodes):
            pair_counts[
                np.ix_(
                    left.members(left_node[None])[1], right.members(right_node[None])[1]
                )
            ] += 1
    assert (pair_counts == (points[:300] @ points[300:].T >= threshold)).all()


@pytest.mark.parametrize("dimensions", [2, 64, 3000])
def test_single_precision_does_not_miss_tangent_balls(dimensions):
    rng = np.random.default_rng(4)
    left_centres, right_centres = (
        normalize_rows(rng.normal(size=(300, dimensions))) for _ in range(2)
    )
    distances = np.linalg.norm(left_centres - right_centres, axis=1)
    fractions = rng.random(300)
    batches = find_intersecting_balls(
        left_centres, distances * fractions, right_centres, distances * (1 - fractions)
    )
    rows, columns, cosines = map(np.concatenate, zip(*batches))
    assert rows[rows == columns].tolist() == list(range(300))
    assert (
        np.abs(cosines - (left_centres @ right_centres.T)[rows, columns]).max() < 1e-14
    )


def test_threshold_comparison_uses_double_precision():
    axes = np.eye(80)
    cosines = 0.93 + np.tile([1e-12, -1e-12], 20)[:, None]
    left = CoverTree(axes[:40])
    right = CoverTree(cosines * axes[:40] + np.sqrt(1 - cosines**2) * axes[40:])
    matched_centres = [
        left.centre[left_nodes]
        for left_nodes, _ in find_similar_node_pairs(left, right, 0.93)
    ]
    assert sorted(np.concatenate(matched_centres)) == list(range(0, 40, 2))


def test_tight_cluster_yields_single_node_pair():
    tree = CoverTree(
        normalize_rows(1 + 0.01 * np.random.default_rng(2).normal(size=(1000, 16)))
    )
    assert [
        len(left_nodes) for left_nodes, _ in find_similar_node_pairs(tree, tree, 0.93)
    ] == [1]


def test_components_and_pairs_match_brute_force_with_split_cells(spark):
    vectors = make_clustered_vectors(700, 6, 3)
    labels = (np.arange(700) % 7 == 0).astype(int)
    df = table(
        spark, list(zip(range(700), vectors.tolist(), labels.tolist())), VECTORS_SCHEMA
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = np.arange(700)
    while (
        component_ids
        != (updated_ids := np.where(adjacency, component_ids, 700).min(axis=1))
    ).any():
        component_ids = updated_ids
    assert as_tuples(vector_components(df, cell_rows=40)) == list(
        zip(range(700), adjacency.sum(axis=1) - 1, component_ids)
    )

    is_identical = (vectors[:, None] == vectors).all(axis=2) & (
        labels[:, None] == labels
    )
    canonical_ids = is_identical.argmax(axis=1)
    expected = [
        (a, b)
        for a, b in np.argwhere(np.tril(adjacency, -1)).tolist()
        if canonical_ids[b] == b and canonical_ids[a] in (a, b)
    ]
    assert as_tuples(similar_vector_pairs(df, cell_rows=300).drop("cosine")) == expected


def test_components_handle_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("inf")],
    ]
    rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    rows += [
        (12, [1, 1], None),
        (13, [1, 1], None),
        (14, [1, 1], 2),
        (15, [1, 1, 0], 1),
    ]
    rows += [
        (16, [1, 1], 1),
        (16, [1, 1], 1),
        (17, [1e300, 1e300], 1),
        (18, [1e-300, 9e-301], 1),
    ]
    vectors = with_conflicting_columns(
        table(spark, [*rows, (None, [1, 1], 1)], VECTORS_SCHEMA)
    )
    assert as_tuples(vector_components(vectors)) == [
        *((vec_id, 0, vec_id) for vec_id in range(16)),
        *((vec_id, 2, 16) for vec_id in (16, 17, 18)),
    ]
    assert vector_components(vectors.limit(0)).isEmpty()


def test_embedding_components_match_reference_sql(spark, sample_tables):
    data_dir = sample_tables / "sf0.01"
    expected = run_reference_sql("embedding_components", data_dir)
    assert_same_rows(queries.embedding_components(spark, str(data_dir)), expected)
