import math
from unittest.mock import Mock

import numpy as np
import pytest

from kerbline.llm import embeddings, jobs
from kerbline.llm.cover_tree import (
    DEPTH,
    CoverTree,
    DualTreeTraversal,
    build_cover_tree,
    cosine_to_distance,
)
from kerbline.llm.embeddings import find_similar_vectors, find_similar_pairs
from tests.llm.support import find_component_roots, table, with_conflicting_columns
from tests.support import assert_rows_equal

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def make_clustered_vectors(seed: int, num_vectors: int, dim: int) -> np.ndarray:
    """Generate clusters with spreads well below, close to, and well above the distance threshold."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dim))
    cluster_ids = rng.integers(12, size=num_vectors)
    spread = np.array([0.01, 0.22, 0.25, 1.5])[cluster_ids % 4, None]
    return (
        centres[cluster_ids] + spread * rng.normal(size=(num_vectors, dim))
    ) * rng.uniform(0.1, 9, (num_vectors, 1))


def build_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors @ vectors.T / np.outer(norms, norms) >= 0.95


def brute_force_semantic_duplicates(ids: list[int], vectors: np.ndarray) -> list[tuple]:
    adjacency = build_adjacency_matrix(vectors)
    roots = find_component_roots(
        ids, ((ids[i], ids[j]) for i, j in zip(*adjacency.nonzero(), strict=True))
    )
    return [
        (vec_id, row.sum() - 1, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, row in zip(ids, adjacency, strict=True)
    ]


def tree_of(vectors: np.ndarray) -> CoverTree:
    order, first_level = build_cover_tree(vectors)
    return CoverTree(vectors[order], first_level)


def test_cover_tree_levels_are_nested_with_halving_radii():
    tree = tree_of(make_clustered_vectors(0, 800, 6))
    for depth in range(1, DEPTH):
        parent_level, level = tree.levels[depth - 1 : depth + 1]
        assert (
            set(parent_level.starts) <= set(level.starts)
            and level.radii.max() <= 2 / 2**depth + 1e-3
        )
        for first_child, num_children in zip(
            parent_level.first_child, parent_level.children, strict=True
        ):
            siblings = tree.units(
                level.starts[first_child : first_child + num_children]
            )
            assert (
                cosine_to_distance(siblings @ siblings.T)[
                    np.triu_indices(num_children, 1)
                ]
                > 2 / 2**depth - 1e-3
            ).all()


@pytest.mark.parametrize("length", [3, 64])
def test_traversal_yields_each_match_once_and_prunes_most_pairs(length):
    tree = tree_of(make_clustered_vectors(1, 1500, length))
    traversal = DualTreeTraversal(tree, tree, 0.95)
    pair_counts = np.zeros((1500, 1500), int)
    for ranges in traversal:
        for left_start, left_end, right_start, right_end in zip(*ranges, strict=True):
            pair_counts[left_start:left_end, right_start:right_end] += 1
    assert np.array_equal(pair_counts, build_adjacency_matrix(tree.vectors))
    assert traversal.pairs_examined < pair_counts.size / 3


def test_traversal_avoids_per_pair_comparisons_for_loose_clusters(monkeypatch):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(120, 64))[
        rng.integers(120, size=1200)
    ] + 0.7 * rng.normal(size=(1200, 64))
    left = tree_of(vectors)
    right = tree_of(vectors[:700] + 0.35 * rng.normal(size=(700, 64)))
    monkeypatch.setattr(left, "cosines", Mock(wraps=left.cosines))
    pair_counts = np.zeros((1200, 700), int)
    for ranges in DualTreeTraversal(left, right, 0.95):
        for left_start, left_end, right_start, right_end in zip(*ranges, strict=True):
            pair_counts[left_start:left_end, right_start:right_end] += 1
    assert pair_counts.any() and np.array_equal(
        pair_counts,
        build_adjacency_matrix(np.vstack([left.vectors, right.vectors]))[:1200, 1200:],
    )
    assert (
        sum(len(call.args[0]) for call in left.cosines.call_args_list)
        < pair_counts.size / 100
    )


def test_traversal_prunes_or_accepts_tight_clusters_in_bulk():
    rng = np.random.default_rng(6)
    tree = tree_of(
        np.repeat(rng.normal(size=(100, 64)), 20, axis=0)
        + 0.01 * rng.normal(size=(2000, 64))
    )
    traversal = DualTreeTraversal(tree, tree, 0.95)
    assert sum(len(starts) for starts, *_ in traversal) == 100
    assert traversal.pairs_examined < 2000**2 / 100


@pytest.mark.parametrize("length", [3, 64])
def test_search_across_small_trees_matches_brute_force(spark, as_if_large, length):
    vectors = make_clustered_vectors(2, 500, length)
    vectors = np.vstack([vectors, np.tile(vectors[0], (250, 1))])
    ids = np.random.default_rng(3).permutation(len(vectors)).tolist()
    vectors_df = table(spark, zip(ids, vectors.tolist(), strict=True), EMBEDDING_SCHEMA)
    assert_rows_equal(
        find_similar_vectors(vectors_df, tree_vectors=50),
        brute_force_semantic_duplicates(ids, vectors),
    )


def test_tiling_covers_each_tree_pair_once_and_replicates_trees_once_per_group(spark):
    pairs = [(left, right) for right in range(40) for left in range(right + 1)]
    assignments = embeddings._assign_trees_to_tiles(
        table(spark, pairs, "left bigint, right bigint"), grove_size=8
    ).collect()
    tile_trees = {(row.tile, row.tree) for row in assignments}
    covered_pairs = [
        (partner, row.tree)
        for row in assignments
        for partner in row.partners
        if (row.tile, partner) in tile_trees
    ]
    assert sorted(covered_pairs) == sorted(pairs) and len(assignments) == 40 * 5


@pytest.mark.parametrize(
    ("trees", "length", "expected"),
    [(0, 64, 1), (40, 64, 5), (10**6, 64, 16), (10**6, 4096, 3)],
)
def test_tree_group_size_preserves_parallelism_and_is_capped(trees, length, expected):
    assert (
        embeddings._tree_group_size(
            trees, [length], embeddings.MAX_TREE_VECTORS, tasks=16
        )
        == expected
    )


def test_similar_pairs_match_brute_force(spark):
    vectors = make_clustered_vectors(4, 200, 8)
    blocks = find_similar_pairs(
        table(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA), tree_vectors=60
    ).collect()
    pairs = {
        frozenset((left_id, right_id))
        for left_ids, right_ids in blocks
        for left_id in left_ids
        for right_id in right_ids
    }
    assert pairs == set(
        map(frozenset, np.argwhere(build_adjacency_matrix(vectors)).tolist())
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        (10, [1e-300, 1e-300]),
        (11, [1e300, 1e300]),
        (12, [-1.0, -1.0]),
    ]
    rows += [
        (13, [1.0, 1.0, 0.0]),
        (14, [1.0, -1.0]),
        (14, [1.0, -1.0]),
        (15, [0.5] * 5000),
        (16, [2.0] * 5000),
    ]
    expected = [
        (vec_id, 0, vec_id, True)
        for vec_id in (*range(len(invalid_vectors)), None, 12, 13)
    ]
    expected += [
        (10, 1, 10, True),
        (11, 1, 10, False),
        *[(14, 1, 14, True)] * 2,
        (15, 1, 15, True),
        (16, 1, 15, False),
    ]
    assert_rows_equal(
        find_similar_vectors(
            with_conflicting_columns(table(spark, rows, EMBEDDING_SCHEMA))
        ),
        expected,
    )


def test_preserves_rows_with_duplicate_keys_and_vectors(spark, either_size):
    rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, -0.0]),
        (2, [1.0, 0.0]),
        (3, [1.0, 0.01]),
        (None, [1.0, 0.0]),
        (None, None),
    ]
    rows += [
        (3, [0.0, 1.0]),
        (4, [0.01, 1.0]),
        (4, None),
        (5, [-1.0, 0.0]),
        (5, []),
        (6, None),
        (6, None),
    ]
    expected = [
        (1, 3, 1, True),
        *[(2, 3, 1, False)] * 2,
        (3, 3, 1, False),
        *[(None, 0, None, True)] * 2,
    ]
    expected += [
        (3, 1, 1, False),
        (4, 1, 1, False),
        (4, 0, 1, False),
        *[(5, 0, 5, True), (6, 0, 6, True)] * 2,
    ]
    assert_rows_equal(
        find_similar_vectors(table(spark, rows, EMBEDDING_SCHEMA)), expected
    )


def test_lookup_table_contains_only_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "lookup_join", Mock(wraps=embeddings.lookup_join))
    vectors = make_clustered_vectors(7, 50, 8).tolist()
    find_similar_vectors(
        table(spark, enumerate(vectors + vectors[:3]), EMBEDDING_SCHEMA)
    )
    lookup_dfs = [call.args[1] for call in embeddings.lookup_join.call_args_list]
    assert [df.count() for df in lookup_dfs if "vector" in df.columns] == [3]


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(table(spark, [], EMBEDDING_SCHEMA)).count() == 0


def test_job_matches_brute_force(spark, data_dir):
    rows = jobs.read_corpus_table(spark, data_dir, "embeddings").collect()
    expected = brute_force_semantic_duplicates(
        [row.vec_id for row in rows], np.array([row.embedding for row in rows])
    )
    assert_rows_equal(jobs.embedding_duplicates(spark, data_dir), expected)
