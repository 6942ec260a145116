"""Tests that cover tree search returns exactly the same pairs as a brute-force comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from placewise.llm.cover_tree import (
    build_tree,
    find_similar_pairs,
    compute_bounding_balls,
    find_candidate_ball_pairs,
    build_tree_levels,
)
from placewise.llm.vector_dedup import cosine_join
from tests.helpers import table
from tests.llm.corpus import (
    to_multiset,
    reference_connected_components,
    with_conflicting_columns,
)


def generate_clustered_vectors(count, dim, seed):
    """Generate unit vectors in clusters of varying spread, with many pairs near the threshold."""
    rng = np.random.default_rng(seed)
    spreads = rng.choice([0.01, 0.15, 0.25, 3], (count, 1))
    points = rng.normal(size=(8, dim))[rng.integers(8, size=count)]
    points += spreads * rng.normal(size=(count, dim))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def grown(points, threshold):
    order, depths = build_tree(points, threshold)
    return points[order], build_tree_levels(points[order], depths, threshold)


def are_close(a, b):
    both_valid = all(
        v and None not in v and all(map(math.isfinite, v)) and any(v) for v in (a, b)
    )
    if not both_valid or len(a) != len(b):
        return False
    return math.sumprod(*([x / math.hypot(*v) for x in v] for v in (a, b))) >= 0.95


def run_cosine_join(spark, rows, **options):
    vectors_df = table(spark, rows, "vec_id long, embedding array<double>")
    return cosine_join(with_conflicting_columns(vectors_df.repartition(3)), **options)


@pytest.mark.parametrize(
    ("width", "threshold"), [(2, 0.999), (8, 0.95), (64, 0.95), (16, -0.2)]
)
def test_dual_tree_traversal_matches_brute_force(width, threshold):
    points = generate_clustered_vectors(2500, width, width)
    index_a = grown(points[:1500], threshold)
    index_b = grown(points[1500:], threshold)
    for (left, left_tree), (right, right_tree) in [
        (index_a, index_b),
        (index_a, index_a),
    ]:
        actual = [
            p
            for a, b, _ in find_similar_pairs(left_tree, right_tree, threshold)
            for p in zip(a, b)
        ]
        is_similar = left @ right.T >= threshold
        expected = np.argwhere(np.triu(is_similar, 1) if left is right else is_similar)
        assert len(expected) and np.array_equal(sorted(actual), expected)


def test_levels_are_nested_covers_with_halving_radii():
    _, levels = grown(generate_clustered_vectors(800, 8, 0), 0.95)
    assert len(levels[0].centres) == 1 and len(levels[-1].centres) == 800
    for depth, (level, child_level) in enumerate(zip(levels, levels[1:])):
        assert level.radii.max() <= 2.0 ** (1 - depth) + 1e-9
        assert np.array_equal(
            level.centres, child_level.centres[level.first_child].astype(np.float32)
        )


def test_groups_edge_case_vectors_across_multiple_trees(spark):
    edge_cases = [
        None,
        (),
        (0.0, 0.0),
        (0.0, 0.0),
        (1.0, None),
        (1.0, math.nan),
        (math.inf, 1.0),
    ]
    edge_cases += [
        (-math.inf, 1.0),
        (1.0, 0.0),
        (1.0, -0.0),
        (1e300, 1e299),
        (1e-300, 0.0),
        (1.0,),
    ]
    edge_cases += [
        (1.0, 0.0, 0.0, 0.0, 0.0),
        (19.0, 5.0, 3.0, 2.0, 1.0),
        (19.0, -5.0, -3.0, -2.0, -1.001),
    ]
    points = list(map(tuple, generate_clustered_vectors(200, 6, 1).tolist()))
    rows = list(enumerate(edge_cases + points + points[:1] * 90))
    rows += [rows[8], (None, (2.0, 0.0)), (None, (0.0, 3.0)), (9, (0.0, -1.0))]
    actual = run_cosine_join(spark, rows, tree_rows=32).groups().collect()
    assert to_multiset(actual) == to_multiset(
        reference_connected_components(rows, are_close)
    )


@pytest.mark.parametrize(
    ("width", "threshold"), [(2, 0.999), (8, 0.95), (64, 0.95), (16, -1)]
)
def test_candidate_ball_pairs_cover_all_similar_pairs(width, threshold):
    points = generate_clustered_vectors(900, width, width)
    order, depths = build_tree(points, threshold)
    offsets, balls = compute_bounding_balls(points[order], depths)
    is_candidate = np.zeros((len(offsets), len(offsets)), bool)
    for a, b in find_candidate_ball_pairs(balls, balls, threshold):
        is_candidate[a, b] = True
    ball_ids = np.searchsorted(offsets, np.arange(900), "right") - 1
    a, b = np.nonzero(points[order] @ points[order].T >= threshold)
    assert is_candidate[ball_ids[a], ball_ids[b]].all() and balls.radii.max() <= 0.4


def test_prunes_comparisons_between_distant_clusters(spark):
    corners = np.repeat([[1, 1, 1], [1, -1, -1], [-1, 1, -1], [-1, -1, 1]], 20, axis=0)
    points = corners + np.random.default_rng(0).normal(0, 0.02, corners.shape)
    join = run_cosine_join(spark, list(enumerate(points.tolist())), tree_rows=10)
    assert join.tiles.count().count() == 4 * 3
    expected = [(a, b) for b in range(80) for a in range(b // 20 * 20, b)]
    assert to_multiset(
        join.pairs().select("left_id", "right_id").collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize(("clusters", "top_rows"), [(100, 1024), (1000, 16)])
def test_shuffle_volume_is_bounded_for_clustered_vectors(spark, clusters, top_rows):
    rng, count = np.random.default_rng(clusters), 6000
    points = rng.normal(size=(clusters, 64))[rng.integers(clusters, size=count)]
    points += rng.normal(0, 0.2, points.shape)
    vectors = pa.table({"vec_id": np.arange(count), "embedding": points.tolist()})
    join = cosine_join(spark.createDataFrame(vectors), tree_rows=400, top_rows=top_rows)
    assert sum(tile["count"] for tile in join.tiles.count().collect()) < 2.5 * count

    points /= np.linalg.norm(points, axis=1, keepdims=True)
    expected = np.argwhere(np.triu(points @ points.T >= 0.95, 1))
    actual_df = (
        join.pairs().select("left_id", "right_id").orderBy("left_id", "right_id")
    )
    assert np.array_equal(actual_df.toPandas().to_numpy(), expected)


def test_finds_pairs_across_multiple_tiles_and_partitions(
    spark, tiny_limits, many_partitions
):
    rows = list(
        enumerate(
            map(
                tuple,
                generate_clustered_vectors(150, 6, 2).tolist()
                + generate_clustered_vectors(40, 3, 3).tolist(),
            )
        )
    )
    actual_df = (
        run_cosine_join(spark, rows, tree_rows=16, top_rows=2)
        .pairs()
        .select("left_id", "right_id")
    )
    expected = [(a, b) for b, y in rows for a, x in rows[:b] if are_close(x, y)]
    assert to_multiset(actual_df.collect()) == to_multiset(expected)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert run_cosine_join(spark, []).groups().collect() == []
    with pytest.raises(ValueError, match="cosine"):
        run_cosine_join(spark, [], threshold=1.5)
