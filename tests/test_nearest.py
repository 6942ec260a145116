"""Test nearest-neighbour and similarity joins against brute-force search."""

import random
import re
import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from placewise.operators.approximate import CellIndex, approximate_nearest_join
from placewise.operators.matrices import (
    DenseBlock,
    SparseBlock,
    round_distances,
    normalize_rows,
)
from placewise.operators.nearest import SearchConfig, _LocalSearcher, nearest_join
from placewise.operators.similarity import cluster_similar_names, find_similar_pairs
from placewise.operators.tiles import map_tiles
from placewise.session import TASK_BYTES, TILE_ROWS
from tests.comparison import assert_same_rows
from tests.helpers import get_file_mtimes, get_physical_plan, stored_plans, table
from tests.plain.text import BruteForceIndex, spelling_vector

QUERY_SCHEMA = "q int, side string, vector array<double>"
CANDIDATE_SCHEMA = "c int, side string, vector array<double>"


def pairwise_squared_distances(queries, candidates):
    return round_distances(((queries[:, None] - candidates[None]) ** 2).sum(axis=2))


def generate_grid_rows(count, sides, seed):
    """Generate points on a small grid to produce many duplicates and distance ties."""
    rng = random.Random(seed)
    return [
        (n, rng.choice(sides), rng.choices([0.0, 1.0, 2.0], k=3)) for n in range(count)
    ]


def assert_shortlist_contains_nearest(block, queries, k):
    shortlist = {pair for pairs in block.contenders(queries, k) for pair in zip(*pairs)}
    top_k = pairwise_squared_distances(queries, block.matrix).argsort(kind="stable")[
        :, :k
    ]
    assert {
        (query, candidate) for query, row in enumerate(top_k) for candidate in row
    } <= shortlist


@pytest.mark.parametrize("k", [1, 4, 200])
@pytest.mark.parametrize(
    ("offset", "scale"), [(0, 1), (1000, 1e-3), (0, 1e-5), (0, 1e19), (0, 1e36)]
)
def test_single_precision_shortlist_contains_nearest_neighbours(offset, scale, k):
    rng = np.random.default_rng(0)
    points = offset + scale * rng.normal(size=(420, 12)) * rng.choice(
        [0, 0.01, 1, 3], (420, 1)
    )
    assert_shortlist_contains_nearest(DenseBlock(points[:120]), points[120:], k)


@pytest.mark.parametrize("k", [1, 5])
@pytest.mark.parametrize("density", [0.01, 0.1, 5])
def test_integer_score_shortlist_contains_nearest_neighbours(density, k):
    rng = np.random.default_rng(0)
    counts = rng.poisson(density, (500, 40)).astype(float)
    for points in (normalize_rows(counts), counts * rng.random(counts.shape) * 9):
        assert_shortlist_contains_nearest(SparseBlock(points[:200]), points[200:], k)


@pytest.mark.parametrize(
    ("n_candidates", "n_queries", "is_unlike"),
    [(20_000, 10_000, False), (400, 2500, True)],
)
def test_sparse_search_has_bounded_peak_memory(n_candidates, n_queries, is_unlike):
    def to_arrow_table(id_column, vectors):
        maps = pa.array(vectors, pa.map_(pa.int32(), pa.float64()))
        return pa.table({id_column: np.arange(len(vectors)), "vector": maps})

    vectors = [[(n % 150, 0.6), (150 + n // 150, 0.8)] for n in range(n_candidates)]
    candidates = to_arrow_table("c", vectors)
    queries = to_arrow_table(
        "q", [[(383, 1.0)]] * n_queries if is_unlike else vectors[:n_queries]
    )
    tracemalloc.start()
    matches = _LocalSearcher(candidates, SearchConfig(384, ["c"]), 1).nearest(queries)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert matches["c"].to_pylist() == (
        [0] * n_queries if is_unlike else list(range(n_queries))
    )
    assert peak_bytes < 50 << 20


def test_radius_search_includes_boundary():
    points = np.array([row[2] for row in generate_grid_rows(300, "a", 0)]) / 10 + 5
    actual = {
        pair
        for pairs in DenseBlock(points).within(points, 0.02)
        for pair in zip(*pairs)
    }
    assert actual == set(
        zip(*np.nonzero(pairwise_squared_distances(points, points) <= 0.02))
    )


@pytest.mark.parametrize("group", [None, "side"])
def test_nearest_join(spark, either_plan, group):
    queries = generate_grid_rows(70, ["a", "a", "b", "c", "unknown", None], 1) + [
        (70, "a", None)
    ]
    candidates = generate_grid_rows(60, ["a", "a", "b", None], 2) + [
        (60, "c", [9.0] * 3),
        (61, "a", None),
    ]
    expected = []
    for q, side, vector in queries:
        eligible = [
            c for c in candidates if c[2] and (not group or (side and c[1] == side))
        ]
        ranked = enumerate(
            BruteForceIndex(eligible, lambda c: c[2]).top(vector, 3), start=1
        )
        rows = [(q, side, c[0], distance, rank) for rank, (c, distance) in ranked]
        expected += rows or [(q, side, None, None, None)]

    candidates_df = table(spark, candidates[::-1], CANDIDATE_SCHEMA).drop(
        *([] if group else ["side"])
    )
    result = nearest_join(
        table(spark, queries, QUERY_SCHEMA),
        candidates_df,
        SearchConfig(3, ["c"], group),
        k=3,
    )
    assert ("Exchange" in get_physical_plan(result)) == (either_plan == "shuffled")
    assert_same_rows(result.collect(), expected)


def test_skewed_group_is_split_into_bounded_tiles(spark, tiny_limits):
    df = spark.range(300).selectExpr("id", "if(id < 200, 0, id) AS g")
    schema = "id bigint, g bigint"

    def count_tile_rows(left, right):
        return left.from_pydict({"id": [len(left)], "g": [len(right)]})

    tiles = map_tiles(
        df, df, count_tile_rows, schema, left_key=["id"], right_key=["id"], group="g"
    )
    tiles = tiles.collect()
    assert max(map(max, tiles)) <= 40
    assert sum(left * right for left, right in tiles) == 200**2 + 100


def test_approximate_join_is_independent_of_execution_plan(spark, configure, tmp_path):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(9000, 6))
    query_points = points[:2500] + rng.normal(0, 0.2, (2500, 6))
    candidates = table(spark, enumerate(points.tolist()), "c int, vector array<double>")
    queries = table(
        spark, enumerate([*query_points.tolist(), None]), "q int, vector array<double>"
    )

    def run_join(n_partitions, **options):
        inputs = queries.repartition(n_partitions), candidates.repartition(n_partitions)
        return sorted(
            approximate_nearest_join(
                *inputs, SearchConfig(6, ["c"]), **options
            ).collect()
        )

    baseline = run_join(2, recall=0.9, index_path=str(tmp_path))
    index_mtimes = get_file_mtimes(tmp_path)
    assert (
        run_join(2, index_path=str(tmp_path)) == baseline
        and get_file_mtimes(tmp_path) == index_mtimes
    )
    configure({TASK_BYTES: "0"})
    *rows, unmatched = run_join(5, recall=0.9)
    assert [*rows, unmatched] == baseline
    exact_index = BruteForceIndex(range(len(points)), points.__getitem__)
    assert (
        np.mean([row.c == exact_index.nearest(query_points[row.q])[0] for row in rows])
        >= 0.9
    )
    assert len(rows) == len(query_points) and unmatched == (
        len(query_points),
        None,
        None,
        None,
    )


def count_vector_shuffles(*plans):
    """Count the shuffles in the given plans that move vectors or packed vector blocks."""
    return len(
        re.findall(
            r"\) Exchange\nInput .*\b(?:vector|block|left|right)#", "".join(plans)
        )
    )


def test_queries_are_not_replicated_per_probed_cell(spark, configure):
    points = np.random.default_rng(7).normal(size=(2, 400, 32)).tolist()
    queries = table(spark, enumerate([*points[0], None]), "q int, vector array<double>")
    candidates = table(spark, enumerate(points[1]), "c int, vector array<double>")
    config = SearchConfig(32, ["c"])
    expected = approximate_nearest_join(queries, candidates, config, k=3).collect()

    configure({TASK_BYTES: "0", TILE_ROWS: "100"})
    with stored_plans() as plans:
        matches = approximate_nearest_join(queries, candidates, config, k=3)
    # Only the candidates are shuffled, once, to group them into per-cell blocks.
    assert count_vector_shuffles(*plans, get_physical_plan(matches)) == 1
    assert_same_rows(matches.collect(), expected)
    unmatched = approximate_nearest_join(queries, candidates.limit(0), config, k=3)
    assert sorted(unmatched.collect()) == [(q, None, None, None) for q in range(401)]


def test_index_fitted_on_small_sample_covers_all_rows_and_meets_recall(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(4000, 6))
    query_points = points[:1500] + rng.normal(0, 0.3, (1500, 6))
    candidates = table(spark, enumerate(points.tolist()), "c int, vector array<double>")
    queries = table(
        spark, enumerate(query_points.tolist()), "q int, vector array<double>"
    )
    config = SearchConfig(6, ["c"])
    index = CellIndex.fit(queries, candidates, config, 1, 0.9, np.inf, sample_rows=160)
    assert index.probes < len(index.centres) <= 20 and index.placed.count() == len(
        points
    )
    exact_index = BruteForceIndex(range(len(points)), points.__getitem__)
    matches = index.nearest(queries, config)
    assert (
        np.mean(
            [
                row.c == exact_index.nearest(query_points[row.q])[0]
                for row in matches.collect()
            ]
        )
        >= 0.9
    )


def test_prefix_filtering_has_no_false_negatives(spark, either_plan):
    rng = random.Random(5)
    names = sorted(
        {"".join(rng.choices("abC ", k=rng.choice([0, 3, 6, 40]))) for _ in range(250)}
    )
    vectors = np.array([spelling_vector(name) for name in names])
    distances = pairwise_squared_distances(vectors, vectors)
    pair_indices = zip(*np.nonzero(distances <= 0.8))
    expected = [
        (names[a], names[b], float(distances[a, b])) for a, b in pair_indices if a < b
    ]
    assert len(expected) > 100
    pairs = find_similar_pairs(table(spark, zip(names), "name string"), "name", 0.8)
    assert_same_rows(pairs.collect(), expected)


def test_prunes_pairs_sharing_only_a_late_prefix_bucket(spark):
    rng = random.Random(1)
    names = {"".join(rng.choices("abcdefgh", k=14)) for _ in range(600)}
    with mock.patch(
        "placewise.operators.similarity.map_tiles", wraps=map_tiles
    ) as map_tiles_spy:
        find_similar_pairs(table(spark, zip(names), "name string"), "name", 0.5)
    left, right = (
        dict(df.groupBy("party").count().collect())
        for df in map_tiles_spy.call_args[0][:2]
    )
    n_comparisons = sum(
        size * right.get(group_key, 0) for group_key, size in left.items()
    )
    bucket_sizes = np.bincount(np.array(list(right)) // 2, list(right.values()))
    assert n_comparisons < 0.7 * (bucket_sizes**2).sum()


def test_similar_names_are_clustered_transitively(spark, either_plan):
    letters = "abcdefghijklmnopqrstuvwxyz0123456789"
    chain = [letters[start : start + 16] for start in range(20)]
    names = table(spark, zip([*chain, "outro"]), "name string")
    clusters = dict(cluster_similar_names(names, "name", 0.5).collect())
    assert len({clusters[name] for name in chain}) == 1 and clusters["outro"] == "outro"
