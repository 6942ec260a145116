"""Test the exact k-NN join of two large tables against a brute-force reference."""

from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit

from placewise.operators import nearest
from placewise.operators.cell_routes import estimate_probe_count
from placewise.operators.cells import Cells
from placewise.operators.nearest import SearchConfig, nearest_join
from placewise.operators.tiles import map_tiles
from placewise.session import TASK_BYTES, TILE_ROWS
from tests.comparison import assert_same_rows
from tests.helpers import get_physical_plan, stored_plans, table
from tests.test_nearest import pairwise_squared_distances, count_vector_shuffles


def brute_force_knn(queries, candidates, k):
    for query_id, point in enumerate(queries):
        distances = pairwise_squared_distances(point[None], candidates)[0]
        for rank, candidate_id in enumerate(
            distances.argsort(kind="stable")[:k], start=1
        ):
            yield query_id, int(candidate_id), float(distances[candidate_id]), rank
        if not len(candidates):
            yield query_id, None, None, None


def check_join_and_collect_pairs(spark, queries, candidates, k):
    """Verify the join and return the (queries, candidates) inputs of its home-cell and probe passes.

    The column names deliberately collide with the search's internal columns, and one of the
    columns that identify a query is null.
    """
    left = table(
        spark, enumerate([*queries.tolist(), None]), "cell int, vector array<double>"
    )
    right = table(
        spark, enumerate([*candidates.tolist(), None]), "id int, vector array<double>"
    )
    left = left.withColumn("reach", lit(None).cast("int"))
    config = SearchConfig(queries.shape[1], ["id"])
    with mock.patch.object(nearest, "map_tiles", wraps=map_tiles) as map_tiles_spy:
        actual = nearest_join(left, right, config, k).drop("reach").collect()
    unmatched = len(queries), None, None, None
    assert_same_rows(actual, [*brute_force_knn(queries, candidates, k), unmatched])
    return [call.args[:2] for call in map_tiles_spy.call_args_list]


def test_clustered_queries_probe_few_cells(spark, configure):
    configure({TASK_BYTES: "0", TILE_ROWS: "60"})
    rng = np.random.default_rng(0)
    clusters = rng.normal(size=(60, 16)).repeat(50, axis=0)
    queries, candidates = clusters + rng.normal(0, 0.02, (2, 3000, 16))
    queries = np.vstack([queries, rng.normal(size=(10, 16))])
    _, (probes_df, _) = check_join_and_collect_pairs(spark, queries, candidates, k=3)
    # Tiling without cell routing would replicate every query to all 50 blocks.
    assert 0 < probes_df.count() < len(queries)


def test_handles_cross_cell_ties_and_duplicate_skew_on_both_sides(spark, tiny_limits):
    rng = np.random.default_rng(1)
    candidates = np.vstack(
        [rng.integers(0, 5, (140, 3)), np.ones((70, 3)), [[1e4] * 3]]
    )
    queries = np.vstack(
        [rng.integers(0, 9, (140, 3)) / 2, np.ones((70, 3)), [[9e3] * 3]]
    )
    (home_queries_df, candidates_df), _ = check_join_and_collect_pairs(
        spark, queries, rng.permutation(candidates), k=2
    )
    assert home_queries_df.count() == len(queries) + 1
    assert candidates_df.groupBy("vector").count().agg(F.max("count")).first()[0] == 2


def test_query_in_empty_region_probes_all_cells(spark, configure, monkeypatch):
    original_fit = Cells.fit

    def fit_with_empty_region(*args):
        cells = original_fit(*args)
        centroids = np.vstack([cells.region_centres.value, [[50.0, 50.0]]])
        return Cells(
            spark.sparkContext.broadcast(centroids), cells.centres, cells.placed
        )

    configure({TASK_BYTES: "0", TILE_ROWS: "20"})
    monkeypatch.setattr(Cells, "fit", fit_with_empty_region)
    queries, candidates = np.random.default_rng(2).normal(size=(2, 200, 2))
    (home_queries_df, _), _ = check_join_and_collect_pairs(
        spark, queries * 30, candidates, k=1
    )
    assert home_queries_df.filter(isnull("_group._group")).count() > 1


@pytest.mark.parametrize(("n_queries", "n_candidates"), [(200, 0), (5, 200)])
def test_skips_cell_routing_when_one_side_is_small(
    spark, configure, n_queries, n_candidates
):
    configure({TASK_BYTES: "0", TILE_ROWS: "20"})
    points = np.random.default_rng(3).normal(size=(n_queries + n_candidates, 2))
    assert (
        len(check_join_and_collect_pairs(spark, *np.split(points, [n_queries]), k=1))
        == 1
    )


def test_unclustered_vectors_are_not_shuffled_to_every_cell(spark, tiny_limits):
    queries, candidates = np.random.default_rng(4).normal(size=(2, 300, 48))
    candidates[::4] = candidates[0]
    left = table(
        spark, enumerate([*queries.tolist(), None]), "q int, vector array<double>"
    )
    right = table(
        spark, enumerate([*candidates.tolist(), None]), "c int, vector array<double>"
    )
    with stored_plans() as plans:
        result_df = nearest_join(left, right, SearchConfig(48, ["c"]), k=2)
    # Only the candidates are shuffled, once, to drop excess duplicates.
    assert count_vector_shuffles(*plans, get_physical_plan(result_df)) == 1
    unmatched = len(queries), None, None, None
    assert_same_rows(
        result_df.collect(), [*brute_force_knn(queries, candidates, 2), unmatched]
    )


def test_probe_estimate_distinguishes_clustered_from_unclustered_vectors(
    spark, tiny_limits
):
    def estimate_probes(points):
        dfs = (
            table(spark, zip(vectors.tolist()), "vector array<double>")
            for vectors in points
        )
        return estimate_probe_count(*dfs, width=32, k=1)

    rng = np.random.default_rng(5)
    clusters = rng.normal(size=(20, 32)).repeat(20, axis=0)
    noise = rng.normal(size=(2, 400, 32))
    assert estimate_probes(clusters + noise / 100) < 1 and estimate_probes(noise) > 15
