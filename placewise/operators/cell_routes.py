"""Prune an exact search by routing each query only to the cells that could contain a match.

A query first probes its home cell, the one it would be assigned to as a candidate. The distance to
its kth match there sets its search radius, `reach`. It then probes every other cell whose boundary
is within that radius, so no match or tie is missed. A query with fewer than k matches in its home
cell probes every cell.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    nvl,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from placewise.functions.arrays import fingerprint
from placewise.functions.columns import quoted
from placewise.operators.cells import (
    SAMPLE_PER_CENTRE,
    Cells,
    boundary_distances,
    fit_kmeans,
)
from placewise.operators.matrices import (
    VECTOR_COL,
    nearest_centres,
    squared_norms,
    to_matrix,
)
from placewise.operators.tiles import map_tiles
from placewise.session import TILE_ROWS, get_size_limit
from placewise.storage.scratch import materialize_to_table

_CHUNK_ROWS = 256

# Limits on the number of queries and cells used to estimate the probe count.
SAMPLE_QUERIES = 256
_SAMPLE_CELLS = 256

# Maps (queries, search radii, centres) to a mask of which queries are routed to which centres.
_RoutingPredicate = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class CellRouter:
    """Assigns queries and candidates to cells for a Euclidean `k`-nearest-neighbour search.

    Both inputs have a nullable `vector` array of length `width`, and a query's remaining columns
    form its key. Every output has the input's columns plus the cell id in the column named by `cell`.
    """

    def __init__(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        width: int,
        order_by: Sequence[str],
        k: int,
        cell: str,
    ) -> None:
        self._width = width
        self._cell = cell
        self._key = queries.drop(VECTOR_COL).columns
        packed_candidates = materialize_to_table(
            _pack_rows(prune_duplicate_candidates(candidates, order_by, k), order_by)
        )
        self._cells = Cells.fit(packed_candidates, packed_candidates.count(), width)

        packed_queries = _pack_rows(queries, self._key).withColumn(
            "reach", lit(math.inf)
        )
        assigned = self._routed(
            packed_queries.filter(isnotnull(VECTOR_COL)), _is_nearest
        )
        self._homes = assigned.withColumn("cell", get("cell", 0)).drop(
            "region", "reach"
        )
        self._without_vector = packed_queries.filter(isnull(VECTOR_COL))

    def candidates(self) -> DataFrame:
        """Return each candidate that could rank in a query's top `k`, with its assigned cell."""
        return self._unpacked(self._cells.placed)

    def homes(self) -> DataFrame:
        """Return each query once with its home cell, or null if it has no vector or nearby cell."""
        return self._unpacked(self._homes.unionByName(self._without_vector, True))

    def visits(self, kth_matches: DataFrame) -> DataFrame:
        """Return a row per query and non-home cell that may contain a match within its radius.

        `kth_matches` has the query columns and the `distance` to the `k`th match in the home cell.
        """
        radii = kth_matches.select(_payload_struct(self._key), "distance").hint("merge")
        packed_queries = self._homes.join(radii, "payload", "left").select(
            "id",
            "payload",
            VECTOR_COL,
            col("cell").alias("home"),
            nvl("distance", lit(math.inf)).alias("reach"),
        )
        probes = self._routed(packed_queries, _is_within_radius).withColumn(
            "cell", explode("cell")
        )
        return self._unpacked(probes.filter(~col("cell").eqNullSafe(col("home"))))

    def _routed(
        self, packed_queries: DataFrame, predicate: _RoutingPredicate
    ) -> DataFrame:
        """Materialize a row per query and target `region`, listing its target cells in `cell`.

        Regions are selected using their broadcast centres. Cell centres are joined in tiles.
        """
        broadcast_centres = self._cells.region_centres
        width = self._width

        @arrow_udf("array<int>")
        def select_regions(rows: pa.Array) -> pa.Array:
            region_ids = np.arange(len(broadcast_centres.value), dtype=np.int32)
            return _select_destinations(
                pa.Table.from_struct_array(rows),
                region_ids,
                broadcast_centres.value,
                predicate,
            )

        def with_cells(rows: pa.Table, cells: pa.Table) -> pa.Table:
            cells = cells.sort_by("cell")
            cell_ids = cells["cell"].to_numpy()
            centres = to_matrix(cells[VECTOR_COL], width)
            return rows.append_column(
                "cell", _select_destinations(rows, cell_ids, centres, predicate)
            )

        with_regions = materialize_to_table(
            packed_queries.withColumn(
                "region", select_regions(struct(VECTOR_COL, "reach"))
            )
        )
        exploded = with_regions.withColumn("region", explode("region"))
        schema = exploded.withColumn("cell", lit(None).cast("array<int>")).schema
        keys = {"left_key": ["id"], "right_key": ["cell"], "group": "region"}
        return materialize_to_table(
            map_tiles(exploded, self._cells.centres, with_cells, schema, **keys)
        )

    def _unpacked(self, df: DataFrame) -> DataFrame:
        return df.select("payload.*", VECTOR_COL, col("cell").alias(self._cell))


def prune_duplicate_candidates(
    candidates: DataFrame, order_by: Sequence[str], k: int
) -> DataFrame:
    """Keep the first `k` candidates per non-null vector; duplicates tie, so no others can match."""
    duplicate_rank = row_number().over(
        Window.partitionBy(fingerprint(VECTOR_COL)).orderBy(*order_by)
    )
    ranked = candidates.filter(isnotnull(VECTOR_COL)).withColumn(
        "_copy", duplicate_rank
    )
    return ranked.filter(col("_copy") <= k).drop("_copy")


def estimate_probe_count(
    queries: DataFrame, candidates: DataFrame, width: int, k: int
) -> float:
    """Estimate the mean number of non-home cells probed per query, using a bounded sample.

    Both inputs must be materialized and have at least one non-null vector. The estimate is only
    used to choose a plan.
    """
    queries, candidates = (
        df.select(VECTOR_COL).dropna() for df in (queries, candidates)
    )
    candidate_count = candidates.count()
    num_cells = min(
        math.ceil(candidate_count / get_size_limit(queries.sparkSession, TILE_ROWS)),
        _SAMPLE_CELLS,
    )

    def sample_vectors(df: DataFrame, row_count: int, sample_size: int) -> np.ndarray:
        return to_matrix(
            df.sample(min(1.0, sample_size / row_count), seed=0).toArrow()[VECTOR_COL],
            width,
        )

    centres = fit_kmeans(
        sample_vectors(candidates, candidate_count, SAMPLE_PER_CENTRE * num_cells),
        num_cells,
    )
    query_sample = sample_vectors(queries, queries.count(), SAMPLE_QUERIES)

    def compute_top_k_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = np.full((len(query_sample), k), math.inf)
        for batch in batches:
            matrix = to_matrix(batch[VECTOR_COL], width)
            scores = squared_norms(matrix) - 2 * query_sample @ matrix.T
            top_k = np.partition(np.hstack([top_k, scores]), k - 1)[:, :k]
        distances = (top_k + squared_norms(query_sample)[:, None]).ravel()
        yield pa.record_batch(
            {"query": np.arange(len(query_sample)).repeat(k), "distance": distances}
        )

    partition_top_k = candidates.mapInArrow(
        compute_top_k_distances, "query long, distance double"
    )
    radius = get(sort_array(collect_list("distance")), k - 1).alias("reach")
    radii = (
        partition_top_k.groupBy("query")
        .agg(radius)
        .toArrow()
        .sort_by("query")["reach"]
        .to_numpy()
    )
    return (
        float(
            _is_within_radius(query_sample, radii.clip(0), centres).sum(axis=1).mean()
        )
        - 1
    )


def _pack_rows(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return `(id, payload, vector)` rows, nesting input columns to avoid name collisions."""
    row_id = xxhash64(*map(quoted, key_cols)).alias("id")
    return df.select(row_id, _payload_struct(df.drop(VECTOR_COL).columns), VECTOR_COL)


def _payload_struct(columns: Sequence[str]) -> Column:
    return struct(*map(quoted, columns)).alias("payload")


def _is_nearest(queries: np.ndarray, _: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return nearest_centres(queries, centres) == np.arange(len(centres))


def _is_within_radius(
    queries: np.ndarray, reach: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    return ~(boundary_distances(queries, centres) > reach[:, None])


def _select_destinations(
    rows: pa.Table,
    centre_ids: np.ndarray,
    centres: np.ndarray,
    predicate: _RoutingPredicate,
) -> pa.Array:
    """Return, for each row, the ids of the centres that `predicate` routes it to."""
    counts = np.zeros(len(rows), int)
    indices = [np.empty(0, int)]
    for start in range(0, len(rows) if len(centres) else 0, _CHUNK_ROWS):
        chunk = rows[start : start + _CHUNK_ROWS]
        queries = to_matrix(chunk[VECTOR_COL], centres.shape[1])
        is_selected = predicate(queries, chunk["reach"].to_numpy(), centres)
        counts[start : start + len(chunk)] = is_selected.sum(axis=1)
        indices.append(np.nonzero(is_selected)[1])
    return pa.ListArray.from_arrays(
        np.append(0, counts.cumsum()), centre_ids[np.concatenate(indices)]
    )
