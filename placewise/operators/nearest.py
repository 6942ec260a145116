"""Exact k-nearest-neighbour join.

Candidates that fit in `spark.placewise.taskBytes` are broadcast, so the queries are not shuffled.
Otherwise both sides are split into blocks, each block pair (a tile) yields its local top-k matches,
and a window selects the global top k. Grouped inputs, and inputs where one side fits in a single
block, are shuffled into tiles. Other blocks are written once and paired without a shuffle
(`block_pairs`).

When both sides span many tiles, a Euclidean search on dense vectors first partitions the candidates
into cells, and each query probes only the cells that could contain a match (`cell_routes`). Every
probe shuffles the query, so this plan requires a low estimated probe count. All plans return the
same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    isnotnull,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from placewise.functions.columns import quoted
from placewise.functions.memory import with_memory_release
from placewise.operators.block_pairs import map_block_pairs
from placewise.operators.cell_routes import (
    SAMPLE_QUERIES,
    CellRouter,
    estimate_probe_count,
    prune_duplicate_candidates,
)
from placewise.operators.matrices import (
    VECTOR_COL,
    DenseBlock,
    Matrix,
    SparseBlock,
    SparseRows,
    first_duplicates_mask,
    round_distances,
    to_matrix,
    normalize_rows,
)
from placewise.operators.sizes import measure
from placewise.operators.tiles import choose_block_rows, map_tiles
from placewise.session import TASK_BYTES, TILE_ROWS, get_size_limit
from placewise.storage.scratch import materialize, materialize_to_table

# A task holds each candidate vector element as both float64 and float32.
_BYTES_PER_ELEMENT = 12

# Approximate passes over each side for a cell search. Plain tiling takes one per opposite block.
_CELL_PASSES = 8

# Maximum average number of cells a query may be shuffled to, excluding its home cell.
_MAX_PROBES = 3


@dataclass(frozen=True)
class SearchConfig:
    """Settings for comparing queries with candidates.

    Both sides have a `vector` column: an array of `width` finite numbers, a map from index to
    positive weight, or null. The metric is squared Euclidean distance or, with `cosine`, cosine
    distance, rounded to 9 decimals. Ties are broken by the candidate columns `order_by`, ascending.

    With `group`, both sides also have that column, and queries only match within their group.
    With `route`, queries do not need the column: the function maps each vector to a list of
    distinct integer groups to search.
    """

    width: int
    order_by: Sequence[str]
    group: str | None = None
    route: Callable[[pa.Array], pa.Array] | None = None
    cosine: bool = False


def nearest_join(
    queries: DataFrame, candidates: DataFrame, config: SearchConfig, k: int = 1
) -> DataFrame:
    """Join each query to its `k` nearest candidates. See `CandidateIndex.nearest`."""
    return CandidateIndex(candidates, config).nearest(queries, k)


def can_broadcast(candidates: DataFrame, width: int) -> bool:
    """Return whether a materialized candidate table fits in the per-task memory budget."""
    size = measure(candidates, VECTOR_COL)
    required_bytes = size.bytes + size.rows * width * _BYTES_PER_ELEMENT
    return required_bytes <= get_size_limit(candidates.sparkSession, TASK_BYTES)


class CandidateIndex:
    """A candidate table that is sized once, broadcast if it fits, and reused across searches.

    The table is read more than once, so it should be stored or materialized.
    """

    def __init__(
        self, df: DataFrame, config: SearchConfig, broadcast: bool = True
    ) -> None:
        self._search = config
        self._table = (
            df.withColumnRenamed(config.group, "_group") if config.group else df
        )
        self._fields = [
            f for f in self._table.schema if f.name not in (VECTOR_COL, "_group")
        ]
        self._shared = None
        if broadcast and can_broadcast(df, config.width):
            # Arrow rejects a null struct that has non-nullable fields.
            nullable_schema = self._table.schema.toNullable()
            nullable_df = self._table.select(
                *(col(quoted(f.name)).cast(f.dataType) for f in nullable_schema)
            )
            self._shared = df.sparkSession.sparkContext.broadcast(nullable_df.toArrow())

    def nearest(self, queries: DataFrame, k: int = 1) -> DataFrame:
        """Return the non-vector columns of both sides, plus `distance` and a 1-based `rank`.

        The non-vector query columns must form a unique key. A query with a null vector or no
        candidates yields a single row, with nulls in the remaining columns.
        """
        key_fields = [field for field in queries.schema if field.name != VECTOR_COL]
        schema = StructType(
            [StructField(f.name, f.dataType) for f in key_fields + self._fields]
        )
        schema.add("distance", DoubleType()).add("rank", IntegerType())
        if self._search.group and not self._search.route:
            queries = queries.withColumn("_group", col(self._search.group))
        if self._shared is None:
            return self._nearest_by_tiles(
                queries, [field.name for field in key_fields], k, schema
            )

        broadcast_candidates = self._shared
        config = self._search

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            searcher = _LocalSearcher(broadcast_candidates.value, config, k)
            for batch in batches:
                if config.route:
                    batch = batch.append_column(
                        "_group", config.route(batch[VECTOR_COL])
                    )
                yield from searcher.nearest(pa.Table.from_batches([batch])).to_batches()

        return queries.mapInArrow(with_memory_release(search_partition), schema)

    def _nearest_by_tiles(
        self, queries: DataFrame, key: list[str], k: int, schema: StructType
    ) -> DataFrame:
        config, candidates = self._search, self._table
        if config.route and not candidates.isEmpty():
            routed_df = queries.withColumn(
                "_group", arrow_udf(config.route, "array<int>")(VECTOR_COL)
            )
            return self._first_k(
                self._meet_in_blocks(routed_df, candidates, k, schema), key, k
            )

        queries = materialize(queries)
        if config.route:
            candidates = candidates.drop("_group")
        if not self._cells_may_pay(queries):
            return self._first_k(
                self._meet(queries, candidates, key, k, schema), key, k
            )
        if not self._visits_are_cheap(queries, k):
            pruned_df = materialize(
                prune_duplicate_candidates(candidates, config.order_by, k)
            )
            return self._first_k(
                self._meet_in_blocks(queries, pruned_df, k, schema), key, k
            )

        router = CellRouter(
            queries, candidates, config.width, config.order_by, k, "_group"
        )
        home_matches = self._meet(router.homes(), router.candidates(), key, k, schema)
        home_top_k = materialize_to_table(self._first_k(home_matches, key, k))
        probes = router.visits(home_top_k.filter(col("rank") == k))
        probe_matches = self._meet(probes, router.candidates(), key, k, schema)
        return self._first_k(home_top_k.union(probe_matches), key, k)

    def _cells_may_pay(self, queries: DataFrame) -> bool:
        """Return whether partitioning into cells could be cheaper than plain tiling.

        Sparse vectors are excluded: they are roughly equidistant, so cell boundaries prune nothing.
        """
        if self._search.group or self._search.cosine:
            return False
        inputs = queries, self._table
        row_threshold = _CELL_PASSES * get_size_limit(queries.sparkSession, TILE_ROWS)
        are_dense = all(
            isinstance(df.schema[VECTOR_COL].dataType, ArrayType) for df in inputs
        )
        return are_dense and all(
            df.filter(isnotnull(VECTOR_COL)).count() > row_threshold for df in inputs
        )

    def _visits_are_cheap(self, queries: DataFrame, k: int) -> bool:
        """Return whether the probe count is acceptable. Small query sets may probe every cell."""
        if queries.count() <= SAMPLE_QUERIES:
            return True
        return (
            estimate_probe_count(queries, self._table, self._search.width, k)
            <= _MAX_PROBES
        )

    def _meet(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        key: list[str],
        k: int,
        schema: StructType,
    ) -> DataFrame:
        """Return each query's top `k` matches per tile, matching within `_group` if present."""
        config = self._search
        group_col = "_group" if "_group" in candidates.columns else None
        if group_col:
            # Wrap the key in a struct so that null keys form a group with no candidates.
            queries = queries.withColumn("_group", struct("_group"))
            candidates = candidates.filter(isnotnull("_group"))
            candidates = candidates.withColumn("_group", struct("_group"))
        else:
            row_counts = queries.count(), candidates.count()
            if min(row_counts) > choose_block_rows(queries.sparkSession, row_counts):
                return self._meet_in_blocks(queries, candidates, k, schema)
        ungrouped_config = SearchConfig(
            config.width, config.order_by, cosine=config.cosine
        )
        drop_cols = [group_col] if group_col else []

        def search_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
            searcher = _LocalSearcher(
                candidate_rows.drop_columns(drop_cols), ungrouped_config, k
            )
            return searcher.nearest(query_rows.drop_columns(drop_cols))

        return map_tiles(
            queries,
            candidates,
            search_tile,
            schema,
            left_key=key,
            right_key=config.order_by,
            group=group_col,
        )

    def _meet_in_blocks(
        self, queries: DataFrame, candidates: DataFrame, k: int, schema: StructType
    ) -> DataFrame:
        """Return each query's top `k` matches per candidate block.

        A routed query is stored once, with the list of all its groups.
        """
        config = self._search

        def build_search_fn(candidate_rows: pa.Table) -> Callable[[pa.Table], pa.Table]:
            return _LocalSearcher(candidate_rows, config, k).nearest

        group_col = "_group" if config.group else None
        return map_block_pairs(
            queries, candidates, build_search_fn, schema, together=group_col
        )

    def _first_k(self, matches: DataFrame, key: list[str], k: int) -> DataFrame:
        rank_window = Window.partitionBy(*map(quoted, key)).orderBy(
            asc_nulls_last("distance"), *self._search.order_by
        )
        is_matched = isnotnull("distance")
        return (
            matches.withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= k)
            .filter(is_matched | (col("rank") == 1))
            .withColumn("rank", when(is_matched, col("rank")))
        )


class _LocalSearcher:
    """In-memory search over one task's candidates, sorted so that the row index breaks ties."""

    def __init__(self, candidates: pa.Table, config: SearchConfig, k: int) -> None:
        self._search, self._k = config, k
        candidates = candidates.filter(pc.is_valid(candidates[VECTOR_COL]))
        candidates = candidates.sort_by(
            [(name, "ascending") for name in config.order_by]
        )
        self._rows = _select_payload(candidates)
        self._groups = pc.unique(candidates["_group"]) if config.group else None
        block_cls = (
            SparseBlock if pa.types.is_map(candidates[VECTOR_COL].type) else DenseBlock
        )
        self._blocks = {}
        for group, row_idx, matrix in self._by_group(candidates):
            # Duplicate vectors tie for every query, so only the first `k` can be in the top k.
            keep_mask = first_duplicates_mask(matrix, k)
            if not keep_mask.all():
                matrix = (
                    matrix.kept(keep_mask)
                    if isinstance(matrix, SparseRows)
                    else matrix[keep_mask]
                )
            self._blocks[group] = row_idx[keep_mask], block_cls(matrix)

    def nearest(self, queries: pa.Table) -> pa.Table:
        valid_idx = np.flatnonzero(pc.is_valid(queries[VECTOR_COL]).to_numpy())
        valid_queries = (
            queries if len(valid_idx) == len(queries) else queries.take(valid_idx)
        )
        query_idx, candidate_idx, distance = self._contenders(valid_queries)
        top_k_idx, rank = self._best(query_idx, candidate_idx, distance)

        matched_idx = valid_idx[query_idx[top_k_idx]]
        unmatched_idx = np.setdiff1d(np.arange(len(queries)), matched_idx)

        def pad_nulls(values: np.ndarray) -> pa.Array:
            array = pa.array(values)
            return pa.concat_arrays([array, pa.nulls(len(unmatched_idx), array.type)])

        left = _select_payload(queries).take(
            np.concatenate([matched_idx, unmatched_idx])
        )
        right = self._rows.take(pad_nulls(candidate_idx[top_k_idx]))
        return pa.table(
            [
                *left.columns,
                *right.columns,
                pad_nulls(distance[top_k_idx]),
                pad_nulls(rank.astype(np.int32)),
            ],
            names=[*left.column_names, *right.column_names, "distance", "rank"],
        )

    def _best(
        self, query: np.ndarray, candidate: np.ndarray, distance: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and ranks of each query's top `k` pairs."""
        order = np.lexsort((candidate, distance, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order]) + 1
        return order[rank <= self._k], rank[rank <= self._k]

    def _contenders(self, queries: pa.Table) -> tuple[np.ndarray, ...]:
        """Return indices and distances for a superset of each query's top `k` pairs."""
        scale = 0.5 if self._search.cosine else 1.0
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for group, query_rows, matrix in self._by_group(queries):
            if group in self._blocks:
                candidate_rows, block = self._blocks[group]
                for pairs in block.contenders(matrix, self._k):
                    distance = round_distances(scale * block.distances(matrix, pairs))
                    # A query unlike any candidate ties with all of them, so keep the top k early.
                    top_k_idx, _ = self._best(*pairs, distance)
                    query_idx, candidate_idx = (indices[top_k_idx] for indices in pairs)
                    results.append(
                        (
                            query_rows[query_idx],
                            candidate_rows[candidate_idx],
                            distance[top_k_idx],
                        )
                    )
        return tuple(map(np.concatenate, zip(*results)))

    def _by_group(self, table: pa.Table) -> Iterator[tuple[int, np.ndarray, Matrix]]:
        """Yield `(group code, row indices, vectors)` for each candidate group in `table`."""
        codes = np.zeros(len(table), np.int64)
        row_idx = np.arange(len(table))
        if self._groups is not None:
            groups = table["_group"].combine_chunks()
            if pa.types.is_list(groups.type):
                groups, row_idx = (
                    groups.flatten(),
                    groups.value_parent_indices().to_numpy(),
                )
            codes = (
                pc.index_in(groups, self._groups, skip_nulls=True)
                .fill_null(-1)
                .to_numpy()
            )
            codes, row_idx = codes[codes >= 0], row_idx[codes >= 0]
        order = np.argsort(codes, kind="stable")
        unique_codes, starts = np.unique(codes[order], return_index=True)
        vectors = table[VECTOR_COL].combine_chunks()
        for group, group_rows in zip(
            unique_codes.tolist(), np.split(row_idx[order], starts[1:])
        ):
            yield group, group_rows, self._matrix(vectors.take(group_rows))

    def _matrix(self, vectors: pa.Array) -> Matrix:
        width = self._search.width
        if self._search.cosine:
            return normalize_rows(to_matrix(vectors, width))
        is_sparse = pa.types.is_map(vectors.type)
        return SparseRows(vectors, width) if is_sparse else to_matrix(vectors, width)


def _select_payload(table: pa.Table) -> pa.Table:
    return table.select(
        [name for name in table.column_names if name not in (VECTOR_COL, "_group")]
    )
