"""Exact k-nearest-neighbour self-join for tables too large for a single machine.

Rows are partitioned into `Cells`. Each row first searches its home cell to get a search radius
(`reach`): the distance to its k-th neighbour so far. Each pair of cells is then compared once, with
one of the two designated as the host. A row of the other cell is shuffled to the host only if it
could find a neighbour there, or be one. One matrix multiplication covers both directions.

Outliers (`is_stray`) have a much larger radius than the rest of their cell. They are excluded from
the cell's radius, since they would cause entire cells to be shuffled to it. Instead, each outlier
probes every cell within its own radius.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    dense_rank,
    explode,
    least,
    lit,
    nvl,
    percentile_approx,
    row_number,
    size,
    struct,
    when,
)

from placewise.functions.arrays import fingerprint
from placewise.functions.columns import quoted
from placewise.operators.cells import Cells, boundary_distances
from placewise.operators.lookup import lookup_join
from placewise.operators.matrices import VECTOR_COL, to_matrix
from placewise.operators.mutual import BlockNeighbours, search_bidirectional
from placewise.operators.sizes import materialize_with_size
from placewise.operators.tiles import map_tiles
from placewise.session import TILE_ROWS, get_size_limit
from placewise.storage.scratch import materialize, materialize_to_table

_CHUNK_ROWS = 256

# A cell has outliers if any squared search radius exceeds this multiple of the cell's median.
_OUTLIER_RATIO = 4


def nearest_self_join(df: DataFrame, id_col: str, width: int, k: int = 1) -> DataFrame:
    """Join each `(id_col, vector)` row to its `k` nearest other rows, breaking ties by lowest id.

    Returns `id_col`, `neighbour_id`, `distance` and `rank`. Rows with no neighbours are omitted.
    Collected and broadcast data grows sublinearly with the row count.
    """
    df = df.select(col(quoted(id_col)).alias("id"), VECTOR_COL)
    pruned_df = _limit_duplicates(df, k)
    row_count, max_copies = pruned_df.agg(count("*"), F.max("copy")).first()
    if row_count <= get_size_limit(pruned_df.sparkSession, TILE_ROWS):
        top_k = _first_k(_meet(pruned_df, pruned_df, width, k), k)
    else:
        top_k = _nearest_by_cells(
            Cells.fit(pruned_df.drop("copy"), row_count, width), width, k
        )

    if max_copies == k + 1:
        # Pruned duplicates have the same neighbours as the last retained copy of their vector.
        top_k = materialize_to_table(top_k)
        last_copies = pruned_df.filter(col("copy") == k + 1).select(
            "id", _vector_fingerprint()
        )
        lookup = materialize_with_size(
            last_copies.join(top_k, "id").withColumnRenamed("id", "last_id")
        )
        duplicates = lookup_join(
            df.select("id", _vector_fingerprint()), lookup, "fingerprint"
        )
        top_k = top_k.union(
            duplicates.filter(col("id") > col("last_id")).select(top_k.columns)
        )
    return top_k.withColumnRenamed("id", id_col)


def build_self_join_candidates(df: DataFrame, id_col: str, k: int) -> DataFrame:
    """Return self-join candidates. Only the first `k + 1` copies of each vector can be matched."""
    pruned_df = _limit_duplicates(df.select(col(id_col).alias("id"), VECTOR_COL), k)
    return pruned_df.select(col("id").alias("neighbour_id"), VECTOR_COL)


def drop_self_matches(matches: DataFrame, id_col: str, k: int) -> DataFrame:
    """Drop self-matches, then re-rank and keep each row's top `k` neighbours."""
    rank_window = Window.partitionBy(id_col).orderBy("distance", "neighbour_id")
    return (
        matches.filter(col("neighbour_id") != col(id_col))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
    )


def visits(cells: Cells, queries: DataFrame, width: int) -> DataFrame:
    """Return one row per query and additional `cell` to probe, with the query's `home_cell`.

    Queries are routed to regions using the broadcast region centroids, then to cells using the
    cell centroids in each region.
    """
    median, p90, maximum = (
        percentile_approx("reach", quantile) for quantile in (0.5, 0.9, 1.0)
    )
    no_outliers = maximum <= _OUTLIER_RATIO * median
    cell_radius = when(no_outliers, maximum).otherwise(
        least(p90, _OUTLIER_RATIO * median)
    )
    cell_radii = queries.groupBy("cell").agg(
        nvl(cell_radius, lit(-1.0)).alias("cell_reach")
    )
    cell_radii = materialize_to_table(cell_radii)
    centroids = materialize_to_table(
        cells.centres.join(cell_radii.hint("merge"), "cell")
    )
    radius_by_region = dict(centroids.groupBy("region").max("cell_reach").collect())
    broadcast_centroids = cells.region_centres
    region_radii = np.array(
        [radius_by_region.get(i, -1.0) for i in range(len(broadcast_centroids.value))]
    )

    @arrow_udf("array<int>")
    def route_to_regions(rows: pa.Array) -> pa.Array:
        region_ids = np.arange(len(region_radii), dtype=np.int32)

        def get_masks(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            home_region = chunk["home_region"].to_numpy()[:, None]
            return (
                _is_host(region_ids, home_region) | (region_ids == home_region),
                np.True_,
            )

        table = pa.Table.from_struct_array(rows)
        return _select_destinations(
            table, region_ids, broadcast_centroids.value, region_radii, get_masks
        )

    def route_to_cells(rows: pa.Table, region_cells: pa.Table) -> pa.Table:
        region_ids, cell_ids = (
            region_cells[name].to_numpy() for name in ("region", "cell")
        )

        def get_masks(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            home_region, home_cell = (
                chunk[name].to_numpy()[:, None] for name in ("home_region", "home_cell")
            )
            is_host = np.where(
                region_ids == home_region,
                _is_host(cell_ids, home_cell),
                _is_host(region_ids, home_region),
            )
            return is_host, cell_ids != home_cell

        matrix = to_matrix(region_cells[VECTOR_COL], width)
        radii = region_cells["cell_reach"].to_numpy()
        rows = rows if len(region_cells) else rows[:0]
        return rows.append_column(
            "cell", _select_destinations(rows, cell_ids, matrix, radii, get_masks)
        )

    flagged_df = lookup_join(queries, cell_radii, "cell").select(
        "id",
        VECTOR_COL,
        "reach",
        col("region").alias("home_region"),
        col("cell").alias("home_cell"),
        nvl(col("reach") > col("cell_reach"), lit(True)).alias("is_stray"),
    )
    routed_df = materialize_to_table(
        flagged_df.withColumn("region", route_to_regions(struct("*")))
    )
    region_probes = routed_df.withColumn("region", explode("region"))
    schema = region_probes.withColumn("cell", lit(None).cast("array<int>")).schema
    tile_keys = {"left_key": ["id"], "right_key": ["cell"], "group": "region"}
    routed_df = map_tiles(region_probes, centroids, route_to_cells, schema, **tile_keys)
    return materialize_to_table(routed_df.filter(size("cell") > 0)).withColumn(
        "cell", explode("cell")
    )


def _nearest_by_cells(cells: Cells, width: int, k: int) -> DataFrame:
    home_top_k = materialize_to_table(
        _first_k(_meet(cells.placed, cells.placed, width, k, "cell"), k)
    )
    # Rows with fewer than `k` neighbours so far get a null `reach`, meaning an unbounded radius.
    radii = home_top_k.filter(col("rank") == k).select(
        "id", col("distance").alias("reach")
    )
    with_radius_df = materialize_to_table(
        cells.placed.join(radii.hint("merge"), "id", "left")
    )
    probe_matches = _meet(
        visits(cells, with_radius_df, width), with_radius_df, width, k, "cell"
    )
    return _first_k(home_top_k.drop("rank").union(probe_matches), k)


def _is_host(target_id: np.ndarray, source_id: np.ndarray) -> np.ndarray:
    """Return whether `target_id` hosts its comparison with `source_id`.

    Exactly one of two distinct ids is the host, and each id hosts about half of its pairs.
    """
    return (target_id != source_id) & (
        (target_id > source_id) == ((target_id + source_id) % 2 == 0)
    )


def _select_destinations(
    rows: pa.Table,
    target_ids: np.ndarray,
    centroids: np.ndarray,
    target_radii: np.ndarray,
    get_masks: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
) -> pa.Array:
    """Return the ids of the regions or cells that each row is routed to.

    `get_masks` returns two masks for a chunk of rows: which targets are hosts for each row, and
    which targets it may be routed to at all.
    """
    counts, selected = [[0]], [np.empty(0, int)]
    for start in range(0, len(rows), _CHUNK_ROWS):
        chunk = rows[start : start + _CHUNK_ROWS]
        bounds = boundary_distances(
            to_matrix(chunk[VECTOR_COL], centroids.shape[1]), centroids
        )
        is_host, is_allowed = get_masks(chunk)
        is_outlier = chunk["is_stray"].to_numpy()[:, None]
        in_row_radius = bounds <= _get_search_radii(chunk)[:, None]
        in_target_radius = bounds <= target_radii
        should_route = is_allowed & np.where(
            is_host, in_row_radius | in_target_radius, in_row_radius & is_outlier
        )
        counts.append(should_route.sum(axis=1))
        selected.append(np.nonzero(should_route)[1])
    offsets = np.concatenate(counts).cumsum()
    return pa.ListArray.from_arrays(offsets, target_ids[np.concatenate(selected)])


def _meet(
    left_df: DataFrame,
    right_df: DataFrame,
    width: int,
    k: int,
    group_col: str | None = None,
) -> DataFrame:
    """Return `(id, neighbour_id, distance)` for the per-tile top `k` of the rows on both sides."""

    def search_tile(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        tables = left_rows.sort_by("id"), right_rows.sort_by("id")
        ids = [table["id"] for table in tables]
        distinct_tables = tables[:1] if ids[0].equals(ids[1]) else tables
        blocks = [
            BlockNeighbours(
                to_matrix(table[VECTOR_COL], width), _get_search_radii(table), k
            )
            for table in distinct_tables
        ]
        search_bidirectional(blocks[0], blocks[-1])
        results = zip(ids, ids[::-1], (block.found() for block in blocks))
        return pa.concat_tables(
            pa.table(
                {
                    "id": row_ids.take(rows),
                    "neighbour_id": other_ids.take(neighbours),
                    "distance": distance,
                }
            )
            for row_ids, other_ids, (rows, neighbours, distance) in results
        )

    columns = [
        name
        for name in ("id", VECTOR_COL, "reach", group_col)
        if name in right_df.columns
    ]
    id_type = right_df.schema["id"].dataType.simpleString()
    return map_tiles(
        left_df.select(columns),
        right_df.select(columns),
        search_tile,
        f"id {id_type}, neighbour_id {id_type}, distance double",
        left_key=["id"],
        right_key=["id"],
        group=group_col,
        symmetric=left_df is right_df,
    )


def _get_search_radii(rows: pa.Table) -> np.ndarray:
    if "reach" not in rows.column_names:
        return np.full(len(rows), math.inf)
    return rows["reach"].fill_null(math.inf).to_numpy()


def _first_k(matches: DataFrame, k: int) -> DataFrame:
    """Return each row's top `k` distinct matches.

    An outlier can match the same row twice, so duplicates share a dense rank and are deduplicated.
    """
    rank = dense_rank().over(
        Window.partitionBy("id").orderBy("distance", "neighbour_id")
    )
    return matches.withColumn("rank", rank).filter(col("rank") <= k).distinct()


def _limit_duplicates(df: DataFrame, k: int) -> DataFrame:
    """Keep the first `k + 1` rows by id for each distinct vector, numbered in the `copy` column."""
    copy_number = row_number().over(Window.partitionBy("fingerprint").orderBy("id"))
    numbered_df = (
        df.select("*", _vector_fingerprint())
        .withColumn("copy", copy_number)
        .drop("fingerprint")
    )
    return materialize(numbered_df.filter(col("copy") <= k + 1))


def _vector_fingerprint() -> Column:
    return fingerprint(VECTOR_COL).alias("fingerprint")
