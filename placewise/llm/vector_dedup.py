"""Exact cosine similarity self-join of embeddings, using dual-tree traversal of cover trees.

The top levels are global: each distinct vector is assigned to its nearest global node, which keeps
clusters together. Vectors are sorted by that node, and each consecutive batch becomes one tree. Two
trees are then traversed in two phases. First, their upper nodes are compared as compact bounding
balls, without their vectors. Then, only nodes whose ball is within range of a ball in the other
tree are shuffled to the task that compares individual points.

Clustered vectors are therefore shuffled about once. Vectors distributed uniformly over a
high-dimensional sphere each form their own node, so all pairs of balls are compared, as in any
exact metric index.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat,
    greatest,
    isnotnull,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    size,
    transform,
    unhex,
    when,
    xxhash64,
)

from placewise.functions.arrays import is_nonzero_vector, is_valid_vector
from placewise.functions.columns import quoted
from placewise.llm.arrays import lengths_to_offsets
from placewise.llm.cover_tree import (
    BoundingBalls,
    build_tree,
    find_similar_pairs,
    compute_bounding_balls,
    find_candidate_ball_pairs,
    build_tree_levels,
)
from placewise.llm.links import Links, SimilarityJoin, deduplicate_by_fingerprint
from placewise.llm.texts import to_binary_array, flat_bytes
from placewise.operators.tiles import map_tiles
from placewise.storage.scratch import materialize_to_table

MIN_COSINE = 0.95

_GLOBAL_LEVELS = 2
_ORTHANT_AXES = 64
_FOREST_SCHEMA = (
    "tree long, place long, depth long, ball long, centre binary, radius double"
)
_PROBE_SCHEMA = pa.schema({"ball": pa.int64(), "partner": pa.int64()})


def cosine_join(
    vectors: DataFrame,
    threshold: float = MIN_COSINE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tree_rows: int = 4096,
    top_rows: int = 1024,
) -> SimilarityJoin:
    """Match vectors whose cosine similarity, in double precision, is at least `threshold`.

    Result rows are identified by `id`. `tree_rows` sets the tree size, and the global levels are
    built from a sample of at most `top_rows` vectors. Neither affects the result.

    Vectors that are null, empty or zero, or contain a null or non-finite element, match nothing.
    Vectors of different dimensions never match each other. Duplicate rows are preserved in the
    result but count once as a match. A row with a null id is matched normally but never provides a
    component id. Other columns are ignored, and empty input produces an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    vector = col(quoted(vector_col))
    is_matchable = is_valid_vector(vector, size(vector)) & is_nonzero_vector(vector)
    hash_parts = (lpad(F.hex(xxhash64(lit(seed), vector)), 16, "0") for seed in (1, 2))
    rows_df = vectors.select(
        col(quoted(id_col)).cast("long").alias("id"),
        when(is_matchable, unhex(concat(*hash_parts))).alias("fingerprint"),
        vector.alias("vector"),
    )
    assigned_df = deduplicate_by_fingerprint(rows_df, "vector").withColumn(
        "top", _nearest_global_node(rows_df, top_rows)
    )
    forest_df = _build_forest(assigned_df, threshold, tree_rows)
    nodes_df = forest_df.drop("centre", "radius")
    intra_tree_df = nodes_df.withColumn("partner", col("tree"))
    replicated_df = intra_tree_df.unionByName(
        nodes_df.join(_find_probes(forest_df, threshold), "ball")
    )
    tile_keys = {"left": least("tree", "partner"), "right": greatest("tree", "partner")}
    tiles = replicated_df.withColumns(tile_keys).groupBy("left", "right")
    distinct_df = forest_df.select("fingerprint", "id", "copies")
    return SimilarityJoin(
        rows_df.drop("vector"), distinct_df, tiles, partial(_find_tile_links, threshold)
    )


def _nearest_global_node(df: DataFrame, top_rows: int) -> Column:
    """Return a column with the depth-first index of the global node nearest to each `vector`."""
    fraction = min(1.0, top_rows / max(1, df.count()))
    sample_df = (
        df.sample(fraction, seed=0).filter(isnotnull("fingerprint")).limit(top_rows)
    )
    vectors = sample_df.select("vector").toArrow()["vector"].combine_chunks()
    centres = {}
    for width, indices in _group_by_width(pc.list_value_length(vectors)):
        points = _to_unit_vectors(vectors.take(indices))
        order, depths = build_tree(points, MIN_COSINE)
        centres[width] = points[order[depths <= _GLOBAL_LEVELS]].astype(np.float32)

    @arrow_udf("long")
    def find_nearest_node(vectors: pa.Array) -> pa.Array:
        node_ids = np.zeros(len(vectors), np.int64)
        for width, indices in _group_by_width(pc.list_value_length(vectors)):
            if width in centres:
                points = _quantize(_to_unit_vectors(vectors.take(indices)))
                node_ids[indices] = (points @ _quantize(centres[width]).T).argmax(
                    axis=1
                )
        return pa.array(node_ids)

    return find_nearest_node("vector")


def _quantize(points: np.ndarray) -> np.ndarray:
    """Scale unit vectors to integers, so dot products are exact and task retries deterministic."""
    return np.rint(points * 2048).astype(np.float32)


def _build_forest(
    assigned_df: DataFrame, threshold: float, tree_rows: int
) -> DataFrame:
    """Assign each vector a `tree`, a position (`place`) and `depth` in it, and a bounding `ball`.

    The first vector in each ball also stores the ball's `centre` and `radius`.
    """
    distinct_df = assigned_df.drop("top")
    columns = distinct_df.columns

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(tree_rows, batches):
            for _, indices in _group_by_width(pc.list_value_length(batch["vector"])):
                yield _tree(
                    batch.select(columns).take(indices),
                    batch["number"][indices[0]].as_py(),
                    threshold,
                )

    # A global node may cover many small clusters. Sorting by component signs keeps each together.
    signs = transform(F.slice("vector", 1, _ORTHANT_AXES), lambda x: when(x > 0, "+"))
    sorted_df = assigned_df.orderBy(
        size("vector"), "top", array_join(signs, "", "-"), "fingerprint"
    )
    numbered_df = sorted_df.withColumn("number", monotonically_increasing_id())
    base_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in distinct_df.dtypes
    )
    return materialize_to_table(
        numbered_df.mapInArrow(build_trees, f"{base_schema}, {_FOREST_SCHEMA}")
    )


def _rebatch(
    batch_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        aligned_rows = len(batch) // batch_size * batch_size
        yield from (
            batch.slice(start, batch_size)
            for start in range(0, aligned_rows, batch_size)
        )
        remainder = [batch.slice(aligned_rows)]
    yield from remainder


def _tree(batch: pa.RecordBatch, tree_id: int, threshold: float) -> pa.RecordBatch:
    points = _to_unit_vectors(batch["vector"])
    order, depths = build_tree(points, threshold)
    starts, balls = compute_bounding_balls(points[order], depths)
    positions = np.arange(len(order))
    ball_idx = np.searchsorted(starts, positions, "right") - 1
    ball_idx_at_start = pa.array(ball_idx, mask=starts[ball_idx] != positions)
    centre_offsets = lengths_to_offsets(np.full(len(starts), points.shape[1]))
    tree_columns = {
        "tree": np.full(len(order), tree_id),
        "place": positions,
        "depth": depths,
        "ball": tree_id + ball_idx,
        "centre": to_binary_array(balls.centres.ravel(), centre_offsets).take(
            ball_idx_at_start
        ),
        "radius": pa.array(balls.radii).take(ball_idx_at_start),
    }
    return pa.record_batch(
        dict(zip(batch.column_names, batch.take(order).columns)) | tree_columns
    )


def _find_probes(forest_df: DataFrame, threshold: float) -> DataFrame:
    """Pair each `ball` with every other tree (`partner`) that has a ball within matching range."""

    def find_tile_probes(left: pa.Table, right: pa.Table) -> pa.Table:
        probes = [_PROBE_SCHEMA.empty_table()]
        right_by_width = dict(_group_balls_by_width(right))
        for width, a in _group_balls_by_width(left):
            if (b := right_by_width.get(width)) is not None:
                for i, j in find_candidate_ball_pairs(
                    _as_balls(a), _as_balls(b), threshold
                ):
                    probes += [
                        _find_probes_between(a, i, b, j),
                        _find_probes_between(b, j, a, i),
                    ]
        return pa.concat_tables(probes)

    balls_df = forest_df.filter(isnotnull("radius")).select(
        "tree", "ball", "centre", "radius"
    )
    tile_options = {"left_key": ["ball"], "right_key": ["ball"], "symmetric": True}
    probes_df = map_tiles(
        balls_df, balls_df, find_tile_probes, "ball long, partner long", **tile_options
    )
    return materialize_to_table(probes_df.distinct())


def _find_probes_between(
    sources: pa.Table, i: np.ndarray, targets: pa.Table, j: np.ndarray
) -> pa.Table:
    target_trees = targets["tree"].take(j)
    probes = pa.table([sources["ball"].take(i), target_trees], schema=_PROBE_SCHEMA)
    cross_tree_probes = probes.filter(
        pc.not_equal(sources["tree"].take(i), target_trees)
    )
    return cross_tree_probes.group_by(_PROBE_SCHEMA.names, use_threads=False).aggregate(
        []
    )


def _group_balls_by_width(balls: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    for width, indices in _group_by_width(pc.binary_length(balls["centre"])):
        yield width, balls.take(indices).combine_chunks()


def _as_balls(table: pa.Table) -> BoundingBalls:
    centres, _ = flat_bytes(table["centre"].combine_chunks())
    return BoundingBalls(
        centres.view(np.int8).reshape(table.num_rows, -1), table["radius"].to_numpy()
    )


def _find_tile_links(threshold: float, tile: pa.Table) -> Iterator[Links]:
    points = _to_unit_vectors(tile["vector"].combine_chunks())
    tree_ids, positions, depths = (
        tile[name].to_numpy() for name in ("tree", "place", "depth")
    )
    order, levels = np.argsort(positions), []
    rows_by_tree = [
        order[tree_ids[order] == tree_id] for tree_id in np.unique(tree_ids)
    ]
    for rows in rows_by_tree:
        # If a node's predecessor is not in this tile, reparent it to the root (the first point).
        adjusted_depths = np.where(np.diff(positions[rows]) > 1, 1, depths[rows[1:]])
        levels.append(
            build_tree_levels(
                points[rows], np.concatenate(([0], adjusted_depths)), threshold
            )
        )
    for a, b, cosines in find_similar_pairs(levels[0], levels[-1], threshold):
        yield rows_by_tree[0][a], rows_by_tree[-1][b], cosines


def _group_by_width(
    widths: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct width with the indices at which it occurs."""
    widths = widths.to_numpy()
    for width in np.unique(widths).tolist():
        yield width, np.flatnonzero(widths == width)


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    points = vectors.flatten().cast(pa.float64()).to_numpy().reshape(len(vectors), -1)
    # Scaling by a power of two is exact and prevents overflow when squaring extreme values.
    points = np.ldexp(points, -np.frexp(abs(points).max(axis=1, keepdims=True))[1])
    return points / np.linalg.norm(points, axis=1, keepdims=True)
