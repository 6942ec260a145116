"""Exact similarity self-joins of names by their spelling vectors.

The joins use prefix filtering (Bayardo et al., 2007), with hash buckets ordered by ascending
frequency. Two unit vectors can be similar only if their first shared bucket is in the prefix of
both, because their cosine is at most the product of their suffix norms from that bucket on. Each
name is therefore replicated only to its few rarest buckets. In addition, one vector of a similar
pair must have a suffix norm of at least the square root of the cosine threshold, which makes it a
leader in that bucket. Two non-leaders in a bucket are never compared.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    map_entries,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from placewise.encoders.spelling import TRIGRAM_ENCODER, TrigramHashEncoder
from placewise.functions.arrays import bind
from placewise.functions.columns import collection_literal
from placewise.operators.components import connected_components, merge_components
from placewise.operators.matrices import (
    DECIMALS,
    DenseBlock,
    round_distances,
    to_matrix,
)
from placewise.operators.nearest import VECTOR_COL
from placewise.operators.tiles import map_tiles
from placewise.session import repartition_across_cores
from placewise.storage.scratch import materialize


def find_similar_pairs(
    names: DataFrame,
    column: str,
    max_distance: float,
    encoder: TrigramHashEncoder = TRIGRAM_ENCODER,
) -> DataFrame:
    """Return `(a, b, distance)` for all pairs of distinct names within `max_distance`, with `a < b`."""
    width = encoder.width

    def find_pairs_in_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        queries = to_matrix(left[VECTOR_COL], width)
        block = DenseBlock(to_matrix(right[VECTOR_COL], width))
        empty_pairs = np.empty((2, 0), np.int64)
        a, b = np.concatenate(
            [empty_pairs, *block.within(queries, max_distance)], axis=1
        )
        # Emit each pair only in its first shared bucket to avoid duplicates.
        is_first_bucket = ~(
            _rarer_bucket_mask(left, width)[a] & _rarer_bucket_mask(right, width)[b]
        ).any(axis=1)
        a, b = a[is_first_bucket], b[is_first_bucket]
        distance = round_distances(block.distances(queries, (a, b)))
        pairs = pa.table(
            {"a": left["name"].take(a), "b": right["name"].take(b), "d": distance}
        )
        is_diagonal_tile = (
            len(left) and pc.index(right["name"], left["name"][0]).as_py() >= 0
        )
        return (
            pairs.filter(pc.less(pairs["a"], pairs["b"])) if is_diagonal_tile else pairs
        )

    schema = "a string, b string, d double"
    pairs = _map_candidate_tiles(
        names, column, max_distance, encoder, find_pairs_in_tile, schema
    )
    return pairs.select(least("a", "b"), greatest("a", "b"), "d").toDF(
        "a", "b", "distance"
    )


def cluster_similar_names(
    names: DataFrame,
    column: str,
    max_distance: float,
    encoder: TrigramHashEncoder = TRIGRAM_ENCODER,
) -> DataFrame:
    """Add `family` to distinct names, identifying their connected component in the similarity graph.

    Nearly all spellings of a common name are similar to each other. Instead of emitting every pair,
    each tile emits at most one edge per name, which yields the same components.
    """
    width = encoder.width

    def find_edges_in_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        queries = to_matrix(left[VECTOR_COL], width)
        block = DenseBlock(to_matrix(right[VECTOR_COL], width))
        labels = np.arange(len(left) + len(right))
        for a, b in block.within(queries, max_distance):
            labels = merge_components(labels, a, b + len(left))
        non_roots = np.flatnonzero(labels != np.arange(len(labels)))
        tile_names = pa.chunked_array(
            left["name"].chunks + right["name"].chunks, left["name"].type
        )
        return pa.table(
            {"a": tile_names.take(non_roots), "b": tile_names.take(labels[non_roots])}
        )

    edges = _map_candidate_tiles(
        names, column, max_distance, encoder, find_edges_in_tile, "a string, b string"
    )
    components = connected_components(edges).toDF(column, "family")
    return names.join(components, column, "left").withColumn(
        "family", coalesce("family", column)
    )


def _map_candidate_tiles(
    names: DataFrame,
    column: str,
    max_distance: float,
    encoder: TrigramHashEncoder,
    tile_func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `tile_func` to tiles of `(name, vector)` rows that cover every similar pair at least once."""
    min_cosine = 1 - max_distance / 2 - 10.0**-DECIMALS
    if min_cosine <= 0:
        raise ValueError(
            f"Every pair of names lies within {max_distance}; choose less than 2."
        )
    vectors = materialize(
        encoder.embed(
            repartition_across_cores(names.select(col(column).alias("name"))), "name"
        )
    )
    bucket_ranks = _rank_buckets_by_rarity(vectors, encoder.width)
    prefix_columns = {
        "earlier": _prefix_buckets(bucket_ranks, 1 - min_cosine**2),
        "led": size(_prefix_buckets(bucket_ranks, 1 - min_cosine)),
    }
    buckets = vectors.withColumns(prefix_columns).select(
        "*", posexplode("earlier").alias("at", "bucket")
    )
    rarer_buckets = F.slice("earlier", 1, col("at")).alias("earlier")
    is_leader = (col("at") < col("led")).alias("leads")
    candidates = materialize(
        buckets.select("name", VECTOR_COL, rarer_buckets, is_leader, "bucket")
    )

    # Use two groups per bucket: leaders against leaders, and leaders against non-leaders.
    leaders = candidates.filter("leads").withColumn(
        "leads", explode(lit([True, False]))
    )
    group_id = 2 * col("bucket") + col("leads").cast("int")
    left, right = (
        df.withColumn("party", group_id).drop("bucket") for df in (leaders, candidates)
    )
    keys = {"left_key": ["name"], "right_key": ["name"]}
    return map_tiles(
        left, right, tile_func, schema, group="party", symmetric=col("leads"), **keys
    )


def _rarer_bucket_mask(rows: pa.Table, width: int) -> np.ndarray:
    """Return a bitmask per tile row, marking the rarer buckets that the row was also replicated to."""
    rarer_buckets = rows["earlier"].combine_chunks()
    mask = np.zeros((len(rows), width), bool)
    mask[
        rarer_buckets.value_parent_indices().to_numpy(),
        rarer_buckets.flatten().to_numpy(),
    ] = True
    return np.packbits(mask, axis=1)


def _rank_buckets_by_rarity(vectors: DataFrame, width: int) -> Column:
    """Return an array with the rank of each of the `width` buckets by ascending frequency."""
    counts = np.zeros(width)
    for bucket, count in (
        vectors.select(explode(VECTOR_COL)).groupBy("key").count().collect()
    ):
        counts[bucket] = count
    return collection_literal(counts.argsort().argsort().tolist(), "array<int>")


def _prefix_buckets(bucket_ranks: Column, mass_threshold: float) -> Column:
    """Return a vector's bucket ranks, rarest first, until the sum of squared weights exceeds `mass_threshold`."""
    acc_type = "struct<size int, mass double>"

    def to_ranked_entry(bucket: Column) -> Column:
        rank = get(bucket_ranks, bucket["key"])
        weight = bucket["value"]
        return struct(rank.alias("place"), (weight * weight).alias("mass"))

    def extend_prefix(acc: Column, bucket: Column) -> Column:
        extended = struct(acc["size"] + 1, acc["mass"] + bucket["mass"]).cast(acc_type)
        return when(acc["mass"] <= mass_threshold, extended).otherwise(acc)

    def take_prefix(entries: Column) -> Column:
        initial = struct(lit(0), lit(0.0)).cast(acc_type)
        return F.slice(
            entries["place"], 1, aggregate(entries, initial, extend_prefix)["size"]
        )

    return bind(
        sort_array(transform(map_entries(VECTOR_COL), to_ranked_entry)), take_prefix
    )
