"""Compute the connected components of an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from placewise.operators.lookup import lookup_join
from placewise.operators.sizes import measure
from placewise.session import TASK_BYTES, get_size_limit
from placewise.storage.scratch import materialize, materialize_to_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a `(node, component)` row for each node connected to another by an `(a, b)` edge.

    The component ID is one of its nodes. Large-star and small-star steps (Kiveris et al., 2014)
    reduce each component to a star in a few iterations, even for long paths. Once the edges fit in
    `spark.placewise.taskBytes`, a single task finishes the computation in memory.
    """
    edges = materialize(_canonicalize_edges(edges))
    max_bytes = get_size_limit(edges.sparkSession, TASK_BYTES)
    while measure(edges).bytes > max_bytes:
        if _has_converged(edges):
            roots = edges.select("b", "b").distinct()
            return edges.union(roots).toDF("node", "component")
        edges = materialize_to_table(_small_star(materialize(_large_star(edges))))
    return (
        edges.coalesce(1)
        .mapInArrow(_label_nodes, edges.schema)
        .toDF("node", "component")
    )


def merge_components(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components of each `src[i]` and `dst[i]`, labelling each by its lowest index."""
    labels = labels.copy()
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, parents := labels[labels]):
            labels = parents
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that `a > b`, and deduplicate."""
    return (
        edges.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("a").agg(F.min("b").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _find_min_neighbours(edges).toDF("b", "least"), "b")
    return joined.select("a", coalesce("least", "b").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges)
    sibling_edges = lookup_join(edges, min_neighbours, "a").select("b", "least")
    return _canonicalize_edges(min_neighbours.union(sibling_edges).toDF("a", "b"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select("a", lit(True).alias("is_upper")).union(
        edges.select("b", lit(False))
    )
    nodes = endpoints.groupBy("a").agg(
        (F.max("is_upper") & (count("*") > 1)).alias("is_inner")
    )
    return nodes.filter("is_inner").isEmpty()


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_batches = list(batches)
    if edge_batches:
        endpoints = pa.concat_arrays(
            [batch[column] for column in "ab" for batch in edge_batches]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        labels = merge_components(
            np.arange(len(nodes)), *np.split(endpoints.indices.to_numpy(), 2)
        )
        yield pa.record_batch({"a": nodes, "b": nodes.take(labels)})
