"""Compute connected components and link counts for all rows from per-tile similarity links.

Rows with identical content share a 128-bit `fingerprint`. Only one row per fingerprint is compared,
so a value that makes up a third of the table costs no more to compare than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnotnull,
    struct,
    when,
    zeroifnull,
)

from placewise.operators.components import connected_components, merge_components
from placewise.operators.lookup import lookup_join
from placewise.storage.scratch import materialize_to_table

# A batch of links within a tile: (left row indices, right row indices, similarities).
Links = tuple[np.ndarray, np.ndarray, np.ndarray]


def deduplicate_by_fingerprint(df: DataFrame, *content_cols: str) -> DataFrame:
    """Return one row per non-null `fingerprint` with its minimum `id`, `copies` and `content_cols`."""
    copies = count_distinct(struct("id")).alias("copies")
    non_null_df = df.filter(isnotnull("fingerprint"))
    return non_null_df.groupBy("fingerprint", *content_cols).agg(
        F.min("id").alias("id"), copies
    )


@dataclass(frozen=True)
class SimilarityJoin:
    """A similarity self-join partitioned into tiles, with methods to compute its results.

    `rows` has `id`, `fingerprint` (null if the row cannot match anything) and passthrough columns.
    `contents` is `rows` after `deduplicate_by_fingerprint`, and each tile holds a subset of it.
    `find_links` yields a tile's links in bounded batches; every link belongs to exactly one tile.
    """

    rows: DataFrame
    contents: DataFrame
    tiles: GroupedData
    find_links: Callable[[pa.Table], Iterator[Links]]

    def groups(self) -> DataFrame:
        """Return every row with `n_links` and `component_id`, the minimum id in its component.

        Pairs are never materialized: each tile emits one row per linked fingerprint.
        """
        return self._groups_of(self._tallies(self.tiles))

    def pairs(self) -> DataFrame:
        """Return `left_id`, `right_id` and `similarity` once per linked pair of representatives."""
        find_links = self.find_links
        schema = "a long, b long, similarity double"
        return self.tiles.applyInArrow(
            lambda t: _pairs(t, find_links(t)), schema
        ).select(
            when(col("a") < col("b"), col("a")).otherwise(col("b")).alias("left_id"),
            when(col("a") < col("b"), col("b")).otherwise(col("a")).alias("right_id"),
            "similarity",
        )

    def members(self) -> DataFrame:
        """Return each row's `id` and `representative_id`, the minimum id with the same content."""
        duplicates = self.contents.filter("copies > 1").select("fingerprint", "id")
        joined = lookup_join(
            self.rows, duplicates.toDF("fingerprint", "least"), "fingerprint"
        )
        return joined.select("id", coalesce("least", "id").alias("representative_id"))

    def _tallies(self, tiles: GroupedData) -> DataFrame:
        find_links = self.find_links
        schema = "fingerprint binary, root binary, links long"
        return materialize_to_table(
            tiles.applyInArrow(
                lambda t: _aggregate_tile_links(t, find_links(t)), schema
            )
        )

    @staticmethod
    def _components_of(link_counts: DataFrame) -> DataFrame:
        edges = link_counts.select("fingerprint", "root").toDF("a", "b")
        return connected_components(edges).toDF("fingerprint", "component")

    def _groups_of(self, link_counts: DataFrame) -> DataFrame:
        linked = materialize_to_table(
            self.contents.join(self._components_of(link_counts), "fingerprint", "left")
            .join(
                link_counts.groupBy("fingerprint").sum("links"), "fingerprint", "left"
            )
            .select(
                "fingerprint",
                "id",
                coalesce("component", "fingerprint").alias("component"),
                (col("copies") - 1 + zeroifnull("sum(links)")).alias("n_links"),
            )
            .filter("n_links > 0")
        )
        min_ids = materialize_to_table(
            linked.groupBy("component").agg(F.min("id").alias("component_id"))
        )
        assignments = materialize_to_table(
            lookup_join(linked, min_ids, "component").drop("id", "component")
        )
        defaults = {
            "n_links": zeroifnull("n_links"),
            "component_id": coalesce("component_id", "id"),
        }
        joined = lookup_join(self.rows, assignments, "fingerprint")
        return joined.withColumns(defaults).drop("fingerprint")


def _aggregate_tile_links(tile: pa.Table, link_batches: Iterator[Links]) -> pa.Table:
    """Return each linked fingerprint with its count of linked rows and tile-local component root."""
    num_rows = tile.num_rows
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(num_rows)
    roots = np.arange(num_rows)
    for a, b, _ in link_batches:
        link_counts += np.bincount(a, copies[b], num_rows) + np.bincount(
            b, copies[a], num_rows
        )
        roots = merge_components(roots, a, b)
    fingerprints = tile["fingerprint"]
    columns = {
        "fingerprint": fingerprints,
        "root": fingerprints.take(roots),
        "links": link_counts.astype(np.int64),
    }
    return pa.table(columns).filter(link_counts > 0)


def _pairs(tile: pa.Table, link_batches: Iterator[Links]) -> pa.Table:
    empty_batch = (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    a, b, similarity = map(np.concatenate, zip(empty_batch, *link_batches))
    return pa.table(
        {"a": tile["id"].take(a), "b": tile["id"].take(b), "similarity": similarity}
    )
