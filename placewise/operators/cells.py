"""Partition vectors with two-level k-means: into regions, then into roughly tile-sized cells.

The number of regions is about the number of cells per region, and at most `MAX_PARTITIONS`. Only
region centres are broadcast. Cell centres grow with the row count, so they stay in a table and are
joined to their region's rows in tiles. Each row is thus compared with two short lists of centres.

Centres are fitted on a hash-based sample of `SAMPLE_PER_CENTRE` rows per centre. They only affect
partitioning: every row is assigned, and an exact search returns the same result for any centres.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    least,
    lit,
    pmod,
    xxhash64,
)

from placewise.operators.kmeans import refine_centres
from placewise.operators.matrices import (
    VECTOR_COL,
    nearest_centres,
    squared_norms,
    to_list_array,
    to_matrix,
)
from placewise.operators.tiles import map_tiles
from placewise.session import TILE_ROWS, get_size_limit, task_count
from placewise.storage.scratch import materialize, materialize_to_table

MAX_PARTITIONS = 4096
SAMPLE_PER_CENTRE = 64

_TRAINING_STEPS = 5
_HASH_BUCKETS = 2**40

# Bounds are relaxed by this fraction of the squared norms to allow for floating-point error.
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class Cells:
    """A two-level partitioning of vectors into regions and cells.

    `placed` has `(id, vector, region, cell)` rows, and `centres` has `(region, cell, vector)` rows.
    Each row is assigned to the region with the nearest centre, then to the cell with the nearest
    centre within that region. Cell ids are unique across regions.
    """

    region_centres: Broadcast
    centres: DataFrame
    placed: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, row_count: int, width: int) -> Cells:
        """Partition a materialized table with `id` and `vector` columns, keeping other columns."""
        spark = df.sparkSession
        rows_per_cell = get_size_limit(spark, TILE_ROWS)
        single_region = df.withColumn("region", lit(0))
        regions = (
            _fit_partition_centres(
                single_region, math.sqrt(row_count * rows_per_cell), width
            )
            .toArrow()
            .sort_by("cell")
        )
        broadcast_centres = spark.sparkContext.broadcast(
            to_matrix(regions[VECTOR_COL], width)
        )

        @arrow_udf("int")
        def assign_region(vectors: pa.Array) -> pa.Array:
            return pa.array(
                nearest_centres(to_matrix(vectors, width), broadcast_centres.value)[
                    :, 0
                ]
            )

        def assign_cells(rows: pa.Table, cells: pa.Table) -> pa.Table:
            cells = cells.sort_by("cell")
            nearest = nearest_centres(
                *(to_matrix(table[VECTOR_COL], width) for table in (rows, cells))
            )
            return rows.append_column("cell", cells["cell"].take(nearest[:, 0]))

        with_region = materialize_to_table(
            df.withColumn("region", assign_region(VECTOR_COL))
        )
        centres = materialize_to_table(
            _fit_partition_centres(with_region, rows_per_cell, width)
        )
        schema = with_region.withColumn("cell", lit(None).cast("int")).schema
        keys = {"left_key": ["id"], "right_key": ["cell"], "group": "region"}
        assigned = map_tiles(with_region, centres, assign_cells, schema, **keys)
        return cls(broadcast_centres, centres, materialize_to_table(assigned))


def boundary_distances(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return a lower bound on the squared distance from each row to each centre's Voronoi cell.

    A cell's points lie beyond the hyperplane bisecting its centre and the row's nearest centre.
    """
    centre_sq_norms = squared_norms(centres)
    slack = _TOLERANCE * (1 + squared_norms(matrix) + centre_sq_norms.max())[:, None]
    scores = centre_sq_norms - 2 * matrix @ centres.T
    nearest = scores.argmin(axis=1)
    margins = np.maximum(scores - scores.min(axis=1, keepdims=True) - slack, 0)
    centre_sq_distances = (
        centre_sq_norms
        + centre_sq_norms[nearest, None]
        - 2 * centres[nearest] @ centres.T
        + slack
    )
    return np.maximum(margins * (margins / centre_sq_distances) / 4 - slack, 0)


def _fit_partition_centres(df: DataFrame, target_rows: float, width: int) -> DataFrame:
    """Fit `(region, cell, vector)` centres splitting regions into partitions of about `target_rows`.

    Each region is fitted in a single task, and its centres always fit in one block of a tile.
    """
    spark = df.sparkSession
    max_partitions = min(MAX_PARTITIONS, get_size_limit(spark, TILE_ROWS))
    num_partitions = least(ceil(count("*") / target_rows), lit(max_partitions))
    fraction = (num_partitions * SAMPLE_PER_CENTRE / count("*")).alias("share")
    sampling_plan = df.groupBy("region").agg(
        num_partitions.alias("parts"), fraction, F.min("id").alias("first")
    )
    is_sampled = pmod(xxhash64("id"), lit(_HASH_BUCKETS)) < col("share") * _HASH_BUCKETS
    sample = df.join(broadcast(materialize(sampling_plan)), "region")
    sample = sample.filter(is_sampled | (col("id") == col("first")))

    def fit_region(region_sample: pa.Table) -> pa.Table:
        region = region_sample["region"][0].as_py()
        num_centres = region_sample["parts"][0].as_py()
        centres = fit_kmeans(
            to_matrix(region_sample.sort_by("id")[VECTOR_COL], width), num_centres
        )
        local_ids = np.arange(len(centres), dtype=np.int32)
        columns = [
            np.full_like(local_ids, region),
            region * MAX_PARTITIONS + local_ids,
            to_list_array(centres),
        ]
        return pa.table(columns, names=["region", "cell", VECTOR_COL])

    by_region = sample.repartition(task_count(spark), "region").groupBy("region")
    return by_region.applyInArrow(
        fit_region, f"region int, cell int, {VECTOR_COL} array<double>"
    )


def fit_kmeans(sample: np.ndarray, num_centres: int) -> np.ndarray:
    """Fit up to `num_centres` centres with k-means++ seeding and a few steps of Lloyd's algorithm."""
    rng = np.random.default_rng(0)
    seeds = [0]
    min_sq_distances = squared_norms(sample - sample[0])
    while len(seeds) < num_centres and min_sq_distances.any():
        seeds.append(
            rng.choice(len(sample), p=min_sq_distances / min_sq_distances.sum())
        )
        min_sq_distances = np.minimum(
            min_sq_distances, squared_norms(sample - sample[seeds[-1]])
        )
    return refine_centres(sample, sample[seeds], _TRAINING_STEPS)
