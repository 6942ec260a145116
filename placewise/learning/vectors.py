"""K-means clustering and PCA for DataFrames of dense vectors.

Tasks return only partial sums: a few rows of `vector_dim` values, regardless of the input row count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from placewise.operators.kmeans import sample_centres, lloyd_step, matrix_sum
from placewise.operators.matrices import (
    nearest_centres,
    squared_norms,
    to_list_array,
    to_matrix,
)
from placewise.operators.nearest import VECTOR_COL
from placewise.storage.outputs import publish_table


@dataclass(frozen=True)
class KMeansModel:
    """K-means model: `centres` determine cluster assignment, and `means` are the exact cluster means."""

    centres: np.ndarray
    means: np.ndarray

    @classmethod
    def fit(
        cls, vectors_df: DataFrame, vector_dim: int, k: int, tolerance: float = 0.001
    ) -> KMeansModel:
        """Run Lloyd's algorithm until the relative cost improvement is at most `tolerance`.

        Each iteration scans `vectors_df` once, so it should be stored or materialized.
        """
        centres = _init_centroids(vectors_df, vector_dim, k)
        means, cost = lloyd_step(vectors_df, centres)
        while True:
            next_means, next_cost = lloyd_step(vectors_df, means)
            if cost - next_cost <= tolerance * abs(cost):
                return cls(centres, means)
            centres = means
            means = next_means
            cost = next_cost

    def assign(self, vectors_df: DataFrame) -> DataFrame:
        """Add each vector's `cluster` and its squared `distance` from that cluster's mean."""
        centres, means = self.centres, self.means

        def assign_batch(matrix: np.ndarray) -> dict[str, np.ndarray]:
            cluster_ids = nearest_centres(matrix, centres)[:, 0]
            return {
                "cluster": cluster_ids,
                "distance": squared_norms(matrix - means[cluster_ids]),
            }

        return _with_computed_columns(
            vectors_df, centres.shape[1], assign_batch, "cluster int, distance double"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the means as `(position, vector)` rows, where `position` is the cluster ID."""
        _save_matrix(spark, self.means, path)


@dataclass(frozen=True)
class PcaModel:
    """PCA model: the data `mean` and the orthonormal `directions` that maximize explained variance."""

    mean: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(cls, vectors_df: DataFrame, vector_dim: int, n_components: int) -> PcaModel:
        """Compute the principal components in a single pass."""

        def compute_moments(matrix: np.ndarray) -> np.ndarray:
            augmented = np.column_stack([matrix, np.ones(len(matrix))])
            return augmented.T @ augmented

        moments = matrix_sum(
            vectors_df, vector_dim, compute_moments, (vector_dim + 1, vector_dim + 1)
        )
        sums = moments[-1, :-1]
        count = max(moments[-1, -1], 1)
        _, eigenvectors = np.linalg.eigh(
            moments[:-1, :-1] - np.outer(sums, sums) / count
        )
        return cls(sums / count, eigenvectors.T[::-1][:n_components])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PcaModel:
        """Load a model written by `save`."""
        rows = np.array(
            [row[VECTOR_COL] for row in sorted(spark.read.parquet(path).collect())]
        )
        return cls(rows[0], rows[1:])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write `(position, vector)` rows: the mean at 0, then the components by descending variance."""
        _save_matrix(spark, np.vstack([self.mean, self.directions]), path)

    def apply(self, vectors_df: DataFrame) -> DataFrame:
        """Add the projected coordinates (`reduced`) and squared reconstruction error (`residual`)."""
        mean = self.mean
        directions = np.ascontiguousarray(self.directions)

        def project_batch(matrix: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
            centred = matrix - mean
            # Unlike a BLAS matrix product, `einsum` gives identical results for identical rows.
            reduced = np.einsum("ij,kj->ik", centred, directions)
            residual = np.maximum(squared_norms(centred) - squared_norms(reduced), 0)
            return {"reduced": to_list_array(reduced), "residual": residual}

        return _with_computed_columns(
            vectors_df,
            len(mean),
            project_batch,
            "reduced array<double>, residual double",
        )


def _init_centroids(vectors_df: DataFrame, vector_dim: int, k: int) -> np.ndarray:
    """Initialize centroids as in k-means++ (Arthur and Vassilvitskii, 2007), doubling them each pass."""
    centres = np.zeros((0, vector_dim))
    while len(centres) < k:
        sampled = sample_centres(
            vectors_df, centres, min(max(len(centres), 1), k - len(centres))
        )
        if not len(sampled):
            break
        centres = np.vstack([centres, sampled])
    return centres if len(centres) else np.zeros((1, vector_dim))


def _with_computed_columns(
    vectors_df: DataFrame,
    vector_dim: int,
    compute_fn: Callable[[np.ndarray], dict],
    fields_ddl: str,
) -> DataFrame:
    """Apply `compute_fn` to each batch of vectors and append the columns declared in `fields_ddl`."""

    @arrow_udf(f"struct<{fields_ddl}>")
    def compute_columns_udf(batch: pa.Array) -> pa.Array:
        return pa.record_batch(
            compute_fn(to_matrix(batch, vector_dim))
        ).to_struct_array()

    return vectors_df.withColumn("_new", compute_columns_udf(VECTOR_COL)).select(
        *vectors_df.columns, "_new.*"
    )


def _save_matrix(spark: SparkSession, matrix: np.ndarray, path: str) -> None:
    table = pa.table(
        {
            "position": np.arange(len(matrix), dtype=np.int32),
            VECTOR_COL: to_list_array(matrix),
        }
    )
    publish_table(spark.createDataFrame(table), path)
