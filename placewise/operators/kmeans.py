"""K-means steps that run on an in-memory sample or as a single pass over a DataFrame of vectors.

In a distributed pass, each task emits only a few rows per centre. Sampling uses vector hashes and
sums use quantized values, so the centres do not depend on how the data is partitioned.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from placewise.operators.matrices import (
    VECTOR_COL,
    nearest_centres,
    squared_norms,
    to_list_array,
    to_matrix,
)

_QUANTIZATION_STEP = 2.0**-36


def refine_centres(
    sample: np.ndarray, centres: np.ndarray, num_iterations: int
) -> np.ndarray:
    """Run Lloyd's algorithm on an in-memory sample, dropping the centres of empty clusters."""
    for _ in range(num_iterations):
        assignments = nearest_centres(sample, centres)[:, 0]
        order = np.argsort(assignments, kind="stable")
        _, starts, sizes = np.unique(
            assignments[order], return_index=True, return_counts=True
        )
        centres = np.add.reduceat(sample[order], starts) / sizes[:, None]
    return centres


def sample_centres(vectors: DataFrame, centres: np.ndarray, count: int) -> np.ndarray:
    """Sample up to `count` distinct vectors, weighted by squared distance to the nearest centre."""
    dim = centres.shape[1]

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reservoir = np.zeros((0, dim))
        sort_keys = np.zeros(0)
        for batch in batches:
            matrix = to_matrix(batch[VECTOR_COL], dim)
            weights = np.ones(len(matrix))
            if len(centres):
                weights = squared_norms(
                    matrix - centres[nearest_centres(matrix, centres)[:, 0]]
                )
            matrix, weights = matrix[weights > 0], weights[weights > 0]
            # Weighted reservoir sampling: keep the rows with the smallest exponential sort keys.
            uniforms = (
                np.array([zlib.crc32(row, len(centres)) + 0.5 for row in matrix])
                / 2**32
            )
            sort_keys, indices = np.unique(
                np.append(sort_keys, -np.log(uniforms) / weights), return_index=True
            )
            reservoir = np.vstack([reservoir, matrix])[indices[:count]]
            sort_keys = sort_keys[:count]
        yield pa.record_batch({"time": sort_keys, VECTOR_COL: to_list_array(reservoir)})

    schema = f"time double, {VECTOR_COL} array<double>"
    candidates = vectors.select(VECTOR_COL).mapInArrow(sample_partition, schema)
    sampled = candidates.distinct().orderBy("time", VECTOR_COL).limit(count)
    return to_matrix(sampled.toArrow()[VECTOR_COL], dim)


def lloyd_step(vectors: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, float]:
    """Run one Lloyd iteration and return the new centres and the within-cluster sum of squares."""
    k, dim = centres.shape

    def compute_cluster_totals(matrix: np.ndarray) -> np.ndarray:
        assignments = nearest_centres(matrix, centres)[:, 0]
        order = np.argsort(assignments)
        residuals = (
            np.rint((matrix - centres[assignments])[order] / _QUANTIZATION_STEP)
            * _QUANTIZATION_STEP
        )
        terms = np.column_stack(
            [residuals, np.ones(len(matrix)), squared_norms(residuals)]
        )
        cluster_ids, starts = np.unique(assignments[order], return_index=True)
        totals = np.zeros((k, dim + 2))
        totals[cluster_ids] = np.add.reduceat(terms, starts)
        return totals

    totals = matrix_sum(vectors, dim, compute_cluster_totals, (k, dim + 2))
    sums = totals[:, :dim]
    counts = totals[:, [dim]]
    squared_errors = totals[:, -1]
    shifts = sums / np.maximum(counts, 1)
    return centres + shifts, squared_errors.sum() - np.vdot(sums, shifts)


def matrix_sum(
    vectors: DataFrame,
    dim: int,
    aggregate_batch: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum `aggregate_batch` over all batches: first per partition, then element-wise in Spark."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_totals = (
            aggregate_batch(to_matrix(batch[VECTOR_COL], dim)) for batch in batches
        )
        total = sum(batch_totals, np.zeros(shape)).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "value": total[total != 0]}
        )

    partial_sums = vectors.select(VECTOR_COL).mapInArrow(
        sum_partition, "cell bigint, value double"
    )
    flat_indices, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    result = np.zeros(shape)
    result.flat[flat_indices.to_numpy()] = values.to_numpy()
    return result
