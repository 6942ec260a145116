"""Bidirectional k-NN search between two vector blocks, sharing one matrix multiplication."""

from __future__ import annotations

import numpy as np

from placewise.operators.matrices import DECIMALS, round_distances, squared_norms

_CHUNK_ROWS = 256
_CHUNK_PAIRS = 8192
_ROUNDING_TOLERANCE = 4 * 10.0**-DECIMALS

# Bounds on distance estimates for vectors scaled to the unit cube.
_ESTIMATE_RANGE = 1e-30, 1e30

# Row indices in this block, neighbour indices in the other block, and their distances.
NeighbourArrays = tuple[np.ndarray, np.ndarray, np.ndarray]


class BlockNeighbours:
    """Accumulates each row's `k` nearest neighbours in another block, within its search radius.

    Ties are broken by the lower neighbour index.
    """

    def __init__(self, matrix: np.ndarray, radii: np.ndarray, k: int) -> None:
        self.matrix = matrix
        self._reach = radii.astype(float)
        self._k = k
        self._found: list[NeighbourArrays] = [
            (np.empty(0, int), np.empty(0, int), np.empty(0))
        ]

    def found(self) -> NeighbourArrays:
        """Merge the results of all `offer` calls into the top `k` neighbours per row."""
        return self._first_k(*map(np.concatenate, zip(*self._found)))

    def offer(
        self,
        estimates: np.ndarray,
        scale: float,
        start: int,
        candidates: np.ndarray,
        candidate_start: int,
    ) -> None:
        """Update the neighbours of a chunk of rows from a chunk of candidates.

        `estimates` holds lower bounds on the pairwise distances, in units of `scale`. Distances
        are computed in double precision only for pairs that these bounds cannot prune.
        """

        def get_thresholds(rows: np.ndarray) -> np.ndarray:
            return ((self._reach[rows] + _ROUNDING_TOLERANCE) / scale).clip(
                *_ESTIMATE_RANGE
            )

        def compute_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
            return _compute_pair_distances(
                self.matrix, candidates, rows, columns + candidate_start
            )

        rows = start + np.arange(len(estimates))
        can_improve = estimates.min(axis=1) <= get_thresholds(rows)
        rows, estimates = rows[can_improve], estimates[can_improve]
        if estimates.shape[1] > self._k:
            # Exact distances to any `k` candidates bound the search radius. Choosing those with
            # the smallest estimates keeps the bound tight.
            top_k_idx = _smallest_k_indices(estimates, self._k)
            distances = compute_distances(
                rows.repeat(self._k), top_k_idx.ravel()
            ).reshape(top_k_idx.shape)
            distances[np.isinf(np.take_along_axis(estimates, top_k_idx, axis=1))] = (
                np.inf
            )
            self._reach[rows] = np.minimum(self._reach[rows], distances.max(axis=1))
        thresholds = np.nextafter(
            get_thresholds(rows).astype(np.float32), np.float32(np.inf)
        )
        is_candidate = estimates <= thresholds[:, None]
        row_idx, columns = np.divmod(
            np.flatnonzero(is_candidate), is_candidate.shape[1]
        )
        pairs = (
            rows[row_idx],
            columns + candidate_start,
            compute_distances(rows[row_idx], columns),
        )
        self._found.append(self._first_k(*pairs))

    def _first_k(
        self, rows: np.ndarray, neighbours: np.ndarray, distances: np.ndarray
    ) -> NeighbourArrays:
        order = np.lexsort((neighbours, distances, rows))
        is_top_k = (
            np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < self._k
        )
        top_k_idx = order[is_top_k & (distances[order] <= self._reach[rows[order]])]
        return rows[top_k_idx], neighbours[top_k_idx], distances[top_k_idx]


def search_bidirectional(left: BlockNeighbours, right: BlockNeighbours) -> None:
    """Score each left-right pair once and update both blocks, which may be the same object."""
    if not (len(left.matrix) and len(right.matrix)):
        return
    # Centre the vectors to reduce float32 error, and scale to the unit cube to prevent overflow.
    origin = np.median(right.matrix[:_CHUNK_ROWS], axis=0)
    scale = max(
        np.abs(block.matrix - origin).max(initial=1e-100) for block in (left, right)
    )
    left_factor = _build_distance_factor((left.matrix - origin) / scale, is_left=True)
    right_factor = _build_distance_factor(
        (right.matrix - origin) / scale, is_left=False
    )
    for left_start in range(0, len(left_factor), _CHUNK_ROWS):
        right_start = left_start if left is right else 0
        estimates = (
            left_factor[left_start : left_start + _CHUNK_ROWS]
            @ right_factor[right_start:].T
        )
        if left is right:
            estimates[np.tril_indices(len(estimates))] = np.inf
        left.offer(estimates, scale**2, left_start, right.matrix, right_start)
        right.offer(estimates.T, scale**2, right_start, left.matrix, left_start)


def _build_distance_factor(matrix: np.ndarray, is_left: bool) -> np.ndarray:
    """Build one matrix factor of |a|^2 + |b|^2 - 2 dot(a, b), minus its rounding error bound."""
    error = (matrix.shape[1] + 8) * float(np.finfo(np.float32).eps)
    sq_norms = (1 - error) * squared_norms(matrix)
    ones = np.ones(len(matrix))
    parts = (matrix, sq_norms, ones) if is_left else (-2 * matrix, ones, sq_norms)
    return np.column_stack(parts).astype(np.float32)


def _smallest_k_indices(estimates: np.ndarray, k: int) -> np.ndarray:
    if k == 1:
        return estimates.argmin(axis=1, keepdims=True)
    return estimates.argpartition(k - 1, axis=1)[:, :k]


def _compute_pair_distances(
    queries: np.ndarray,
    candidates: np.ndarray,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    result = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _CHUNK_PAIRS):
        chunk = slice(start, start + _CHUNK_PAIRS)
        result[chunk] = squared_norms(
            queries[query_idx[chunk]] - candidates[candidate_idx[chunk]]
        )
    return round_distances(result)
