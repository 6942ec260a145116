"""NumPy vector operations that run locally within a Spark task.

Cheap approximate scores prune most candidate pairs without false negatives. Distances for the
remaining pairs are computed in double precision, so pruning never changes the result.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Name of the vector column.
VECTOR_COL = "vector"

# Distances are rounded before they are compared, so that ties do not depend on summation order.
DECIMALS = 9

_ROUNDING_TOLERANCE = 4 * 10.0**-DECIMALS
_CHUNK_QUERIES = 256
_CHUNK_PAIRS = 1024
_CHUNK_SCORES = 1 << 22

# Below this squared norm, dot products cannot overflow in single precision.
_MAX_SAFE_NORM = 1e30

# Sparse scores sum up to 63 weights quantized to 1,024 levels, which just fits in a uint16.
_QUANTIZATION_LEVELS = 1024
_MAX_TERMS = 63

Pairs = tuple[np.ndarray, np.ndarray]
Scores = tuple[np.ndarray, Callable[[np.ndarray | float], np.ndarray]]


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert non-null vectors (arrays or index-to-weight maps) to the rows of a dense matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if not pa.types.is_map(vectors.type):
        return np.asarray(vectors.flatten(), dtype=np.float64).reshape(
            len(vectors), width
        )
    matrix = np.zeros((len(vectors), width))
    if len(vectors):
        offsets = vectors.offsets.to_numpy()
        entries = slice(offsets[0], offsets[-1])
        rows = np.repeat(np.arange(len(vectors)), np.diff(offsets))
        matrix[rows, vectors.keys.to_numpy()[entries]] = vectors.items.to_numpy()[
            entries
        ]
    return matrix


class SparseRows:
    """A sparse matrix backed by index-to-weight maps. Rows are densified on access.

    A dense row takes about 15 times the memory of the sparse vector for a name.
    """

    def __init__(self, vectors: pa.MapArray, width: int) -> None:
        self._vectors = vectors
        self.shape = (len(vectors), width)

    def __len__(self) -> int:
        return len(self._vectors)

    def __getitem__(self, rows: slice | np.ndarray) -> np.ndarray:
        selected = (
            self._vectors[rows] if isinstance(rows, slice) else self._vectors.take(rows)
        )
        return to_matrix(selected, self.shape[1])

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.concatenate([chunk @ vector for _, chunk in _iter_chunks(self)])

    def kept(self, mask: np.ndarray) -> SparseRows:
        """Filter rows by a boolean mask without densifying them."""
        return SparseRows(self._vectors.filter(mask), self.shape[1])


Matrix = np.ndarray | SparseRows


def to_list_array(
    matrix: np.ndarray, is_null: np.ndarray | None = None
) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    mask = None if is_null is None else pa.array(is_null)
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=mask)


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.sqrt(squared_norms(matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def round_distances(distances: np.ndarray) -> np.ndarray:
    """Round half up, as Spark's `round` does."""
    scaled = distances * 10.0**DECIMALS
    # Doubles at or above 2**53 have no fractional part to round.
    return np.where(scaled < 2**53, np.floor(scaled + 0.5) / 10.0**DECIMALS, distances)


def nearest_centres(
    matrix: np.ndarray, centroids: np.ndarray, count: int = 1
) -> np.ndarray:
    """Return the indices of each row's `count` nearest centroids.

    Scores are rounded so that identical rows get the same centroids in every task.
    """
    ranking = np.empty((len(matrix), min(count, len(centroids))), np.int32)
    sq_norms = squared_norms(centroids)
    for start, chunk in _iter_chunks(matrix):
        scores = np.round(sq_norms - 2 * (chunk @ centroids.T), DECIMALS)
        order = (
            scores.argmin(axis=1)[:, None]
            if count == 1
            else scores.argsort(kind="stable")
        )
        ranking[start : start + len(chunk)] = order[:, :count]
    return ranking


def first_duplicates_mask(matrix: Matrix, max_copies: int) -> np.ndarray:
    """Return a mask selecting the first `max_copies` occurrences of each distinct row."""
    fingerprints = matrix @ np.sqrt(np.arange(matrix.shape[1]) + 2)
    _, inverse, counts = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    keep_mask = counts[inverse] <= max_copies
    seen = Counter()
    for row_idx in np.flatnonzero(~keep_mask):
        row_bytes = matrix[row_idx : row_idx + 1].tobytes()
        keep_mask[row_idx] = seen[row_bytes] < max_copies
        seen[row_bytes] += 1
    return keep_mask


class CandidateBlock(ABC):
    """A block of candidate vectors, searched by squared Euclidean distance.

    Search methods yield `(query indices, candidate indices)` for each chunk of queries.
    """

    def __init__(self, matrix: Matrix) -> None:
        self.matrix = matrix
        self._lengths = np.empty(len(matrix))
        for start, chunk in _iter_chunks(matrix):
            self._lengths[start : start + len(chunk)] = squared_norms(chunk)

    def distances(self, queries: Matrix, pairs: Pairs) -> np.ndarray:
        """Compute the unrounded squared distance of each query-candidate pair."""
        result = np.empty(len(pairs[0]))
        for start in range(0, len(result), _CHUNK_PAIRS):
            chunk = slice(start, start + _CHUNK_PAIRS)
            result[chunk] = squared_norms(
                queries[pairs[0][chunk]] - self.matrix[pairs[1][chunk]]
            )
        return result

    def contenders(self, queries: Matrix, k: int) -> Iterator[Pairs]:
        """Yield each query's `k` nearest candidates, plus any that the scores cannot prune.

        The exact distances to the `k` highest-scoring candidates bound the search radius.
        """
        chunk_size = min(_CHUNK_QUERIES, 1 + _CHUNK_SCORES // max(len(self.matrix), 1))
        for start, chunk in _iter_chunks(queries, chunk_size):
            scores, score_threshold = self._score(chunk)
            rows = np.arange(len(chunk))
            radius = np.zeros(len(chunk))
            top_k_idx = []
            for _ in range(min(k, len(self.matrix))):
                top_k_idx.append(scores.argmax(axis=1))
                radius = np.maximum(
                    radius, self.distances(chunk, (rows, top_k_idx[-1]))
                )
                scores[rows, top_k_idx[-1]] = -np.inf if scores.dtype.kind == "f" else 0
            is_pruned = scores < score_threshold(radius + _ROUNDING_TOLERANCE)[:, None]
            is_pruned[rows, np.array(top_k_idx)] = False
            query_idx, candidate_idx = _nonzero_pairs(~is_pruned)
            yield query_idx + start, candidate_idx

    @abstractmethod
    def _score(self, queries: np.ndarray) -> Scores:
        """Return pairwise scores and a function mapping a radius to each query's minimum score."""


class DenseBlock(CandidateBlock):
    """Scores dense vectors with a single-precision matrix multiplication."""

    def __init__(self, matrix: np.ndarray) -> None:
        super().__init__(matrix)
        # The score is dot(q, c) - |c|^2/2. Its float32 rounding error is less than
        # error * (|q|^2/2 + |c|^2). The second term is accounted for here, the first in `_score`.
        self._error = (matrix.shape[1] + 4) * float(np.finfo(np.float32).eps)
        dtype = (
            np.float32 if self._lengths.max(initial=0) < _MAX_SAFE_NORM else np.float64
        )
        self._screen = _append_column(
            matrix, (self._error - 0.5) * self._lengths, dtype
        )

    def within(self, queries: np.ndarray, radius: float) -> Iterator[Pairs]:
        """Yield exactly the pairs whose rounded distance is at most `radius`."""
        for start, chunk in _iter_chunks(queries):
            scores, score_threshold = self._score(chunk)
            is_pruned = scores < score_threshold(radius + _ROUNDING_TOLERANCE)[:, None]
            query_idx, candidate_idx = _nonzero_pairs(~is_pruned)
            sq_norms = squared_norms(chunk)[query_idx]
            margin = (
                self._error * (sq_norms + 4 * self._lengths[candidate_idx])
                + _ROUNDING_TOLERANCE
            )
            in_radius = (
                sq_norms - 2 * scores[query_idx, candidate_idx] + margin < radius
            )
            borderline = np.flatnonzero(~in_radius)
            distances = self.distances(
                chunk, (query_idx[borderline], candidate_idx[borderline])
            )
            in_radius[borderline] = round_distances(distances) <= radius
            yield query_idx[in_radius] + start, candidate_idx[in_radius]

    def _score(self, queries: np.ndarray) -> Scores:
        sq_norms = squared_norms(queries)
        dtype = self._screen.dtype
        is_safe = sq_norms < _MAX_SAFE_NORM

        def score_threshold(radius: np.ndarray | float) -> np.ndarray:
            lower_bound = ((1 - self._error) * sq_norms - radius) / 2
            return np.where(is_safe, lower_bound, -np.inf).astype(dtype)

        return (
            _append_column(queries * is_safe[:, None], 1.0, dtype) @ self._screen.T,
            score_threshold,
        )


class SparseBlock(CandidateBlock):
    """Scores sparse vectors with positive weights, such as character n-gram counts.

    Candidate weights are quantized up to small integers, and query weights are rounded up to
    multiples of the query's smallest weight. A query's dot products with all candidates then reduce
    to summing a few integer rows, which takes a quarter of the time of a matrix multiplication.
    """

    def __init__(self, matrix: Matrix) -> None:
        super().__init__(matrix)
        self._step = (
            max(
                [
                    _ROUNDING_TOLERANCE,
                    *(block.max() for _, block in _iter_chunks(matrix)),
                ]
            )
            / _QUANTIZATION_LEVELS
        )
        self._levels = np.zeros(matrix.shape[::-1], np.uint16)
        for start, chunk in _iter_chunks(matrix):
            rows, buckets = _nonzero_pairs(chunk != 0)
            self._levels[buckets, start + rows] = np.ceil(
                chunk[rows, buckets] / self._step
            )

    def _score(self, queries: np.ndarray) -> Scores:
        rows, buckets = _nonzero_pairs(queries != 0)
        weights = queries[rows, buckets]
        scales = np.ones(len(queries))
        np.minimum.at(scales, rows, weights)
        repeats = np.ceil(
            np.minimum(weights / scales[rows] - 1e-12, _MAX_TERMS + 1)
        ).astype(int)
        end_offsets = np.bincount(rows, repeats, len(queries)).astype(int).cumsum()

        # Scores start at 1 so that 0 can mark a candidate as already selected.
        scores = np.empty((len(queries), len(self.matrix)), np.uint16)
        for row, terms in enumerate(
            np.split(np.repeat(buckets, repeats), end_offsets[:-1])
        ):
            if len(terms) <= _MAX_TERMS:
                np.add.reduce(self._levels[terms], 0, np.uint16, scores[row], initial=1)
            else:
                scales[row] = queries[row].sum() / _MAX_TERMS
                dot_products = np.einsum(
                    "i,ij->j", queries[row] / scales[row], self._levels
                )
                scores[row] = np.ceil(dot_products) + 1

        def score_threshold(radius: np.ndarray | float) -> np.ndarray:
            min_product = (squared_norms(queries) + self._lengths.min() - radius) / 2
            return (
                (min_product / (scales * self._step) + 1)
                .clip(0, 2**16 - 1)
                .astype(np.uint16)
            )

        return scores, score_threshold


def _iter_chunks(
    matrix: Matrix, chunk_size: int = _CHUNK_QUERIES
) -> Iterator[tuple[int, np.ndarray]]:
    return (
        (start, matrix[start : start + chunk_size])
        for start in range(0, len(matrix), chunk_size)
    )


def _nonzero_pairs(mask: np.ndarray) -> Pairs:
    """Return the same indices as `np.nonzero`, which is much slower on 2D arrays."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _append_column(
    matrix: np.ndarray, last_column: np.ndarray | float, dtype: type
) -> np.ndarray:
    result = np.empty((len(matrix), matrix.shape[1] + 1), dtype)
    result[:, :-1], result[:, -1] = matrix, last_column
    return result
