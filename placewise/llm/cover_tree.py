"""Array-based cover trees of unit vectors, with dual-tree traversal (Beygelzimer et al., 2006).

The root covers the unit sphere, whose diameter is 2, and each level halves the radius. A node's
centre is one of its points and is also the centre of its first child. The leaves are the points.

In depth-first order, every node is a contiguous range of points starting with its centre. A tree is
therefore stored as just that order and each point's `depth`, the first level where it is a centre.

For comparison with other trees, a tree is summarized by its `BoundingBalls`: one small ball around
each of its highest compact nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from placewise.llm.arrays import (
    lengths_to_parent_indices,
    find_runs,
    iter_weighted_slices,
    spans,
)
from placewise.llm.links import Links

# Centres are compared in float32; only leaf points use float64. Cosine bounds are relaxed by this
# tolerance per rounded term, so rounding error never prunes a true match.
_ROUNDING_TOLERANCE = 2.0**-22
_MIN_RADIUS = 2.0**-10
_CENTRE_BATCH_SIZE = 256
_MAX_MATRIX_CELLS = 1 << 18
_MIN_MATRIX_CELLS = 256
_MAX_GATHERED_VALUES = 1 << 18

# Unrelated unit vectors are about 1.4 apart, so balls much larger than this can never be pruned.
_MAX_BALL_RADIUS = 0.4


class TreeLevel(NamedTuple):
    """The nodes of one tree level. `children` holds each node's child count."""

    centres: np.ndarray
    radii: np.ndarray
    first_child: np.ndarray
    children: np.ndarray


class BoundingBalls(NamedTuple):
    """Bounding balls of tree nodes, with int8-quantized centre directions and exact radii."""

    centres: np.ndarray
    radii: np.ndarray


def cosine_to_distance(cosine: float) -> float:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * cosine)


def min_centre_cosine(
    threshold: float, radius_sums: np.ndarray, dim: int
) -> np.ndarray:
    """Return the minimum cosine between centres for two balls to contain a matching pair."""
    return (
        1
        - _ROUNDING_TOLERANCE * (dim + 16)
        - (cosine_to_distance(threshold) + radius_sums) ** 2 / 2
    )


def build_tree(points: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Build a cover tree and return the points' depth-first order and their depths in that order."""
    point_indices = np.arange(len(points))
    radii = _level_radii(threshold)
    ancestors = [np.zeros_like(point_indices)]
    for radius in radii:
        assignments = ancestors[-1].copy()
        by_node = np.argsort(assignments, kind="stable")
        starts, sizes = find_runs(assignments[by_node])
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
            members = by_node[start : start + size]
            assignments[members] = members[
                _assign_greedy_centres(points[members], radius)
            ]
        ancestors.append(assignments)
    order = np.lexsort(ancestors[::-1])
    return order, sum(assignments != point_indices for assignments in ancestors)[order]


def build_tree_levels(
    points: np.ndarray, depths: np.ndarray, threshold: float
) -> list[TreeLevel]:
    """Expand a stored tree into levels. Each radius is the distance to the node's farthest point."""
    levels = []
    leaf_level = len(_level_radii(threshold)) + 1
    for level in range(leaf_level + 1):
        starts = np.flatnonzero(depths <= level)
        non_centres = np.flatnonzero(depths > level)
        nodes = np.searchsorted(starts, non_centres) - 1
        radii = np.zeros(len(starts))
        np.maximum.at(
            radii,
            nodes,
            np.linalg.norm(points[non_centres] - points[starts[nodes]], axis=1),
        )
        child_starts = np.flatnonzero(depths <= level + 1)
        first_child = np.searchsorted(child_starts, starts)
        child_counts = np.diff(first_child, append=len(child_starts))
        centres = points if level == leaf_level else points[starts].astype(np.float32)
        levels.append(
            TreeLevel(centres, radii.astype(np.float32), first_child, child_counts)
        )
    return levels


def compute_bounding_balls(
    points: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, BoundingBalls]:
    """Return the start offsets and bounding balls of the highest nodes that fit in a small ball.

    Each ball is centred on its node's mean, which gives a tighter bound than a member point.
    """
    level, is_start = 1, depths <= 1
    while True:
        starts = np.flatnonzero(is_start)
        ball_indices = np.cumsum(is_start) - 1
        sums = np.add.reduceat(points, starts)
        centres = np.rint(127 * sums / abs(sums).max(axis=1, keepdims=True)).astype(
            np.int8
        )
        distances = np.linalg.norm(
            points - _to_unit_vectors(centres)[ball_indices], axis=1
        )
        radii = np.maximum.reduceat(distances, starts)
        needs_split = (radii > _MAX_BALL_RADIUS)[ball_indices] & ~is_start
        if not needs_split.any():
            return starts, BoundingBalls(centres, radii)
        level += 1
        is_start |= needs_split & (depths <= level)


def find_candidate_ball_pairs(
    left: BoundingBalls, right: BoundingBalls, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for balls that may contain a matching pair of points."""
    a, b = (
        _to_unit_vectors(balls.centres).astype(np.float32) for balls in (left, right)
    )
    dim = a.shape[1]
    min_cosines = min_centre_cosine(
        threshold, left.radii + right.radii.max(), dim
    ).astype(np.float32)
    for start in range(0, len(a), _CENTRE_BATCH_SIZE):
        rows = slice(start, start + _CENTRE_BATCH_SIZE)
        cosines = a[rows] @ b.T
        i, j = np.divmod(np.flatnonzero(cosines >= min_cosines[rows, None]), len(b))
        radius_sums = left.radii[start + i] + right.radii[j]
        mask = cosines[i, j] >= min_centre_cosine(threshold, radius_sums, dim)
        yield start + i[mask], j[mask]


def find_similar_pairs(
    left: list[TreeLevel], right: list[TreeLevel], threshold: float
) -> Iterator[Links]:
    """Yield all point pairs with cosine >= `threshold`, each only once when `left is right`."""
    leaf_level = len(left) - 1
    dim = left[0].centres.shape[1]

    def traverse(level: int, a: np.ndarray, b: np.ndarray) -> Iterator[Links]:
        for a, b, cosines in _iter_child_pairs(
            left[level - 1 :], right[level - 1 :], a, b
        ):
            if level == leaf_level:
                mask = cosines >= threshold
            else:
                radius_sums = left[level].radii[a] + right[level].radii[b]
                mask = cosines >= min_centre_cosine(threshold, radius_sums, dim)
            if left is right:
                mask &= a < b if level == leaf_level else a <= b
            selected = np.unravel_index(np.flatnonzero(mask), mask.shape)
            a, b = (np.broadcast_to(nodes, mask.shape)[selected] for nodes in (a, b))
            if level == leaf_level:
                yield a, b, cosines[selected]
            elif len(a):
                yield from traverse(level + 1, a, b)

    return traverse(1, np.zeros(1, int), np.zeros(1, int))


def _to_unit_vectors(centres: np.ndarray) -> np.ndarray:
    points = centres.astype(np.float64)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _level_radii(threshold: float) -> list[float]:
    """Return radii 1, 1/2, 1/4, ... until all points in a ball match or `_MIN_RADIUS` is reached."""
    radii = [1.0]
    while radii[-1] > max(cosine_to_distance(threshold) / 2, _MIN_RADIUS):
        radii.append(radii[-1] / 2)
    return radii


def _assign_greedy_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to the first centre within `radius`, or make it a new centre."""
    assignments = np.empty(len(points), int)
    unassigned = np.arange(len(points))
    while len(unassigned):
        batch = unassigned[:_CENTRE_BATCH_SIZE]
        is_near = points[batch] @ points[unassigned].T >= 1 - radius**2 / 2
        covers_later = np.triu(is_near[:, : len(batch)], 1)
        is_centre = np.ones(len(batch), bool)
        for point in np.flatnonzero(covers_later.any(axis=1)):
            if is_centre[point]:
                is_centre &= ~covers_later[point]
        is_near = is_near[is_centre]
        is_covered = is_near.any(axis=0)
        assignments[unassigned[is_covered]] = batch[is_centre][
            is_near[:, is_covered].argmax(axis=0)
        ]
        unassigned = unassigned[~is_covered]
    return assignments


def _iter_child_pairs(
    left: list[TreeLevel], right: list[TreeLevel], a: np.ndarray, b: np.ndarray
) -> Iterator[Links]:
    """Yield batches of child pairs and their cosines for node pairs on the first given level.

    Node pairs with many children use matrix multiplication. The rest are gathered into flat arrays.
    """
    left_centres = left[1].centres
    right_centres = right[1].centres
    n_rows = left[0].children[a]
    n_columns = right[0].children[b]
    first_row = left[0].first_child[a]
    first_column = right[0].first_child[b]
    n_cells = n_rows * n_columns
    for pair in np.flatnonzero(n_cells >= _MIN_MATRIX_CELLS):
        j = np.arange(first_column[pair], first_column[pair] + n_columns[pair])
        n_batches = -(-n_cells[pair] // _MAX_MATRIX_CELLS)
        for i in np.array_split(first_row[pair] + np.arange(n_rows[pair]), n_batches):
            yield i[:, None], j[None, :], left_centres[i] @ right_centres[
                j[0] : j[-1] + 1
            ].T

    small_pairs = np.flatnonzero(n_cells < _MIN_MATRIX_CELLS)
    for batch in iter_weighted_slices(
        n_cells[small_pairs], _MAX_GATHERED_VALUES // left_centres.shape[1]
    ):
        pairs = small_pairs[batch]
        pair = pairs[lengths_to_parent_indices(n_cells[pairs])]
        cell = spans(np.zeros_like(pairs), n_cells[pairs])
        i = first_row[pair] + cell // n_columns[pair]
        j = first_column[pair] + cell % n_columns[pair]
        yield i, j, np.einsum(
            "ij,ij->i", left_centres.take(i, 0), right_centres.take(j, 0)
        )
