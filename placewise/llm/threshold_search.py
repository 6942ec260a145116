"""Exact top-k inner product search within score windows, using the threshold algorithm.

See Fagin, Lotem and Naor (2001). Each dimension has a list of candidates sorted by that component.
A list is scanned in descending order where the anchor's component is positive, and in ascending
order where it is negative. The values at the current depth therefore give an upper bound on the
score of every unseen candidate.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_INITIAL_DEPTH = 8


class ScoreWindow(NamedTuple):
    """An inclusive score range from `low` to `high`."""

    low: float
    high: float


class Hits(NamedTuple):
    """The top `(rows, scores)` for each window, and the number of candidates scored."""

    best: list[tuple[np.ndarray, np.ndarray]]
    n_scored: int


class SortedLists:
    """Per-dimension sorted index of integer candidate vectors, one per row, in tie-break order.

    The L1 norm of an anchor must not exceed `max_anchor_norm`.
    """

    def __init__(self, candidates: np.ndarray, max_anchor_norm: float) -> None:
        max_abs_score = np.abs(candidates).max(initial=0) * max_anchor_norm
        self._rows = candidates.astype(_select_exact_dtype(max_abs_score))
        ascending = np.argsort(np.ascontiguousarray(candidates.T)).astype(np.int32)
        self._lists = np.stack([ascending, ascending[:, ::-1]])

    def search(
        self,
        anchor: np.ndarray,
        is_eligible: np.ndarray,
        windows: Sequence[ScoreWindow],
        k: int,
    ) -> Hits:
        """Return the top `k` eligible candidates per window, by descending score and then by row.

        The lists are scanned in lockstep, in slices of increasing size. A window is complete once
        the threshold is below its lower bound, or strictly below its `k`th score so that no tie is
        missed.
        """
        dimensions = np.flatnonzero(anchor)
        directions = (anchor[dimensions] > 0).astype(int)
        weights = anchor.astype(self._rows.dtype)
        is_pending = is_eligible.copy()
        n_pending = np.count_nonzero(is_eligible)
        rows, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(dimensions):
            # A zero anchor has no lists to scan, and every candidate scores 0.
            rows, n_pending = np.flatnonzero(is_eligible)[:k], 0
            scores = np.zeros_like(rows)

        depth = 0
        n_scored = 0
        min_score = min(window.low for window in windows)
        open_windows = list(windows)
        while n_pending and open_windows:
            depth_slice = slice(depth, depth := max(_INITIAL_DEPTH, 2 * depth))
            is_seen = np.zeros(len(is_pending), bool)
            is_seen[self._lists[directions, dimensions, depth_slice]] = True
            new_rows = np.flatnonzero(is_seen & is_pending)
            is_pending[new_rows], n_pending, n_scored = (
                False,
                n_pending - len(new_rows),
                n_scored + len(new_rows),
            )

            new_scores = (self._rows.take(new_rows, axis=0) @ weights).astype(np.int64)
            meets_min = new_scores >= min_score
            rows, scores = np.append(rows, new_rows[meets_min]), np.append(
                scores, new_scores[meets_min]
            )
            if n_pending:
                next_values = self._rows[
                    self._lists[directions, dimensions, depth], dimensions
                ]
                threshold = int(next_values @ weights[dimensions])
                open_windows = [
                    w for w in open_windows if _can_enter_top_k(w, scores, threshold, k)
                ]
        return Hits([_best(window, rows, scores, k) for window in windows], n_scored)


def _can_enter_top_k(
    window: ScoreWindow, scores: np.ndarray, threshold: int, k: int
) -> bool:
    """Return whether a candidate scoring at most `threshold` could enter the window's top `k`."""
    if not window.low <= threshold < window.high:
        return threshold >= window.low
    return np.count_nonzero((scores > threshold) & (scores <= window.high)) < k


def _best(
    window: ScoreWindow, rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    in_window = np.flatnonzero((scores >= window.low) & (scores <= window.high))
    if len(in_window) > k:
        in_window = in_window[
            scores[in_window] >= np.partition(scores[in_window], -k)[-k]
        ]
    top_k = in_window[np.lexsort((rows[in_window], -scores[in_window]))[:k]]
    return rows[top_k], scores[top_k]


def _select_exact_dtype(max_abs_score: float) -> type:
    """Return the fastest dtype that exactly represents every integer up to `max_abs_score`."""
    return (
        np.float32
        if max_abs_score < 2**23
        else np.float64 if max_abs_score < 2**52 else object
    )
