"""Best-fit decreasing bin packing on a histogram of item lengths (based on Ding et al., 2024).

Items of equal length are interchangeable, as are bins with equal free space, so the algorithm
processes whole ranges of bins at once. The result matches packing one item at a time, but time
and memory depend only on the bin capacity.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of `n_items` equal-length items to consecutive bins, `per_bin` each from `first_offset`.

    Items are indexed from 0 in descending order of length.
    """

    length: int
    first_item: int
    n_items: int
    first_bin: int
    per_bin: int
    first_offset: int


class OpenBins:
    """Ranges of open bins, indexed by free space in a segment tree.

    Leaf `r` stores `r` if any bin has exactly that much free space, and 0 otherwise. Each internal
    node stores the maximum of its subtree.
    """

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def tightest(self, length: int) -> int | None:
        """Return the smallest free space that fits `length`, or None, in one root-to-leaf traversal."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        return node - self._first_leaf

    def put(self, free_space: int, bins: range) -> None:
        if bins and free_space:
            self._runs[free_space].append(bins)
            self._update(free_space)

    def take(self, free_space: int) -> range:
        bins = self._runs[free_space].pop()
        self._update(free_space)
        return bins

    def _update(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        self._tree[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Pack `counts[length]` items of each length into bins indexed from 0.

    Each length adds at most three bin ranges, and filling a range at least halves its free space, so
    the number of placements is `O(capacity * log(capacity))` regardless of the item count.
    """
    open_bins = OpenBins(capacity)
    next_bin = 0
    next_item = 0
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            if free_space := open_bins.tightest(length):
                bins = open_bins.take(free_space)
            else:
                free_space = capacity
                bins = range(
                    next_bin, next_bin + max(1, n_remaining // (free_space // length))
                )
                next_bin = bins.stop
            # The best-fit bin remains the best fit until it cannot hold another item of this length.
            per_bin = min(free_space // length, n_remaining)
            filled_bins = bins[: n_remaining // per_bin]
            open_bins.put(free_space, bins[len(filled_bins) :])
            open_bins.put(free_space - per_bin * length, filled_bins)

            n_placed = per_bin * len(filled_bins)
            yield Placement(
                length,
                next_item,
                n_placed,
                filled_bins.start,
                per_bin,
                capacity - free_space,
            )
            next_item += n_placed
            n_remaining -= n_placed
