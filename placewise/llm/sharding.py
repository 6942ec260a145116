"""Partition ordered groups of rows into shards, minimizing the size of the largest shard.

Spark computes the group sizes and their running totals. A binary search then finds the minimum
capacity at which greedy packing succeeds, collecting only the group boundaries near the cut points.
All row-level processing uses built-in functions.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    desc,
    explode,
    flatten,
    get,
    greatest,
    lit,
    octet_length,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    transform,
    unhex,
    when,
)

from placewise.functions.columns import collection_literal, quoted
from placewise.llm.arrays import lengths_to_parent_indices, spans
from placewise.operators.ordinals import with_ordinal
from placewise.storage.scratch import materialize, materialize_to_table

RECORD_OVERHEAD_BYTES = 16

_BORDERS_PER_CUT = 512


class Boundary(NamedTuple):
    """A boundary between two groups, identified by the cumulative totals before it."""

    size: int
    groups: int
    rows: int


def shard_documents(
    docs: DataFrame, num_shards: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return a manifest of `doc_id`, `size`, `text_crc32`, `shard` and `slot` for every row.

    Identical texts go to the same shard. Rows are ordered by text digest, which interleaves the
    sources, and then by id. A row's size is its text's UTF-8 bytes plus `RECORD_OVERHEAD_BYTES`.

    Null texts form their own group, with zero bytes and checksum 0. Duplicate rows each get a slot,
    null ids sort first, and other columns are ignored. Texts are never split, regardless of length.
    See also `assign_shards`.
    """
    text = col(quoted(text_col)).cast("binary")
    manifest = docs.select(
        col(quoted(id_col)).alias("doc_id"),
        _record_size(text).alias("size"),
        coalesce(crc32(text), lit(0)).alias("text_crc32"),
        _text_digest(text).alias("digest"),
    )
    group = col("digest")
    size = col("size")
    order = col("doc_id")
    return assign_shards(
        materialize_to_table(manifest), num_shards, group, size, order
    ).drop("digest")


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write full rows to a new table partitioned by shard, assigned as in `shard_documents`."""
    text = col(quoted(text_col)).cast("binary")
    sharded = assign_shards(
        docs, num_shards, _text_digest(text), _record_size(text), col(quoted(id_col))
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def assign_shards(
    df: DataFrame, num_shards: int, group: Column, size: Column, order: Column
) -> DataFrame:
    """Add `shard` and `slot`, the row's 0-based position in its shard by `group`, then `order`.

    Each shard is a contiguous range of whole groups. The split minimizes the largest shard and,
    subject to that, maximizes the smallest. An oversized group gets its own shard, and the
    remaining groups are balanced across the other shards. No shard is empty unless there are fewer
    groups than shards; empty input produces empty output.

    The null group sorts first. A size that is null or below 1 counts as 1. Tied rows get adjacent
    slots. Existing `shard` and `slot` columns are replaced. Rows are numbered with a
    range-partitioned sort, so no group or shard has to fit in a single task.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed = df.select(
        struct(*map(quoted, df.drop("shard", "slot").columns)).alias("row"),
        group.alias("group"),
        greatest(size.cast("long"), lit(1)).alias("size"),
        order.alias("order"),
    )
    row_offsets = [
        start.rows
        for start in _find_shard_starts(_compute_group_boundaries(keyed), num_shards)
    ]
    numbered = with_ordinal(keyed.drop("size"), ["group", "order"], "number")
    shard = _binary_search_expr(col("number"), row_offsets)
    slot = col("number") - get(collection_literal(row_offsets, "array<long>"), shard)
    return numbered.select("row.*", shard.alias("shard"), slot.alias("slot"))


def _record_size(text: Column) -> Column:
    return coalesce(octet_length(text), lit(0)).cast("long") + RECORD_OVERHEAD_BYTES


def _text_digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _compute_group_boundaries(keyed: DataFrame) -> DataFrame:
    """Return one row per group with its end `Boundary` and its per-group totals as `own_*`."""
    groups = keyed.groupBy("group").agg(
        F.sum("size").alias("own_size"),
        lit(1).alias("own_groups"),
        count("*").alias("own_rows"),
    )
    metric_cols = [f"own_{field}" for field in Boundary._fields]
    ordered = materialize(
        groups.orderBy("group").withColumn("part", spark_partition_id())
    )
    partition_sums = {
        pid: sums for pid, *sums in ordered.groupBy("part").sum(*metric_cols).collect()
    }
    partition_window = Window.partitionBy("part").orderBy("group")

    def running_total(index: int) -> Column:
        sums = (
            partition_sums[pid][index] if pid in partition_sums else 0
            for pid in range(max(partition_sums, default=0))
        )
        partition_offsets = collection_literal(
            list(accumulate(sums, initial=0)), "array<long>"
        )
        return get(partition_offsets, "part") + F.sum(metric_cols[index]).over(
            partition_window
        )

    totals = [
        running_total(index).alias(name) for index, name in enumerate(Boundary._fields)
    ]
    return materialize_to_table(ordered.select(*totals, *metric_cols))


def _find_shard_starts(group_ends: DataFrame, num_shards: int) -> list[Boundary]:
    """Return the start boundary of each shard.

    Intervals whose inner boundaries have not been fetched are assumed to be splittable anywhere, so
    the capacity is never overestimated and the minimum shard size is never underestimated. When a
    cut falls inside such an interval, `_BORDERS_PER_CUT` of its boundaries are fetched. Once every
    cut is on a known boundary, both values are optimal.
    """
    # Only the largest groups can exceed a feasible capacity, and the last group gives the totals.
    largest_groups = group_ends.orderBy(desc("own_size"), "groups").limit(num_shards)
    known = {Boundary(0, 0, 0)}
    for end in largest_groups.union(
        group_ends.orderBy(desc("groups")).limit(1)
    ).collect():
        known.add(Boundary(end.size, end.groups, end.rows))
        known.add(
            Boundary(end.size - end.own_size, end.groups - 1, end.rows - end.own_rows)
        )
    num_shards = max(1, min(num_shards, max(known).groups))

    while True:
        boundaries = sorted(known)
        capacity = _find_min_capacity(boundaries, num_shards)
        greedy_cuts = _fill_greedily(boundaries, capacity, num_shards)
        cuts = (
            _find_balanced_cuts(boundaries, capacity, num_shards)
            if num_shards > 1
            else greedy_cuts
        )
        index_by_cut = {
            cut: _find_boundary_index(boundaries, cut) for cut in greedy_cuts + cuts
        }
        unresolved = {i for cut, i in index_by_cut.items() if boundaries[i].size < cut}
        if not unresolved:
            return [
                boundaries[0],
                *(boundaries[index_by_cut[cut]] for cut in cuts[:-1]),
            ]
        known |= _fetch_boundaries(
            group_ends, [(boundaries[i], boundaries[i + 1]) for i in unresolved]
        )


def _find_min_capacity(boundaries: list[Boundary], num_shards: int) -> int:
    """Return the minimum feasible capacity: at least 1, even if each group can have its own shard."""
    sizes = range(boundaries[-1].size + 1)
    return bisect_left(
        sizes,
        sizes[-1],
        lo=1,
        key=lambda size: _fill_greedily(boundaries, size, num_shards)[-1],
    )


def _fill_greedily(
    boundaries: list[Boundary], capacity: int, num_shards: int
) -> list[int]:
    """Pack the shards greedily and return the cumulative size after each one."""
    cuts, packed_size = [], 0
    for _ in range(num_shards):
        limit = min(packed_size + capacity, boundaries[-1].size)
        index = _find_boundary_index(boundaries, limit)
        if not _starts_known_group(boundaries, index):
            packed_size = limit
        elif boundaries[index].size > packed_size:
            packed_size = boundaries[index].size
        else:
            packed_size = boundaries[index + 1].size
        cuts.append(packed_size)
    return cuts


def _find_balanced_cuts(
    boundaries: list[Boundary], capacity: int, num_shards: int
) -> list[int]:
    """Return cuts that maximize the smallest shard, since greedy packing underfills the last ones.

    The search caps group sizes at `capacity`, so that an oversized group fills exactly one shard.
    """
    sizes = np.array([boundary.size for boundary in boundaries])
    is_group = np.diff([boundary.groups for boundary in boundaries]) == 1
    deltas = np.diff(sizes)
    capped_sizes = np.append(
        0, np.where(is_group, deltas.clip(max=capacity), deltas).cumsum()
    )
    valid_cuts = _IntervalSet(
        capped_sizes[np.append(True, is_group)], capped_sizes[np.append(is_group, True)]
    )
    total = int(capped_sizes[-1])

    def find_feasible_ends(min_size: int) -> list[_IntervalSet]:
        """Return where each shard can end so that none is below `min_size` and the rest fits."""
        ends = [_IntervalSet(capped_sizes[:1], capped_sizes[:1])]
        for remaining_shards in reversed(range(num_shards)):
            reachable = (
                ends[-1]
                .moved(min_size, capacity)
                .clipped(total - remaining_shards * capacity, total)
            )
            ends.append(reachable.shared_with(valid_cuts))
        return ends

    min_size = bisect_left(
        range(1, capacity + 1),
        True,
        key=lambda n: not find_feasible_ends(n)[-1].lows.size,
    )
    cuts = [total]
    for shard_index, ends in reversed(
        list(enumerate(find_feasible_ends(min_size)[1:-1], start=1))
    ):
        starts = ends.clipped(cuts[-1] - capacity, cuts[-1] - min_size)
        ideal_cut = cuts[-1] * shard_index // (shard_index + 1)
        known_starts = starts.shared_with(_IntervalSet(capped_sizes, capped_sizes))
        candidates = np.clip(
            ideal_cut, *(known_starts if known_starts.lows.size else starts)
        )
        cuts.append(int(candidates[np.abs(candidates - ideal_cut).argmin()]))
    indices = capped_sizes.searchsorted(cuts[::-1], "right") - 1
    return (sizes[indices] + cuts[::-1] - capped_sizes[indices]).tolist()


class _IntervalSet(NamedTuple):
    """Sorted, disjoint integer intervals with inclusive endpoints."""

    lows: np.ndarray
    highs: np.ndarray

    def moved(self, min_shift: int, max_shift: int) -> _IntervalSet:
        lows = self.lows + min_shift
        highs = self.highs + max_shift
        is_first = np.append(True, lows[1:] > highs[:-1])[: len(lows)]
        return _IntervalSet(lows[is_first], highs[np.roll(is_first, -1)])

    def clipped(self, low: int, high: int) -> _IntervalSet:
        lows = np.maximum(self.lows, low)
        highs = np.minimum(self.highs, high)
        return _IntervalSet(lows[lows <= highs], highs[lows <= highs])

    def shared_with(self, other: _IntervalSet) -> _IntervalSet:
        first_overlap = other.highs.searchsorted(self.lows)
        counts = other.lows.searchsorted(self.highs, "right") - first_overlap
        self_indices = lengths_to_parent_indices(counts)
        other_indices = spans(first_overlap, counts)
        lows = np.maximum(self.lows[self_indices], other.lows[other_indices])
        return _IntervalSet(
            lows, np.minimum(self.highs[self_indices], other.highs[other_indices])
        )


def _starts_known_group(boundaries: list[Boundary], index: int) -> bool:
    return (
        index + 1 < len(boundaries)
        and boundaries[index + 1].groups == boundaries[index].groups + 1
    )


def _find_boundary_index(boundaries: list[Boundary], size: int) -> int:
    return bisect_right(boundaries, size, key=lambda boundary: boundary.size) - 1


def _fetch_boundaries(
    group_ends: DataFrame, intervals: list[tuple[Boundary, Boundary]]
) -> set[Boundary]:
    """Collect evenly spaced boundaries of long intervals, and all those in and near short ones."""
    range_specs = []
    for start, end in intervals:
        length = end.groups - start.groups
        margin = max(0, _BORDERS_PER_CUT - length) // 2
        range_specs.append(
            [start.groups - margin, end.groups + margin, -(-length // _BORDERS_PER_CUT)]
        )
    ranges = collection_literal(range_specs, "array<array<long>>")
    group_numbers = transform(ranges, lambda spec: sequence(spec[0], spec[1], spec[2]))
    join_keys = group_ends.sparkSession.range(1).select(
        explode(flatten(group_numbers)).alias("groups")
    )
    matched = group_ends.join(broadcast(join_keys), "groups", "left_semi").select(
        *Boundary._fields
    )
    return {Boundary(*row) for row in matched.collect()}


def _binary_search_expr(
    value: Column, sorted_values: list[int], offset: int = 0
) -> Column:
    """Build a nested CASE expression for the index of the last entry that is at most `value`."""
    if len(sorted_values) == 1:
        return lit(offset)
    middle = len(sorted_values) // 2
    lower = _binary_search_expr(value, sorted_values[:middle], offset)
    upper = _binary_search_expr(value, sorted_values[middle:], offset + middle)
    return when(value < sorted_values[middle], lower).otherwise(upper)
