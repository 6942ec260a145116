"""Tests that shards are contiguous ranges of whole groups and minimize the maximum shard size."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, count

import numpy as np
import pytest
from pyspark.sql.functions import col

from placewise.llm import sharding
from placewise.llm.sharding import assign_shards, shard_documents, write_shards
from tests.helpers import table
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, generate_text


def find_min_capacity(sizes, num_shards, start=None):
    """Find the minimum capacity by linear search.

    With a low `start`, any group that exceeds the capacity gets its own shard.
    """
    for capacity in count(start or max(*sizes, sum(sizes) // num_shards)):
        shards_used, load = 1, sizes[0]
        for size in sizes[1:]:
            shards_used, load = (
                (shards_used + 1, size)
                if load + size > capacity
                else (shards_used, load + size)
            )
        if shards_used <= num_shards:
            return capacity


def find_max_min_shard_size(sizes, num_shards, capacity):
    """Maximize the minimum shard size by dynamic programming over all group boundaries."""
    boundaries = np.append(0, np.cumsum(sizes))
    range_sizes = boundaries[None, :] - boundaries[:, None]
    range_sizes[
        (range_sizes > capacity) & ~np.eye(len(boundaries), k=1, dtype=bool)
    ] = 0
    best_min_sizes = range_sizes[0]
    for _ in range(min(num_shards, len(sizes)) - 1):
        best_min_sizes = np.minimum(best_min_sizes[:, None], range_sizes).max(axis=0)
    return best_min_sizes[-1]


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def run_shard_assignment(spark, sizes, num_shards):
    groups_df = table(spark, list(enumerate(sizes)), "name int, size long").repartition(
        3
    )
    assigned_df = assign_shards(
        groups_df, num_shards, col("name"), col("size"), col("name")
    )
    return sorted(assigned_df.collect())


def loads(rows):
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    return shard_sizes


@pytest.mark.parametrize(
    ("groups", "shards"), [(3000, 40), (500, 7), (41, 40), (5, 40), (9, 1)]
)
def test_min_and_max_shard_sizes_are_optimal(
    spark, many_partitions, monkeypatch, groups, shards
):
    monkeypatch.setattr(sharding, "_BORDERS_PER_CUT", 6)
    rng = random.Random(groups)
    sizes = [int(rng.lognormvariate(3, 1)) + 1 for _ in range(groups)]
    rows = run_shard_assignment(spark, sizes, shards)
    assert [row.shard for row in rows] == sorted(row.shard for row in rows)
    assert set(loads(rows)) == set(range(min(groups, shards)))
    assert max(loads(rows).values()) == find_min_capacity(sizes, shards)
    capacity = find_min_capacity(sizes, shards, start=1)
    assert min(loads(rows).values()) == find_max_min_shard_size(sizes, shards, capacity)
    assert max(loads(rows).values()) - min(loads(rows).values()) <= max(sizes)
    assert_contiguous_slots(rows)


def test_min_shard_size_is_optimal_for_small_random_inputs():
    rng = random.Random(0)
    for _ in range(1500):
        sizes = rng.choices([1, 2, 3, 5, 9, 40], k=rng.randint(2, 14))
        num_shards, prefix_sums = rng.randint(2, len(sizes)), [0, *accumulate(sizes)]
        capacity = find_min_capacity(sizes, num_shards, start=1)
        boundaries = [
            sharding.Boundary(total, i, i) for i, total in enumerate(prefix_sums)
        ]
        assert sharding._find_min_capacity(boundaries, num_shards) == capacity
        cuts = sharding._find_balanced_cuts(boundaries, capacity, num_shards)
        assert len(cuts) == num_shards and set(cuts) <= set(prefix_sums)
        assert min(np.diff([0, *cuts])) == find_max_min_shard_size(
            sizes, num_shards, capacity
        )


def test_isolates_oversized_group_and_balances_remaining_shards(spark):
    shard_sizes = loads(
        run_shard_assignment(spark, [10] * 200 + [5000] + [10] * 200, 9)
    )
    assert sorted(shard_sizes.values()) == [500] * 8 + [5000]


def test_null_and_negative_sizes_count_as_one(spark):
    assert [row.shard for row in run_shard_assignment(spark, [None, -5, 0, 1], 2)] == [
        0,
        0,
        1,
        1,
    ]


def test_handles_edge_case_rows_and_hot_key(spark, many_partitions):
    input_rows = EDGE_CASE_ROWS + [
        (100 + i, "hot" if i % 3 else generate_text(20, i)) for i in range(300)
    ]
    rows = shard_documents(documents(spark, input_rows), 5).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in input_rows]
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (k, len(b) + 16, zlib.crc32(b)) for k, b in encoded
    )
    assert_contiguous_slots(rows)
    text_by_id = dict(input_rows)
    assert len({(text_by_id[row.doc_id], row.shard) for row in rows}) == len(
        set(text_by_id.values())
    )
    assert to_multiset(rows) == to_multiset(
        shard_documents(documents(spark, input_rows[::-1], 5), 5).collect()
    )


def test_handles_empty_table_and_rejects_invalid_shard_count(spark):
    assert shard_documents(documents(spark, []), 40).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        shard_documents(documents(spark, []), 0)


def test_written_shards_match_manifest(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    write_shards(docs_df, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(written_df.select("doc_id", "text").collect()) == to_multiset(
        EDGE_CASE_ROWS
    )
    assignment_dfs = [
        df.select("doc_id", "shard", "slot")
        for df in (written_df, shard_documents(docs_df, 3))
    ]
    assert to_multiset(assignment_dfs[0].collect()) == to_multiset(
        assignment_dfs[1].collect()
    )
