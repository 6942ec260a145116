"""Tests that the Jaccard join returns the same pairs as a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from placewise.llm import jaccard, shingle_census
from placewise.llm.jaccard import jaccard_join
from placewise.llm.shingle_census import plan_shuffle_stages
from placewise.llm.shingles import build_shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    reference_connected_components,
    generate_text,
)


@cache
def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def similarity(a, b, width=5):
    a, b = shingles(a, width), shingles(b, width)
    intersection_size = len(a & b)
    return Fraction(intersection_size, len(a) + len(b) - intersection_size or 1)


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(3)] = [f"x{rng.randrange(3)}"]
    return " ".join(words)


def generate_near_duplicate_rows():
    """Generate near-duplicates around the threshold, a transitive chain, and texts sharing a passage."""
    rng = random.Random(1)
    passage = generate_text(90, "passage")
    chain = generate_text(400, "chain").split()
    texts = [
        apply_random_edits(generate_text(130, "large"), rng.randrange(4), rng)
        for _ in range(70)
    ]
    texts += [
        apply_random_edits(generate_text(20 + 9 * (i // 3), i // 3), i % 3, rng)
        for i in range(60)
    ]
    texts += [f"{passage} {generate_text(i % 40, i)}" for i in range(100)]
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 300, 10)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def assert_exact(spark, rows, threshold=0.75, width=5, partitions=3, **options):
    join = jaccard_join(documents(spark, rows, partitions), threshold, width, **options)
    actual = join.groups().collect()
    expected = reference_connected_components(
        rows, lambda a, b: similarity(a, b, width) >= Fraction(str(threshold))
    )
    assert to_multiset(
        (row.id, row.n_links, row.component_id) for row in actual
    ) == to_multiset(expected)
    shingle_counts = [(doc_id, len(shingles(text, width))) for doc_id, text in rows]
    assert to_multiset((row.id, row.n_shingles) for row in actual) == to_multiset(
        shingle_counts
    )
    assert to_multiset(join.components().collect()) == to_multiset(
        (*row[:2], row.component_id) for row in actual
    )
    return join


def test_groups_pairs_and_members_are_exact_with_small_tiles(spark):
    rows = generate_near_duplicate_rows()
    join = assert_exact(spark, rows, block_rows=8)
    assert max(tile["count"] for tile in join.tiles.count().collect()) <= 32

    min_id_by_shingles = {
        frozenset(shingles(text)): doc_id for doc_id, text in reversed(rows)
    }
    members = [
        (doc_id, min_id_by_shingles[frozenset(shingles(text))]) for doc_id, text in rows
    ]
    assert to_multiset(join.members().collect()) == to_multiset(members)
    pairs = combinations(sorted(min_id_by_shingles.values()), 2)
    scored_pairs = [(a, b, similarity(rows[a][1], rows[b][1])) for a, b in pairs]
    assert to_multiset(join.pairs().collect()) == to_multiset(
        (a, b, float(s)) for a, b, s in scored_pairs if s >= 0.75
    )


def test_handles_hot_key_and_chain_exceeding_size_limits(spark, tiny_limits):
    chain = generate_text(200, "chain").split()
    texts = [" ".join(chain[i : i + 100]) for i in range(0, 60, 10)]
    assert_exact(spark, list(enumerate(texts + texts[:1] * 60 + ["other"] * 9)))


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the row count of each tile, with one list per `jaccard._tiles` call."""
    sizes, original_tiles = [], jaccard._tiles

    def record_tile_sizes(*args, **kwargs):
        tiles = original_tiles(*args, **kwargs)
        sizes.append([tile["count"] for tile in tiles.count().collect()])
        return tiles

    monkeypatch.setattr(jaccard, "_tiles", record_tile_sizes)
    return sizes


def test_tile_count_is_linear_for_large_near_duplicate_group(spark, tile_sizes):
    rows = [(i, f"{generate_text(200, 'original')} copy{i}") for i in range(600)]
    join = jaccard_join(documents(spark, rows), block_rows=20)
    assert {row.component_id for row in join.components().collect()} == {0}
    assert list(map(len, tile_sizes)) == [30 * 31 // 2, 30, 0]


def test_skips_redundant_comparisons_within_large_components(spark, tile_sizes):
    originals = [
        f"{generate_text(150, 'passage')} {generate_text(30, f'ending {i}')}"
        for i in range(3)
    ]
    rows = [(i, f"{originals[i % 3]} copy{i}") for i in range(600)]
    actual = jaccard_join(documents(spark, rows), block_rows=20).components().collect()
    assert all(row.component_id == row.id % 3 for row in actual)
    # Each group spans ten blocks, which are only compared with the other two groups' blocks.
    assert len(tile_sizes[-1]) == 3 * 10 * 10


def test_block_size_shrinks_to_match_parallelism(spark, tile_sizes, monkeypatch):
    monkeypatch.setattr(jaccard, "task_count", lambda spark: 100)
    jaccard_join(
        documents(
            spark, [(i, f"{generate_text(40, 'one')} copy{i}") for i in range(1000)]
        )
    )
    assert len(tile_sizes[0]) == 10 * 11 // 2 and max(tile_sizes[0]) < 260


@pytest.mark.parametrize("terabytes", [0.03, 1, 100, 1000])
def test_shuffle_rows_per_batch_are_bounded_at_any_table_size(terabytes):
    stages = plan_shuffle_stages(int(terabytes * 1e12))
    texts = pa.array([generate_text(200, i) for i in range(1000)])
    ids = np.arange(1000)
    batch = pa.record_batch({"doc_id": ids, "holder": -1 - ids, "text": texts})
    *_, postings = shingle_census._emit_postings(
        batch, build_shingle_sets(texts, 5), stages[0]
    )
    assert len(postings) <= 4096 and stages[-1].lanes == 1
    for stage, next_stage in zip(stages, stages[1:]):
        assert (
            next_stage.ranges <= 4096 * stage.ranges
            and stage.addresses >= stages[-1].addresses
        )


def test_three_stage_shuffle_with_nested_groups_preserves_all_edges(spark, monkeypatch):
    monkeypatch.setattr(shingle_census, "_FAN_OUT", 3)
    monkeypatch.setattr(shingle_census, "_MIN_RANGES", 12)
    assert [stage.ranges for stage in plan_shuffle_stages(0)] == [2, 4, 12]
    assert_exact(
        spark,
        generate_near_duplicate_rows() + EDGE_CASE_ROWS[:4],
        partitions=12,
        text_bytes=0,
    )


def test_handles_edge_case_rows(spark):
    long_near_duplicate = EDGE_CASE_TEXTS[-1].upper() + " and more"
    rows = [
        (50, long_near_duplicate),
        (51, "two\x0bwords"),
        (52, "no id at all"),
        (52, "one"),
        (53, "É"),
    ]
    assert_exact(spark, [*EDGE_CASE_ROWS, *rows, (54, "é")])


def test_pairs_at_and_just_below_threshold_across_bands(spark):
    size_pairs = [(3, 4), (48, 64), (47, 64), (63, 84), (63, 85), (96, 128), (127, 128)]
    rows = [
        (2 * pair_id + side, " ".join(f"f{pair_id}w{i}" for i in range(size + 4)))
        for pair_id, pair in enumerate(size_pairs)
        for side, size in enumerate(pair)
    ]
    assert_exact(spark, rows)


@pytest.mark.parametrize(("threshold", "width"), [(0.3, 1), (0.6, 2)])
def test_handles_texts_with_only_frequent_shingles(spark, threshold, width):
    rows = [
        (i, generate_text(3 + i % 25, i, vocabulary=60 // width**3)) for i in range(150)
    ]
    assert_exact(spark, rows, threshold, width, partitions=2, block_rows=16)


def test_handles_empty_table_and_rejects_invalid_threshold(spark):
    assert jaccard_join(documents(spark, [])).groups().collect() == []
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(documents(spark, []), 0)


def test_handles_all_blank_texts(spark):
    assert_exact(spark, [(1, None), (2, ""), (3, " ")])
