"""Test hard negative mining against brute-force scoring of every row for every anchor."""

import math
import random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from placewise.llm import hard_negatives
from placewise.llm.hard_negatives import MiningConfig, mine_hard_negatives
from placewise.llm.threshold_search import ScoreWindow, SortedLists
from placewise.operators.tiles import map_tiles
from placewise.session import TILE_ROWS
from placewise.storage.scratch import materialize_to_table
from tests.helpers import stored_plans, table
from tests.llm.corpus import to_multiset

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
CONFLICTING_COLUMNS = (
    "id vector is_anchor row positives score rank anchor_id _left".split()
)
UNBOUNDED_WINDOW = ScoreWindow(-math.inf, math.inf)


def reference_triples(rows, is_anchor, rules=MiningConfig()):
    items = {}
    for key, vector, label in rows:
        if None not in (key, vector, label) and all(
            x is not None and abs(x) < 1e9 for x in vector
        ):
            item = label, [math.floor(rules.scale * x) for x in vector]
            items[key] = min(item, items.get(key, item))
    for anchor in filter(is_anchor, items):
        anchor_label, anchor_vector = items[anchor]
        scores = {
            key: sum(x * y for x, y in zip(anchor_vector, item[1]))
            for key, item in items.items()
        }
        ranking = sorted(items.keys() - {anchor}, key=lambda key: (-scores[key], key))
        for positive in [key for key in ranking if items[key][0] == anchor_label][
            : rules.positives
        ]:
            low, high = (
                p * scores[positive] for p in (rules.low_percent, rules.high_percent)
            )
            candidates = (key for key in ranking if items[key][0] != anchor_label)
            negatives = [key for key in candidates if low <= 100 * scores[key] <= high][
                : rules.negatives
            ]
            for rank, key in enumerate(negatives, start=1):
                yield anchor, positive, rank, key, scores[positive], scores[key]


def search(matrix, anchor, is_eligible, windows, k):
    hits = SortedLists(matrix, float(np.abs(anchor).sum())).search(
        anchor, is_eligible, windows, k
    )
    scores = (matrix.astype(object) @ anchor.astype(object)).tolist()
    for (low, high), (hit_rows, hit_scores) in zip(windows, hits.best, strict=True):
        rows_in_window = [
            i for i in np.flatnonzero(is_eligible) if low <= scores[i] <= high
        ]
        expected_rows = sorted(rows_in_window, key=lambda i: (-scores[i], i))[:k]
        assert (hit_rows.tolist(), hit_scores.tolist()) == (
            expected_rows,
            [scores[i] for i in expected_rows],
        )
    return hits


@pytest.mark.parametrize("magnitude", [1, 3, 300, 10**5, 10**9])
def test_threshold_search_matches_brute_force_including_ties(magnitude):
    rng = np.random.default_rng(magnitude)
    for dim, num_rows in rng.integers(1, [5, 400], (300, 2)):
        anchor, *rows = rng.integers(-magnitude, magnitude + 1, (num_rows + 1, dim))
        upper_bounds = rng.choice(np.array(rows) @ anchor, 3).tolist()
        windows = [
            UNBOUNDED_WINDOW,
            *(ScoreWindow(high - abs(high) // 5, high) for high in upper_bounds),
        ]
        selected_windows = windows[rng.integers(4) :][: rng.integers(1, 3)]
        search(
            np.array(rows),
            anchor,
            rng.random(num_rows) < 0.8,
            selected_windows,
            int(rng.integers(1, 6)),
        )


def test_search_scans_lists_by_anchor_sign_and_terminates_early():
    matrix = np.random.default_rng(0).normal(0, 50, (50_000, 4)).astype(np.int64)
    anchor = np.array([90, -70, 0, -10])
    all_rows = np.ones(len(matrix), bool)
    positives = search(matrix, anchor, all_rows, [UNBOUNDED_WINDOW], 5)
    windows = [MiningConfig().window(score) for score in positives.best[0][1].tolist()]
    assert positives.n_scored < len(matrix) / 10
    assert search(matrix, anchor, all_rows, windows, 5).n_scored < len(matrix) / 10
    # For a window with no matches, the search stops once the threshold drops below its lower bound.
    assert (
        search(matrix, anchor, all_rows, [ScoreWindow(10**5, 10**6)], 5).n_scored < 100
    )


def test_triples_match_brute_force_on_edge_cases(spark, either_plan, monkeypatch):
    # With tiny size limits, this makes the small input span two waves, with ties between them.
    monkeypatch.setattr(hard_negatives, "_WAVE_GROWTH", 3)
    rng = random.Random(0)
    grid = [-0.5, -0.001, 0.0, 0.25, 0.3, 0.5]
    rows = [
        (key, rng.choices(grid, k=4), rng.choice([0, 0, 1, 2])) for key in range(-9, 90)
    ]
    rows += [(key, [0.3, 0.25, 0.5, 0.0], key % 2) for key in range(90, 140)]
    edge_case_vectors = [None, [], [0.0] * 4, [0.5], [0.3] * 9, [1e6] * 4, [1e30] * 4]
    edge_case_vectors += [
        [invalid, 0.5, 0.5, 0.5] for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    rows += [(300 + 3 * i, vector, i % 2) for i, vector in enumerate(edge_case_vectors)]
    rows += [
        (600, [0.5] * 4, None),
        (None, [0.5] * 4, 0),
        (603, [0.5] * 4, 7),
        (0, [0.5] * 4, 9),
    ]
    rows += [(2**62 + 2, [0.5] * 4, 1), *rows[:20]]
    embeddings_df = table(spark, rows, EMBEDDINGS_SCHEMA).repartition(3)
    embeddings_df = embeddings_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )
    with stored_plans() as plans:
        triples = mine_hard_negatives(embeddings_df, col("vec_id") % 3 == 0).collect()
    assert (
        to_multiset(triples)
        == to_multiset(reference_triples(rows, lambda key: key % 3 == 0))
        and len(triples) > 500
    )
    assert not any("Cartesian" in plan or "NestedLoop" in plan for plan in plans)


def test_later_waves_prune_candidates_below_score_cutoff(spark, configure, monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(6000, 4)).tolist()
    rows = [(key, vector, key % 3) for key, vector in enumerate(vectors)]
    row_counts = []

    def map_tiles_spy(*args, **kwargs):
        result_df = materialize_to_table(map_tiles(*args, **kwargs).coalesce(3))
        row_counts.append(result_df.count())
        return result_df

    configure({TILE_ROWS: "200"})
    monkeypatch.setattr(hard_negatives, "map_tiles", map_tiles_spy)
    rules = MiningConfig(low_percent=0)
    is_anchor = col("vec_id") % 500 == 0
    triples = mine_hard_negatives(
        table(spark, rows, EMBEDDINGS_SCHEMA), is_anchor, rules
    ).collect()
    assert to_multiset(triples) == to_multiset(
        reference_triples(rows, lambda key: key % 500 == 0, rules)
    )
    # Without a score cutoff, each shard returns as many negatives as there are triples. The second
    # wave has 14 shards.
    first_wave_count, second_wave_count = row_counts[2:]
    assert (
        len(triples) == 12 * 25
        and first_wave_count >= 16 * len(triples)
        and second_wave_count < 2 * len(triples)
    )


@pytest.mark.parametrize(
    ("rules", "copies"), [(MiningConfig(), 6), (MiningConfig(1, 8), 8)]
)
def test_caps_duplicate_candidates_but_keeps_all_anchors(spark, rules, copies):
    vectors = (
        np.random.default_rng(3).normal(size=(100, 4)).tolist() + [[2.0] * 4] * 900
    )
    rows = [(key, vector, key % 2) for key, vector in enumerate(vectors)]
    embeddings_df = table(spark, rows[::-1], EMBEDDINGS_SCHEMA)
    is_anchor = col("vec_id") % 25 == 0
    with mock.patch.object(
        hard_negatives, "map_tiles", wraps=map_tiles
    ) as map_tiles_spy:
        triples = mine_hard_negatives(embeddings_df, is_anchor, rules).collect()
    assert to_multiset(triples) == to_multiset(
        reference_triples(rows, lambda key: key % 25 == 0, rules)
    )
    assert [df.count() for df in map_tiles_spy.call_args.args[:2]] == [
        40,
        100 + 2 * copies,
    ]


def test_supports_custom_config_and_columns(spark):
    vectors = np.random.default_rng(1).normal(size=(300, 16)).tolist()
    rows = [(key, vector, "abc"[key % 3]) for key, vector in enumerate(vectors)]
    rules = MiningConfig(
        positives=2, negatives=9, low_percent=50, high_percent=120, scale=1000
    )
    embeddings_df = table(
        spark, rows, "`row.id` int, point array<double>, topic string"
    )
    triples_df = mine_hard_negatives(
        embeddings_df, col("topic") == "b", rules, *embeddings_df.columns
    )
    assert to_multiset(triples_df.collect()) == to_multiset(
        reference_triples(rows, lambda key: key % 3 == 1, rules)
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert (
        mine_hard_negatives(table(spark, [], EMBEDDINGS_SCHEMA), lit(True)).collect()
        == []
    )
    with pytest.raises(ValueError, match="must be positive"):
        MiningConfig(negatives=0)
