"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

Vectors are rounded down to integers, so every score is exact and the same in any task. Candidates
are cut into shards and anchors into blocks. Each tile of one block and one shard runs the threshold
algorithm, and a window merges the tiles' few results. That is done twice: within each label for the
positives, and over all rows for the negatives.

The shards are searched in waves of growing size. The `k`th score that a search has reached so far
is its floor in all later shards, so those stop reading sooner and most of them return nothing.

Copies tie for every anchor, and the threshold cannot pass a tie without reading all of it. So only
the first few of them are candidates, which are all that any ranking has room for.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    floor,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    pmod,
    row_number,
    struct,
    transform,
    xxhash64,
)

from placewise.functions.arrays import fingerprint, squared_norm
from placewise.functions.columns import quoted
from placewise.llm.arrays import lengths_to_parent_indices, spans
from placewise.llm.threshold_search import ScoreWindow, SortedLists
from placewise.operators.lookup import lookup_join
from placewise.operators.tiles import map_tiles
from placewise.session import TILE_ROWS, get_size_limit
from placewise.storage.scratch import materialize_to_table

# Between vectors below this squared length, every score fits 64 bits.
_MAX_SQUARED_NORM = 9.2e18

# A search has a fixed cost in every shard, so small tables are not cut finer than this.
_MIN_SHARD_ROWS = 4096

# The first wave has so many shards, and each later one multiplies the shards searched by this. So
# every wave is expected to return at most so many times `k` rows for a search, whatever its size.
_WAVE_GROWTH = 16

_HIT_COLUMNS = ("anchor_id", "positive_id", "positive_score", "id", "score")


@dataclass(frozen=True)
class MiningConfig:
    """How many `positives` an anchor gets, and how many `negatives` each of those.

    A negative scores from `low_percent` to `high_percent` of its positive's score: less is too
    easy, and more is likely a wrong label. A component `x` counts as `floor(scale * x)`.
    """

    positives: int = 5
    negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError("The counts and the scale must be positive.")

    def window(self, positive_score: int) -> ScoreWindow:
        """The whole scores that a negative of this positive may have."""
        low = -(-self.low_percent * positive_score // 100)
        return ScoreWindow(low, self.high_percent * positive_score // 100)


DEFAULT_MINING_CONFIG = MiningConfig()


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    rules: MiningConfig = DEFAULT_MINING_CONFIG,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Training triples for the rows that meet `is_anchor`, found exactly among all rows.

    Returns `anchor_id`, `positive_id`, `rank` (from 1), `negative_id`, `positive_score` and
    `negative_score`. A score is the integer inner product with the anchor. Higher scores come
    first, and of equal ones the smaller id. Positives are the anchor's first other rows of its
    label. One without any negative gives no row, as is so for every positive that scores below 0.

    A row takes no part if its id, label or vector is null, if a component is null or not finite, or
    if its score with itself would not fit 64 bits. Shorter vectors, empty ones included, count as
    padded with zeros. Of rows that share an id, only the least by label and vector counts, so
    repeated rows change nothing. Other columns are ignored, and an empty table gives no triples.
    """
    rows = materialize_to_table(
        _quantize_embeddings(
            embeddings, is_anchor, rules, id_col, vector_col, label_col
        )
    )
    anchors = rows.filter("is_anchor").drop("is_anchor")
    # An anchor that is itself among the first copies needs one more for its positives.
    waves = _split_into_hash_batches(
        _limit_duplicates(
            rows.drop("is_anchor"), max(rules.positives + 1, rules.negatives)
        )
    )

    # The search for positives has one window without limits, and no positive to go by yet.
    unknown = array(struct(lit(0).alias("id"), lit(0).alias("score")))
    everything = ScoreWindow(-math.inf, math.inf)
    searches = anchors.withColumn("positives", unknown)
    positives = _search(searches, waves, lambda _: everything, rules.positives, True)

    listed = collect_list(struct("id", "score")).alias("positives")
    by_anchor = (
        positives.groupBy("anchor_id").agg(listed).withColumnRenamed("anchor_id", "id")
    )
    searches = materialize_to_table(anchors.join(by_anchor, "id"))
    return _search(searches, waves, rules.window, rules.negatives, False).select(
        "anchor_id",
        "positive_id",
        "rank",
        col("id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, rules: MiningConfig, *columns: str
) -> DataFrame:
    """One `(id, label, vector, is_anchor)` row for each id that takes part."""
    row_id, vector, label = (col(quoted(name)) for name in columns)
    rows = embeddings.select(row_id.cast("long"), vector, label, is_anchor)
    # A null component makes the length null, and NaN is above every number.
    is_scorable = squared_norm("vector") * rules.scale**2 < _MAX_SQUARED_NORM
    whole = transform("vector", lambda x: floor(x.cast("double") * rules.scale))
    return (
        rows.toDF("id", "vector", "label", "is_anchor")
        .filter(isnotnull("id") & isnotnull("label") & is_scorable)
        .groupBy("id")
        .agg(F.min(struct("label", whole.alias("vector"), "is_anchor")).alias("row"))
        .select("id", "row.*")
    )


def _limit_duplicates(rows: DataFrame, count: int) -> DataFrame:
    """A stored table without those rows that have `count` smaller ids of their label and vector.

    The copies are found by a shuffle of fingerprints, to which a task sends few of each.
    """
    keyed = rows.withColumn(
        "content", struct("label", fingerprint("vector").alias("hashes"))
    )
    copy = row_number().over(Window.partitionBy("content").orderBy("id"))
    numbered = keyed.select(
        "content", col("id").alias("first_spare"), copy.alias("copy")
    )
    spares = materialize_to_table(
        numbered.filter(col("copy") == count + 1).drop("copy")
    )
    if spares.isEmpty():
        return rows
    is_needed = isnull("first_spare") | (col("id") < col("first_spare"))
    needed = lookup_join(keyed, spares, "content").filter(is_needed)
    return materialize_to_table(needed.select(rows.columns))


def _split_into_hash_batches(candidates: DataFrame) -> list[DataFrame]:
    """All rows of a stored table, dealt by hash into waves."""
    shards = (
        math.ceil(
            candidates.count() / get_size_limit(candidates.sparkSession, TILE_ROWS)
        )
        or 1
    )
    borders = [0, min(shards, _WAVE_GROWTH)]
    while borders[-1] < shards:
        borders.append(min(shards, borders[-1] * _WAVE_GROWTH))
    # The constant keeps this hash apart from the one that deals a wave into shards.
    lot = pmod(xxhash64("id", lit("wave")), borders[-1])
    return [
        candidates.filter((lot >= first) & (lot < end))
        for first, end in pairwise(borders)
    ]


def _search(
    anchors: DataFrame,
    waves: list[DataFrame],
    window_of: Callable[[int], ScoreWindow],
    k: int,
    same_label: bool,
) -> DataFrame:
    """For each of an anchor's `positives`, the first `k` other rows in its window, with `rank`."""

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        found = _search_shard(block, shard.sort_by("id"), window_of, k, same_label)
        return pa.table(list(found.T), names=_HIT_COLUMNS)

    def search_wave(searches: DataFrame, candidates: DataFrame) -> DataFrame:
        return map_tiles(
            searches,
            candidates,
            search_tile,
            ", ".join(f"{name} long" for name in _HIT_COLUMNS),
            left_key=["id"],
            right_key=["id"],
            group="label" if same_label else None,
            least_block_rows=_MIN_SHARD_ROWS,
        )

    best = _select_top_k(search_wave(anchors, waves[0]), k)
    for candidates in waves[1:]:
        best = materialize_to_table(best)
        found = search_wave(_with_score_thresholds(anchors, best, k), candidates)
        best = _select_top_k(found.union(best.drop("rank")), k)
    return best


def _select_top_k(found: DataFrame, k: int) -> DataFrame:
    best_first = Window.partitionBy("anchor_id", "positive_id").orderBy(
        desc("score"), "id"
    )
    return found.withColumn("rank", row_number().over(best_first)).filter(
        col("rank") <= k
    )


def _with_score_thresholds(anchors: DataFrame, best: DataFrame, k: int) -> DataFrame:
    """The anchors, stored, with `floors`: the `k`th score of each positive that has one."""
    floors = map_from_entries(collect_list(struct("positive_id", "score"))).alias(
        "floors"
    )
    reached = (
        best.filter(col("rank") == k).groupBy(col("anchor_id").alias("id")).agg(floors)
    )
    return materialize_to_table(anchors.join(reached, "id", "left"))


def _search_shard(
    block: pa.Table,
    shard: pa.Table,
    window_of: Callable[[int], ScoreWindow],
    k: int,
    same_label: bool,
) -> np.ndarray:
    """A matrix with the columns of `_FOUND`."""
    found = []
    if len(block) and len(shard):
        both = pa.concat_tables(
            [side.select(["label", "vector"]) for side in (block, shard)]
        )
        codes = both["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        own_labels, labels = np.split(codes, [len(block)])
        vectors, matrix = np.split(
            _pad_vectors(both["vector"].combine_chunks()), [len(block)]
        )
        lists = SortedLists(matrix, np.abs(vectors).sum(axis=1, dtype=float).max())
        ids = shard["id"].to_numpy()
        anchors = block.drop_columns(["label", "vector"]).to_pylist()

        for anchor, label, vector in zip(anchors, own_labels, vectors):
            if not (windows := _get_score_windows(anchor, window_of)):
                continue
            is_eligible = ((labels == label) == same_label) & (ids != anchor["id"])
            hits = lists.search(vector, is_eligible, list(windows.values()), k)
            for positive, (rows, scores) in zip(windows, hits.best):
                best = zip(ids[rows].tolist(), scores.tolist())
                found += ((anchor["id"], *positive, *hit) for hit in best)
    return np.array(found, np.int64).reshape(-1, len(_HIT_COLUMNS))


def _get_score_windows(
    anchor: dict, window_of: Callable[[int], ScoreWindow]
) -> dict[tuple[int, int], ScoreWindow]:
    """For the id and score of each positive, the scores that can still be among its first."""
    floors = dict(anchor.get("floors") or ())
    windows = {}
    for positive in anchor["positives"]:
        low, high = window_of(positive["score"])
        if low <= high:
            window = ScoreWindow(floors.get(positive["id"], low), high)
            windows[positive["id"], positive["score"]] = window
    return windows


def _pad_vectors(vectors: pa.ListArray) -> np.ndarray:
    """One row per vector, filled up with zeros to the greatest width."""
    widths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), widths.max()), np.int64)
    matrix[lengths_to_parent_indices(widths), spans(np.zeros_like(widths), widths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix
