"""An exact Jaccard self-join of word shingles, using size-banded tiles and bitmap signatures.

Similar sets must have similar sizes, so each candidate group (a family from `shingle_census`) is
partitioned into size bands, and large bands into blocks. A tile is a pair of blocks. Within a tile,
each set is hashed into a bitmap. Every bit in which two bitmaps differ implies a shingle in only
one of the sets, which gives an upper bound on their overlap (Sandes et al., 2020). Pairs that pass
this filter are verified by intersecting sorted arrays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from placewise.llm.arrays import lengths_to_offsets, lengths_to_parent_indices, spans
from placewise.llm.links import Links, SimilarityJoin, deduplicate_by_fingerprint
from placewise.llm.shingle_census import ShingleCounter, to_holder_id
from placewise.llm.shingles import ShingleSets, build_shingle_sets
from placewise.llm.texts import (
    to_binary_array,
    flat_bytes,
    select_id_and_text,
    text_batches,
)
from placewise.operators.lookup import lookup_join, lookup_joins
from placewise.session import task_count
from placewise.storage.scratch import materialize_to_table

SHINGLE_WORDS = 5
MIN_JACCARD = 0.75

_BLOCK_SHINGLES = 1 << 20
_MIN_BLOCK_ROWS = 64
_BAND_KEYS = ["label", "band"]


@dataclass(frozen=True)
class JaccardJoin(SimilarityJoin):
    """The result of a Jaccard self-join. `seats` has one row per set and band it is compared in."""

    seats: DataFrame

    def components(self) -> DataFrame:
        """Return `groups` without `n_links`, in linear time even for huge near-duplicate clusters.

        The sets in a large band are first compared with just one small block, which connects most
        of each such cluster. Links within a component are redundant, so large components then get
        dedicated blocks that are compared only with sets outside the component.
        """
        assignments = materialize_to_table(self.seats)
        n_blocks = col("blocks")
        n_small_blocks = when(n_blocks > 1, ceil(col("sets") / _MIN_BLOCK_ROWS))
        partitioned = assignments.withColumn(
            "blocks", greatest(n_blocks, n_small_blocks)
        )
        partitioned = partitioned.withColumn("block", _hash_to_block(n_blocks))
        n_skipped = when(col("block") > 0, n_blocks - 1).otherwise(0)
        link_stats = self._tallies(
            _tiles(partitioned, skip_from=lit(1), skipped=n_skipped)
        )
        if not (multi_block := assignments.filter(n_blocks > 1)).isEmpty():
            remaining_tiles = _build_unresolved_tiles(
                multi_block, materialize_to_table(self._components_of(link_stats))
            )
            link_stats = link_stats.union(self._tallies(remaining_tiles))
        return self._groups_of(link_stats).drop("n_links")


def jaccard_join(
    docs: DataFrame,
    threshold: float = MIN_JACCARD,
    width: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_rows: int = 1024,
    text_bytes: int | None = None,
) -> JaccardJoin:
    """Link texts whose `width`-word shingle sets have a Jaccard similarity of at least `threshold`.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than `width`
    words has one shingle. Shingles are compared by 64-bit hash. The threshold is checked in integer
    arithmetic, so pairs exactly at the threshold match. Result rows include `id` and `n_shingles`.

    The last two parameters only affect task sizing. `block_rows` is the maximum number of sets per
    block. Passing `text_bytes`, the approximate total text size, skips the scan that measures it.

    Null or blank texts have no shingles and match nothing, and long texts are not truncated.
    Duplicate rows are preserved in the result but count as a single match. A row with a null id is
    linked like any other but never supplies a component id. Other columns are ignored, and empty
    input gives an empty result.
    """
    if not (0 < threshold <= 1 and width >= 1):
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle needs a word."
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "holder", to_holder_id("doc_id")
    )
    counter = ShingleCounter(texts, width, text_bytes)
    distinct_sets = materialize_to_table(
        deduplicate_by_fingerprint(counter.documents(), "n_shingles")
    )
    bands_by_set = _assign_bands(
        counter.families(distinct_sets, ratio), ratio, block_rows
    )
    sets = _with_shingles(
        lookup_join(texts, bands_by_set, "holder").filter(isnotnull("seats")), width
    )
    assignments = sets.select(
        "*", col("seats.label").alias("labels"), inline("seats")
    ).drop("seats")
    tiles = _tiles(
        assignments.withColumn("block", _hash_to_block(col("blocks"))), lit(0), lit(0)
    )
    return JaccardJoin(
        counter.documents(),
        distinct_sets,
        tiles,
        partial(_find_tile_links, ratio),
        assignments,
    )


def _hash_to_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("fingerprint"), n_blocks)


def _tiles(seats: DataFrame, skip_from: Column, skipped: Column) -> GroupedData:
    """Pair each `block` with every block in its band, except `skipped` blocks from `skip_from` on."""
    n_partners = col("blocks") - skipped
    partner_index = col("partner")
    partner_block = when(partner_index < skip_from, partner_index).otherwise(
        partner_index + skipped
    )
    return (
        seats.filter(n_partners > 0)
        .withColumn("partner", explode(sequence(lit(0).cast("long"), n_partners - 1)))
        .withColumns(
            {
                "left": least("block", partner_block),
                "right": greatest("block", partner_block),
            }
        )
        .groupBy(*_BAND_KEYS, "left", "right")
    )


def _build_unresolved_tiles(seats: DataFrame, components: DataFrame) -> GroupedData:
    """Build tiles for all pairs in a band, except those within the same large component.

    A component is large if it fills at least half a block. Each gets `own` dedicated blocks
    starting at index `first`. All other sets go in the band's first `open` blocks.
    """
    with_components = seats.join(components, "fingerprint", "left")
    component = col("component")
    band_window = Window.partitionBy(*_BAND_KEYS)
    n_blocks = col("own")
    is_large = 2 * col("count") * col("blocks") >= col("sets")
    block_ranges = materialize_to_table(
        with_components.groupBy(*_BAND_KEYS, "sets", "blocks", component)
        .count()
        .groupBy(*_BAND_KEYS, when(is_large, component).alias("component"))
        .agg(ceil(F.sum("count") * F.max("blocks") / F.max("sets")).alias("own"))
        .withColumn(
            "first",
            F.sum(n_blocks).over(band_window.orderBy(component.asc_nulls_first()))
            - n_blocks,
        )
    )
    bands = block_ranges.groupBy(*_BAND_KEYS).agg(
        F.sum(n_blocks).alias("blocks"),
        F.sum(when(isnull(component), n_blocks)).alias("open"),
    )
    component_ranges = block_ranges.filter(isnotnull(component))
    lookups = [
        (materialize_to_table(bands), _BAND_KEYS),
        (component_ranges, [*_BAND_KEYS, "component"]),
    ]
    block = coalesce(
        col("first") + _hash_to_block(n_blocks), _hash_to_block(col("open"))
    )
    partitioned = lookup_joins(with_components.drop("blocks"), lookups).withColumn(
        "block", block
    )
    return _tiles(
        partitioned, skip_from=zeroifnull("first"), skipped=zeroifnull(n_blocks)
    )


def _band(size: Column) -> Column:
    """Return the size band, which is the bit length of `size`."""
    return length(F.bin(size))


def _assign_bands(
    candidate_groups: DataFrame, ratio: Fraction, block_rows: int
) -> DataFrame:
    """Return each set with candidate matches and its bands, as an array column `seats`.

    Each element holds `label`, `band` and that band's counts of `sets` and `blocks`. A pair is
    compared in the band of its larger set, so a set is also replicated to the bands just above its
    own. Blocks shrink below `block_rows` if a tile would exceed one task's share of the work.
    """
    size = col("n_shingles")
    max_match_size = call_function(
        "div", size * ratio.denominator, lit(ratio.numerator)
    )
    candidate_band = explode(sequence(_band(size), _band(max_match_size)))
    exploded = materialize_to_table(candidate_groups.withColumn("band", candidate_band))
    bands = materialize_to_table(
        exploded.groupBy(*_BAND_KEYS)
        .agg(
            count("*").alias("sets"),
            F.sum(size).alias("total"),
            F.max(size).alias("largest"),
        )
        .filter((col("sets") > 1) & (_band(col("largest")) == col("band")))
    )
    n_pairs = bands.agg(F.sum(F.pow("sets", 2))).first()[0] or 0
    rows_per_block = min(
        block_rows,
        max(_MIN_BLOCK_ROWS, math.sqrt(n_pairs / task_count(bands.sparkSession))),
    )
    blocks_needed = greatest(
        col("sets") / rows_per_block, col("total") / _BLOCK_SHINGLES
    )
    return materialize_to_table(
        lookup_join(
            exploded,
            bands.select(*_BAND_KEYS, "sets", ceil(blocks_needed).alias("blocks")),
            *_BAND_KEYS,
        )
        .filter(isnotnull("blocks"))
        .groupBy("holder", "fingerprint", "id", "copies")
        .agg(
            sort_array(collect_list(struct(*_BAND_KEYS, "sets", "blocks"))).alias(
                "seats"
            )
        )
    )


def _with_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Replace `text` with `shingles`, keeping one row whose shingles match each `fingerprint`."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            sets = build_shingle_sets(batch["text"], width)
            batch = batch.drop_columns("text").append_column(
                "shingles", to_binary_array(*sets)
            )
            yield batch.filter(pc.equal(batch["fingerprint"], sets.fingerprints()))

    texts = texts.drop("doc_id", "holder")
    schema = StructType(
        [*texts.drop("text").schema, StructField("shingles", BinaryType())]
    )
    return texts.mapInArrow(shingle_batches, schema).dropDuplicates(["fingerprint"])


def _find_tile_links(ratio: Fraction, tile: pa.Table) -> Iterator[Links]:
    label, band, left, right = (
        tile[key][0].as_py() for key in ("label", "band", "left", "right")
    )
    data, offsets = flat_bytes(tile["shingles"].combine_chunks())
    full_sets = ShingleSets(data.view(np.uint64), offsets // 8)
    sizes = full_sets.sizes
    deltas = _diff_from_majority(full_sets)
    delta_sizes = deltas.sizes
    bitmaps = _build_bitmaps(deltas, max(64, 2 << band))
    lower_labels = _filter_labels_below(tile["labels"].combine_chunks(), label)
    in_band = sizes >= 1 << band - 1
    has_lower_label = lower_labels.sizes > 0
    block = tile["block"].to_numpy()
    right_rows = np.flatnonzero(block == right)
    max_diff_ratio = (1 - ratio) / (1 + ratio)

    for a in np.flatnonzero(block == left):
        b = right_rows[right_rows > a] if left == right else right_rows
        # Express the Jaccard threshold as a maximum size for the symmetric difference.
        max_diff = (
            (sizes[a] + sizes) * max_diff_ratio.numerator // max_diff_ratio.denominator
        )
        b = b[(in_band[a] | in_band[b]) & (abs(sizes[a] - sizes[b]) <= max_diff[b])]
        b = b[
            np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum(axis=1, dtype=int)
            <= max_diff[b]
        ]
        if has_lower_label[a]:
            # Avoid duplicates: emit a pair only in its shared candidate group with the lowest label.
            b = b[_intersection_sizes(lower_labels, a, b) == 0]
        if len(b):
            diff_sizes = (
                delta_sizes[a] + delta_sizes[b] - 2 * _intersection_sizes(deltas, a, b)
            )
            b, diff_sizes = (
                b[diff_sizes <= max_diff[b]],
                diff_sizes[diff_sizes <= max_diff[b]],
            )
            total = sizes[a] + sizes[b]
            yield np.full_like(b, a), b, (total - diff_sizes) / (total + diff_sizes)


def _diff_from_majority(sets: ShingleSets) -> ShingleSets:
    """Replace each set with its symmetric difference from the shingles found in most of the sets.

    This preserves pairwise symmetric differences while making near-duplicate sets much smaller.
    """
    n_sets = len(sets.sizes)
    vocabulary, codes, doc_freqs = np.unique(
        sets.hashes, return_inverse=True, return_counts=True
    )
    row_starts = np.arange(n_sets + 1) * len(vocabulary)
    member_keys = row_starts[lengths_to_parent_indices(sets.sizes)] + codes
    majority_keys = (
        row_starts[:-1, None] + np.flatnonzero(2 * doc_freqs > n_sets)
    ).ravel()
    diff_keys = np.setxor1d(member_keys, majority_keys, assume_unique=True)
    return ShingleSets(
        vocabulary[diff_keys % len(vocabulary)], diff_keys.searchsorted(row_starts)
    )


def _build_bitmaps(sets: ShingleSets, n_bits: int) -> np.ndarray:
    is_set = np.zeros((len(sets.sizes), n_bits), bool)
    is_set[lengths_to_parent_indices(sets.sizes), sets.hashes % np.uint64(n_bits)] = (
        True
    )
    return np.packbits(is_set, axis=1).view(np.uint64)


def _filter_labels_below(labels: pa.ListArray, label: int) -> ShingleSets:
    values = labels.flatten().to_numpy()
    is_below = values < label
    return ShingleSets(
        values[is_below],
        lengths_to_offsets(is_below)[lengths_to_offsets(labels.value_lengths())],
    )


def _intersection_sizes(sets: ShingleSets, one: int, others: np.ndarray) -> np.ndarray:
    """Return the intersection size of the sorted set at index `one` with each set in `others`."""
    reference = sets.hashes[sets.offsets[one] : sets.offsets[one + 1]]
    if not len(reference):
        return np.zeros_like(others)
    lengths = sets.offsets[others + 1] - sets.offsets[others]
    probes = sets.hashes[spans(sets.offsets[others], lengths)]
    is_shared = reference.take(reference.searchsorted(probes), mode="clip") == probes
    return np.diff(lengths_to_offsets(is_shared)[lengths_to_offsets(lengths)])
