"""Group documents into small candidate blocks such that any two similar documents share a block.

A global shingle count labels each shared shingle with the minimum id among its holders, the
documents that contain it. Two similar sets have at least `overlap` shingles in common. If each
drops labels that together cover fewer than half that many of its shared shingles, a common shingle
remains on both sides, and so does a common label. A document with too few shared shingles therefore
joins no block, and any other joins only the blocks of its highest-weight labels, usually just one
for a near-duplicate. No similar pair is missed.

Shingles are shuffled as packed arrays, one per hash range. A large table needs so many ranges that
each array would hold a single shingle, so it is shuffled in several stages, each of which splits
its input into a bounded number of finer ranges.

Hash collisions only make shingles look shared, which adds candidates but never removes one.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, lit, octet_length, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from placewise.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_runs,
    spans,
)
from placewise.llm.shingles import ShingleSets, build_shingle_sets
from placewise.llm.texts import BATCH_ROWS, to_binary_array, flat_bytes, text_batches
from placewise.session import task_count
from placewise.storage.scratch import materialize_to_table

# The hash space is split into ranges, each holding the shingles of about this much text.
_RANGE_BYTES = 8 << 20
_MIN_RANGES = 128
_FAN_OUT = 4096
_MAX_TASKS = 200_000

# To avoid hot keys, each stage collapses longer holder lists into a single holder group (`crowd`).
_MAX_LISTED_HOLDERS = 4

_ROW_BITS = (BATCH_ROWS - 1).bit_length()
_SIGN_BIT = -(1 << 63)

# A single pass over the texts emits three row types, each of which populates only its own columns.
_DOCUMENT_FIELDS = {
    "id": pa.int64(),
    "fingerprint": pa.binary(),
    "n_shingles": pa.int64(),
}
_HOLDER_GROUP_FIELDS = {
    "crowd": pa.int64(),
    "batch": pa.int64(),
    "members": pa.binary(),
}
_POSTINGS_FIELDS = {"shingles": pa.binary(), "holders": pa.binary()}
_COUNT_FIELDS = {"holder": pa.int64(), "label": pa.int64(), "weight": pa.int64()}
_SHUFFLE_SCHEMA = pa.schema(
    {"address": pa.int32()} | _DOCUMENT_FIELDS | _HOLDER_GROUP_FIELDS | _POSTINGS_FIELDS
)
_COUNTS_SCHEMA = pa.schema(_DOCUMENT_FIELDS | _HOLDER_GROUP_FIELDS | _COUNT_FIELDS)


def to_holder_id(doc_id: str) -> Column:
    """Hash a document id to a holder id. It is negative, so it sorts before any holder group id."""
    return xxhash64(doc_id).bitwiseOR(lit(_SIGN_BIT))


class ShuffleStage(NamedTuple):
    """One shuffle: the hash space is split into `ranges`, each salted across `lanes` keys."""

    ranges: int
    lanes: int

    @property
    def addresses(self) -> int:
        return self.ranges * self.lanes


def plan_shuffle_stages(text_bytes: int) -> list[ShuffleStage]:
    """Plan the shuffle stages for `text_bytes` of text: one up to 32 GiB, two up to 128 TiB, etc.

    Every shuffle key (`address`) gets about the same load. After the last stage, each key holds one
    complete hash range.
    """
    num_keys = max(_MIN_RANGES, text_bytes // _RANGE_BYTES)
    stages = [ShuffleStage(num_keys, 1)]
    while stages[0].ranges > _FAN_OUT:
        num_ranges = -(-stages[0].ranges // _FAN_OUT)
        stages.insert(0, ShuffleStage(num_ranges, -(-num_keys // num_ranges)))
    return stages


class ShingleCounter:
    """Counts each text's shingles per label by shuffling packed arrays."""

    def __init__(
        self, texts: DataFrame, width: int, text_bytes: int | None = None
    ) -> None:
        """`texts` needs `doc_id`, `holder` and `text` columns. `text_bytes` is computed if omitted."""
        if text_bytes is None:
            text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        self._hops = first_stage, *later_stages = plan_shuffle_stages(text_bytes)
        num_partitions = max(
            task_count(texts.sparkSession), min(text_bytes // _RANGE_BYTES, _MAX_TASKS)
        )

        def build_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in text_batches(batches):
                yield from _emit_postings(
                    batch, build_shingle_sets(batch["text"], width), first_stage
                )

        def group_by_address(posted: DataFrame) -> GroupedData:
            return posted.repartitionById(num_partitions, "address").groupBy("address")

        def apply_stage(posted: DataFrame, stage: ShuffleStage) -> DataFrame:
            return group_by_address(posted).applyInArrow(
                lambda table: _repartition_postings(table, stage), posted.schema
            )

        postings = reduce(
            apply_stage,
            later_stages,
            texts.mapInArrow(build_postings, from_arrow_schema(_SHUFFLE_SCHEMA)),
        )
        counts = group_by_address(postings).applyInArrow(
            _count_range, from_arrow_schema(_COUNTS_SCHEMA)
        )
        self._counted = materialize_to_table(counts)

    def documents(self) -> DataFrame:
        """Return the `id`, `fingerprint` and `n_shingles` of every text."""
        return self._counted.where(isnotnull("n_shingles")).select(*_DOCUMENT_FIELDS)

    def families(self, distinct_docs: DataFrame, threshold: Fraction) -> DataFrame:
        """Expand the deduplicated `documents` to one row per retained `label` (blocking key)."""
        doc_window = Window.partitionBy("holder", "fingerprint")
        total_weight = F.sum("weight").over(doc_window)
        running_weight = F.sum("weight").over(doc_window.orderBy("weight", "label"))
        overlap = col("n_shingles") * threshold.numerator
        is_retained = (
            least(total_weight, 2 * running_weight) * threshold.denominator >= overlap
        )
        return (
            distinct_docs.withColumn("holder", to_holder_id("id"))
            .join(self._weights(), "holder")
            .withColumn("is_kept", is_retained)
            .where("is_kept")
            .drop("is_kept", "weight")
        )

    def _weights(self) -> DataFrame:
        """Return each document's `weight` per `label`. Holder groups nest one level per stage."""
        holder_groups = self._counted.where(isnotnull("crowd")).select(
            *_HOLDER_GROUP_FIELDS
        )
        counts_by_level = [
            self._counted.where(isnotnull("weight")).select(*_COUNT_FIELDS)
        ]
        for _ in self._hops:
            group_counts = (
                counts_by_level[-1]
                .where("holder >= 0")
                .groupBy("holder", "label")
                .sum("weight")
            )
            counts_by_level.append(
                holder_groups.join(
                    group_counts.toDF("crowd", "label", "weight"), "crowd"
                )
                .groupBy("batch")
                .applyInArrow(
                    _expand_group_counts, from_arrow_schema(pa.schema(_COUNT_FIELDS))
                )
            )
        doc_counts = reduce(DataFrame.union, counts_by_level).where("holder < 0")
        return doc_counts.groupBy("holder", "label").agg(
            F.sum("weight").alias("weight")
        )


def _emit_postings(
    batch: pa.RecordBatch, sets: ShingleSets, stage: ShuffleStage
) -> Iterator[pa.RecordBatch]:
    holder_ids = batch["holder"].to_numpy()
    fingerprints = sets.fingerprints()
    doc_columns = {
        "id": batch["doc_id"],
        "fingerprint": fingerprints,
        "n_shingles": sets.sizes,
    }
    yield _rows(_SHUFFLE_SCHEMA, address=holder_ids % stage.addresses, **doc_columns)

    # Among identical sets, only the one with the lowest id can be a representative and needs labels.
    id_order = pc.sort_indices(batch["doc_id"]).to_numpy()
    has_min_id = np.zeros(len(batch), bool)
    has_min_id[
        id_order[pc.index_in(fingerprints, fingerprints.take(id_order)).to_numpy()]
    ] = True

    # Pack the row index into the low bits so that a single sort groups the holders by shingle.
    packed_keys = sets.hashes >> _ROW_BITS << _ROW_BITS | lengths_to_parent_indices(
        sets.sizes
    ).view(np.uint64)
    packed_keys = np.sort(packed_keys[np.repeat(has_min_id, sets.sizes)])
    yield from _route_postings(
        packed_keys >> _ROW_BITS,
        holder_ids[packed_keys.view(np.int64) & (1 << _ROW_BITS) - 1],
        stage,
    )


def _repartition_postings(posted: pa.Table, stage: ShuffleStage) -> pa.Table:
    """Split one shuffle key's shingles into the finer ranges of `stage`; pass other rows through."""
    shingles, holders = _unpack_postings(posted, np.uint64)
    order = np.argsort(shingles)
    passthrough = (
        posted.filter(posted["shingles"].is_null()).cast(_SHUFFLE_SCHEMA).to_batches()
    )
    return pa.Table.from_batches(
        [*_route_postings(shingles[order], holders[order], stage), *passthrough]
    )


def _route_postings(
    shingles: np.ndarray, holders: np.ndarray, stage: ShuffleStage
) -> Iterator[pa.RecordBatch]:
    """Assign shuffle keys to sorted shingles and their holders. Deterministic across task retries."""
    batch_id = int((shingles ^ holders.view(np.uint64)).sum() >> 1)
    starts, counts = find_runs(shingles)
    starts, counts = (
        column[counts > _MAX_LISTED_HOLDERS] for column in (starts, counts)
    )
    members = holders[spans(starts, counts)]
    offsets = lengths_to_offsets(counts)[:-1]
    min_holders = np.minimum.reduceat(members, offsets)
    group_ids = (
        np.add.reduceat(splitmix64(members.view(np.uint64)), offsets) >> 1
    ).view(np.int64)
    # The minimum holder is still emitted as a candidate label. The group id replaces the others.
    is_emitted = np.ones(len(holders), bool)
    is_emitted[spans(starts + 2, counts - 2)] = False
    holders[starts], holders[starts + 1] = min_holders, group_ids

    _, unique_indices = np.unique(group_ids, return_index=True)
    group_members = members[spans(offsets[unique_indices], counts[unique_indices])]
    is_non_min = group_members != np.repeat(
        min_holders[unique_indices], counts[unique_indices]
    )
    yield _rows(
        _SHUFFLE_SCHEMA,
        address=group_ids[unique_indices] % stage.addresses,
        crowd=group_ids[unique_indices],
        batch=np.full(len(unique_indices), batch_id),
        members=to_binary_array(
            group_members[is_non_min],
            lengths_to_offsets(is_non_min)[lengths_to_offsets(counts[unique_indices])],
        ),
    )

    # A shingle's upper 32 bits select its range. After the last stage, its lower 32 identify it.
    shingles = shingles[is_emitted]
    range_ids = ((shingles >> 32 - _ROW_BITS) * np.uint64(stage.ranges) >> 32).view(
        np.int64
    )
    offsets, counts = find_runs(range_ids)
    payload = shingles.astype(np.uint32) if stage.lanes == 1 else shingles
    yield _rows(
        _SHUFFLE_SCHEMA,
        address=range_ids[offsets] * stage.lanes + batch_id % stage.lanes,
        shingles=to_binary_array(payload, lengths_to_offsets(counts)),
        holders=to_binary_array(holders[is_emitted], lengths_to_offsets(counts)),
    )


def _unpack_postings(
    posted: pa.Table, shingle_dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    columns = (posted[name].drop_null().combine_chunks() for name in _POSTINGS_FIELDS)
    shingles, holders = (flat_bytes(column)[0] for column in columns)
    return shingles.view(shingle_dtype), holders.view(np.int64)


def _count_range(posted: pa.Table) -> pa.Table:
    """Count one hash range's shared shingles by holder and label; pass other rows through."""
    shingles, holders = _unpack_postings(posted, np.uint32)
    packed_keys = np.sort(
        shingles.astype(np.uint64) << 32 | np.arange(len(shingles), dtype=np.uint64)
    )
    starts, counts = find_runs(packed_keys >> 32)
    starts = starts[counts > 1]
    counts = counts[counts > 1]
    holders = holders[packed_keys[spans(starts, counts)].astype(np.uint32)]
    labels = np.repeat(
        np.minimum.reduceat(holders, lengths_to_offsets(counts)[:-1]), counts
    )

    count_rows = _rows(
        _COUNTS_SCHEMA, **_sum_weights(holders, labels, np.ones_like(labels))
    )
    passthrough = posted.select([*_DOCUMENT_FIELDS, *_HOLDER_GROUP_FIELDS]).filter(
        posted["shingles"].is_null()
    )
    passthrough_columns = {
        name: passthrough[name].combine_chunks() for name in passthrough.column_names
    }
    return pa.Table.from_batches(
        [count_rows, _rows(_COUNTS_SCHEMA, **passthrough_columns)]
    )


def _expand_group_counts(crowds: pa.Table) -> pa.Table:
    """Propagate the counts of one batch's holder groups to each of their members."""
    member_bytes, offsets = flat_bytes(crowds["members"].combine_chunks())
    group_sizes = np.diff(offsets) // 8
    labels, weights = (
        np.repeat(crowds[name].to_numpy(), group_sizes) for name in ("label", "weight")
    )
    return pa.table(_sum_weights(member_bytes.view(np.int64), labels, weights))


def _sum_weights(
    holders: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> dict[str, np.ndarray]:
    order = np.lexsort((labels, holders))
    holders, labels = holders[order], labels[order]
    run_starts, _ = find_runs(holders, labels)
    totals = np.add.reduceat(weights[order], run_starts)
    return {
        "holder": holders[run_starts],
        "label": labels[run_starts],
        "weight": totals,
    }


def _rows(schema: pa.Schema, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build a record batch from `columns`, filling the schema's remaining fields with nulls."""
    num_rows = len(next(iter(columns.values())))
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)
