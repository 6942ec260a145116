"""Pack tokenized documents into fixed-length sequences, splitting only documents that do not fit.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers, the format that
training code memory-maps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    lit,
    struct,
    when,
)

from placewise.functions.columns import quoted
from placewise.llm.arrays import lengths_to_parent_indices, spans
from placewise.llm.best_fit import Placement, best_fit_decreasing
from placewise.llm.encoding import CachedTokenizer
from placewise.llm.models import broadcast_model
from placewise.llm.texts import to_binary_array, select_id_and_text, text_batches
from placewise.operators.ordinals import with_ordinal
from placewise.storage.scratch import materialize_to_table


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split it into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids`. The vocabulary must not contain tokens that cross a word boundary.

    A null or empty text produces one piece containing only `eos_id`. Duplicate rows and null ids
    are kept, other columns are ignored, and empty input produces no pieces.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    tokenizer_bc = broadcast_model(docs.sparkSession, CachedTokenizer(tokenizer_path))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            ids, offsets = tokenizer_bc.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            n_pieces = -(-np.diff(offsets) // capacity)
            row_idx = lengths_to_parent_indices(n_pieces)
            piece_idx = spans(np.zeros_like(n_pieces), n_pieces)
            piece_offsets = np.append(offsets[row_idx] + piece_idx * capacity, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(ids, piece_offsets),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_id_and_text(docs, id_col, text_col).mapInArrow(
        tokenize_batches, schema
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset` using best-fit decreasing bin packing.

    `pieces` must have `doc_id`, `piece` and `length`. Packing is global rather than per partition:
    only the length histogram is collected to the driver, and a range-partitioned sort maps each
    piece to its item in the resulting plan. Ties in length are broken by `doc_id`, then `piece`.

    Duplicate rows are placed separately. Other columns are kept, but existing `sequence_id` and
    `offset` columns are replaced. Raises `ValueError` if a length is null or not in [1, `capacity`].
    """
    pieces = materialize_to_table(pieces.drop("sequence_id", "offset"))
    length = col("length").cast("long")
    histogram = dict(
        pieces.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}."
        )
    placements = [
        placement._asdict() for placement in best_fit_decreasing(histogram, capacity)
    ]
    schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    plan_df = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist(placements, schema)
    )

    row_struct = struct(*map(quoted, pieces.columns)).alias("row")
    sort_keys = [desc("length"), "row.doc_id", "row.piece"]
    items_df = with_ordinal(
        pieces.select(row_struct, length.alias("length")), sort_keys, "item"
    )
    item_idx = col("item") - col("first_item")
    return (
        items_df.join(broadcast(plan_df), "length")
        .filter((item_idx >= 0) & (item_idx < col("n_items")))
        .select(
            "row.*",
            (col("first_bin") + call_function("div", item_idx, "per_bin")).alias(
                "sequence_id"
            ),
            (col("first_offset") + item_idx % col("per_bin") * col("length")).alias(
                "offset"
            ),
        )
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize and pack documents, returning each piece's placement and a checksum of its ids."""
    pieces = tokenize_and_split(docs, tokenizer_path, capacity, eos_id)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded `ids` and its pieces' `doc_ids` and `offsets`."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
