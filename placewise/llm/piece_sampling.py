"""Encode texts as sampled SentencePiece segmentations and decode them losslessly."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    sha2,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from placewise.functions.columns import quoted
from placewise.llm.arrays import iter_weighted_slices
from placewise.llm.models import broadcast_model
from placewise.llm.piece_lattice import PieceModel
from placewise.llm.texts import select_id_and_text, text_batches

_BATCH_IDS = 1 << 19


def sample_pieces(
    docs: DataFrame,
    model_path: str,
    alpha: float = 0.5,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, a sampled segmentation as `ids`, and `text_sha256` for verifying decoding.

    The sample depends only on the text, its id, `seed` and `alpha`, so it is stable across task
    retries and repartitioning; pass the epoch as `seed` to resample. An `alpha` of 0 samples
    segmentations uniformly, and a large value picks the most likely one. Texts are not normalized,
    and out-of-vocabulary characters, including a literal `▁`, use byte fallback.

    A null text is treated as empty and produces no pieces, and long texts are not truncated.
    Duplicate rows get the same sample, a null id is a valid key, other columns are ignored, and
    empty input produces an empty result. No shuffle is required.
    """
    if not 0 <= alpha < math.inf:
        raise ValueError("alpha must be finite and not negative.")
    model_bc = broadcast_model(docs.sparkSession, PieceModel(model_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            ids = model_bc.value.sample(batch["text"], batch["key"].to_numpy(), alpha)
            yield batch.select(["doc_id", "text_sha256"]).add_column(1, "ids", ids)

    hash_cols = {"key": xxhash64(lit(seed), "doc_id"), "text_sha256": sha2("text", 256)}
    texts = select_id_and_text(docs, id_col, text_col).withColumns(hash_cols)
    return texts.mapInArrow(encode, "doc_id long, ids array<int>, text_sha256 string")


def decode_pieces(
    encoded_df: DataFrame, model_path: str, ids_col: str = "ids"
) -> DataFrame:
    """Decode each array of piece ids into a `text` column, replacing any existing one.

    A null array decodes to null. Null, control and unknown pieces produce no output, byte pieces
    that are invalid UTF-8 become U+FFFD, and an out-of-vocabulary id fails the query.
    """
    model_bc = broadcast_model(encoded_df.sparkSession, PieceModel(model_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch[ids_col].value_lengths().fill_null(0).to_numpy()
            for rows in iter_weighted_slices(lengths, _BATCH_IDS):
                yield batch[rows].append_column(
                    "text", model_bc.value.decode(batch[ids_col][rows])
                )

    encoded_df = encoded_df.drop("text")
    schema = StructType([*encoded_df.schema, StructField("text", BinaryType())])
    text = when(isnotnull(quoted(ids_col)), make_valid_utf8(col("text").cast("string")))
    return encoded_df.mapInArrow(decode, schema).withColumn("text", text)
