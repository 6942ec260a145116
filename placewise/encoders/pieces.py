"""An encoder backed by a table of word piece embeddings."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    pmod,
    regexp_extract_all,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from placewise.functions.arrays import is_valid_vector
from placewise.functions.columns import quoted
from placewise.functions.text import fold_key
from placewise.operators.lookup import lookup_join
from placewise.operators.matrices import to_list_array, to_matrix, normalize_rows
from placewise.operators.nearest import VECTOR_COL, can_broadcast
from placewise.session import TILE_ROWS, get_size_limit
from placewise.storage.scratch import materialize

_WORD_PATTERN = "[a-z0-9]+"


class WordPieceEncoder:
    """Tokenizes normalised names by greedy longest match and sums the word piece embeddings.

    `model_df` has one row per `piece` with its `weights`; invalid rows are dropped. A model that
    fits in a task is broadcast. A larger one is joined to hash-partitioned blocks of names, so that
    each task receives only the pieces that occur in its block.
    """

    def __init__(self, model_df: DataFrame, width: int = 384) -> None:
        self.width = width
        is_valid = col("piece").rlike(rf"^{_WORD_PATTERN}\z") & is_valid_vector(
            "weights", width
        )
        self._pieces = model_df.filter(is_valid).select(
            "piece", col("weights").alias(VECTOR_COL)
        )
        digest, max_piece_length = self._pieces.agg(
            F.hex(bit_xor(xxhash64("piece", VECTOR_COL))), F.max(F.length("piece"))
        ).first()
        self.encoder_id = f"pieces-{width}-{(digest or 'empty').lower()}"
        self._longest = max_piece_length or 1
        self._shared = None
        if can_broadcast(self._pieces, width):
            self._shared = model_df.sparkSession.sparkContext.broadcast(
                self._pieces.toArrow()
            )

    def embed(self, df: DataFrame, column: str) -> DataFrame:
        return self.infer(df, column).drop("n_pieces")

    def infer(self, df: DataFrame, column: str) -> DataFrame:
        """Add `n_pieces` and the unit `vector`, which is null if no pieces match or they sum to 0."""
        schema = StructType(
            [StructField(field.name, field.dataType) for field in df.schema]
        )
        schema.add("n_pieces", IntegerType()).add(VECTOR_COL, ArrayType(DoubleType()))
        texts_df = df.withColumn("_text", fold_key(quoted(column)))
        if self._shared is None:
            return self._infer_by_blocks(materialize(texts_df), schema)

        broadcast_pieces, width = self._shared, self.width

        def infer_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = _WordPieceModel(broadcast_pieces.value, width)
            return map(model.infer, batches)

        return texts_df.mapInArrow(infer_partition, schema)

    def _infer_by_blocks(self, texts_df: DataFrame, schema: StructType) -> DataFrame:
        total_chars = texts_df.agg(F.sum(F.length("_text"))).first()[0] or 1
        num_blocks = math.ceil(
            total_chars / get_size_limit(texts_df.sparkSession, TILE_ROWS)
        )
        texts_df = texts_df.withColumn("_block", pmod(xxhash64("_text"), num_blocks))
        ngrams = (
            regexp_extract_all("_text", lit(f"(?=([a-z0-9]{{{length}}}))"))
            for length in range(1, self._longest + 1)
        )
        candidates_df = texts_df.select("_block", explode(concat(*ngrams))).toDF(
            "_block", "piece"
        )
        pieces_df = lookup_join(
            materialize(candidates_df.distinct()), self._pieces, "piece"
        )
        width = self.width

        def infer_block(rows: pa.Table, pieces: pa.Table) -> pa.Table:
            return _WordPieceModel(pieces, width).infer(rows.drop_columns("_block"))

        pieces_by_block = pieces_df.filter(isnotnull(VECTOR_COL)).groupBy("_block")
        return (
            texts_df.groupBy("_block")
            .cogroup(pieces_by_block)
            .applyInArrow(infer_block, schema)
        )


class _WordPieceModel:
    """In-memory word piece vocabulary and embeddings for a single task."""

    def __init__(self, pieces: pa.Table, width: int) -> None:
        pieces = pieces.sort_by("piece")
        self._weights = to_matrix(pieces[VECTOR_COL], width)
        self._numbers = {
            piece: index for index, piece in enumerate(pieces["piece"].to_pylist())
        }
        self._longest = max(map(len, self._numbers), default=0)

    def infer(self, batch: pa.RecordBatch | pa.Table) -> pa.RecordBatch | pa.Table:
        sums = np.zeros((len(batch), self._weights.shape[1]))
        num_pieces = np.zeros(len(batch), np.int32)
        for row, text in enumerate(batch["_text"].to_pylist()):
            counts = Counter(self._cut(text or ""))
            piece_ids = sorted(counts)
            sums[row] = (
                np.array([counts[i] for i in piece_ids], float)
                @ self._weights[piece_ids]
            )
            num_pieces[row] = counts.total()
        vectors = to_list_array(normalize_rows(sums), is_null=~sums.any(axis=1))
        batch = batch.drop_columns("_text").append_column(
            "n_pieces", pa.array(num_pieces)
        )
        return batch.append_column(VECTOR_COL, vectors)

    def _cut(self, text: str) -> Iterator[int]:
        for word in re.findall(_WORD_PATTERN, text):
            start = 0
            while start < len(word):
                end = min(len(word), start + self._longest)
                while end > start and word[start:end] not in self._numbers:
                    end -= 1
                if end > start:
                    yield self._numbers[word[start:end]]
                start = max(end, start + 1)
