"""A model-free encoder: names are similar if they share character trigrams."""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import md5
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from placewise.functions.columns import quoted
from placewise.functions.text import spelling
from placewise.operators.nearest import VECTOR_COL

_MAX_CHUNK_CHARS = 1 << 20


@dataclass(frozen=True)
class TrigramHashEncoder:
    """Hashes a name's character trigrams into `width` buckets and L2-normalises the counts.

    Case, accents and surrounding spaces are ignored. Vectors are sparse, so they are stored as a
    map from bucket to weight, about a fifteenth of the size of a dense array.

    Names are normalised in the JVM and counted on Arrow batches, where each distinct trigram is
    hashed once. Spark's higher-order functions would hash every occurrence and take five times as
    long.
    """

    width: int = 384

    @property
    def encoder_id(self) -> str:
        return f"spelling-{self.width}"

    def embed(self, df: DataFrame, column: str) -> DataFrame:
        width = self.width

        @arrow_udf("map<int,double>")
        def trigram_vector(texts: pa.Array) -> pa.Array:
            encoded = texts.dictionary_encode()
            vector_chunks = [
                _vectors(chunk, width)
                for chunk in _parts(encoded.dictionary.to_pylist())
            ]
            return pa.concat_arrays(vector_chunks).take(encoded.indices)

        return df.withColumn(VECTOR_COL, trigram_vector(spelling(quoted(column))))


def _parts(texts: list[str]) -> list[list[str]]:
    """Group consecutive texts into chunks to limit peak memory on batches of long texts."""
    chunk_ids = np.cumsum([len(text) for text in texts]) // _MAX_CHUNK_CHARS
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    return [texts[start:end] for start, end in pairwise(boundaries)]


def _vectors(texts: list[str], width: int) -> pa.MapArray:
    rows, trigrams = _extract_trigrams(texts)
    unique_trigrams, inverse = np.unique(trigrams, return_inverse=True)
    buckets = np.array(
        [_bucket(trigram, width) for trigram in unique_trigrams.tolist()], np.int64
    )[inverse]
    flat_indices, counts = np.unique(rows * width + buckets, return_counts=True)
    rows, buckets = np.divmod(flat_indices, width)
    weights = counts / np.sqrt(np.bincount(rows, counts**2))[rows]
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return pa.MapArray.from_arrays(
        offsets.astype(np.int32), buckets.astype(np.int32), weights
    )


def _extract_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and integer-packed bytes of each trigram in the space-padded ASCII texts.

    An empty text yields a single gram, its padding, which is encoded as -1.
    """
    padded_text = "".join(f" {text} " for text in texts)
    char_codes = np.frombuffer(f"{padded_text}  ".encode(), np.uint8).astype(np.int64)
    trigrams = char_codes[:-2] << 16 | char_codes[1:-1] << 8 | char_codes[2:]
    lengths = np.array([len(text) for text in texts], np.int64)
    rows = np.repeat(np.arange(len(lengths)), lengths + 2)
    remaining_chars = np.cumsum(lengths + 2)[rows] - np.arange(len(rows))
    is_trigram = remaining_chars >= 3
    empty_rows = np.flatnonzero(lengths == 0)
    return np.append(rows[is_trigram], empty_rows), np.append(
        trigrams[is_trigram], np.full(len(empty_rows), -1)
    )


def _bucket(trigram: int, width: int) -> int:
    """Return the trigram's hash bucket: the first eight hex digits of its MD5, modulo `width`."""
    digest = md5(
        b"  " if trigram < 0 else trigram.to_bytes(3), usedforsecurity=False
    ).hexdigest()
    return int(digest[:8], 16) % width


TRIGRAM_ENCODER = TrigramHashEncoder()
