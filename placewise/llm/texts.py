"""Utilities for size-bounded Arrow batches of text and vectorized word tokenization."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from placewise.functions.columns import quoted
from placewise.llm.arrays import iter_weighted_slices

BATCH_BYTES = 2 << 20
BATCH_ROWS = 1 << 14

_ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about `BATCH_BYTES`, unless the session already sets a limit.

    By default a batch holds up to 64 MiB, and the JVM and the Python worker each use several times
    that off-heap. Spark reads the limit at execution time, so it stays set for the session.
    """
    if spark.conf.get(_ARROW_MAX_BYTES_KEY, None) is None:
        # Spark ends a batch after the row that exceeds the limit, so leave headroom for that row.
        spark.conf.set(_ARROW_MAX_BYTES_KEY, BATCH_BYTES * 15 // 16)


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions, and apply `use_small_batches`.

    Null texts become empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    use_small_batches(docs.sparkSession)
    text = make_valid_utf8(col(quoted(text_col)).cast("string"))
    doc_id = col(quoted(id_col)).cast("long")
    return docs.select(doc_id.alias("doc_id"), coalesce(text, lit("")).alias("text"))


def text_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int = BATCH_ROWS
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `BATCH_BYTES` of `text` and at most `max_rows` rows.

    A text that exceeds the byte limit is yielded in its own batch.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for rows in iter_weighted_slices(
            np.maximum(sizes, -(-BATCH_BYTES // max_rows)), BATCH_BYTES
        ):
            yield batch[rows]
    # Workers are reused across tasks, so release the memory their allocators would otherwise hold.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from slices of `data` between consecutive offsets, without copying."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def as_bytes(values: pa.Array) -> np.ndarray:
    """Convert a string or binary array to a NumPy array of Python `bytes`."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(values)), np.uint64, len(values)
    )


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded words: text `i` contains `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Split texts on ASCII whitespace. The input must not contain nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    # Leading or trailing whitespace produces an empty token.
    is_empty = codes == pc.index(encoded.dictionary, "").as_py()
    n_empty_before = np.searchsorted(np.flatnonzero(is_empty), offsets)
    return TokenizedBatch(
        encoded.dictionary, codes[~is_empty], offsets - n_empty_before
    )
