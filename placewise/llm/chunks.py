"""Split texts at word boundaries that no token crosses, so frequent words are tokenized only once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placewise.llm.texts import (
    TokenizedBatch,
    as_bytes,
    to_binary_array,
    flat_bytes,
    hash_strings,
)

_SPACE, _NEWLINE, _STOP, _COMMA = b" \n.,"
_CACHE_BYTES = 32 << 20


def split_chunks(texts: pa.Array) -> TokenizedBatch:
    """Split texts into words with their leading whitespace. Concatenating them restores the text.

    Splits occur before a space adjacent to a visible ASCII character, before a newline that follows
    such a character, and between a lowercase letter and a period or comma. Other characters may be
    whitespace themselves, so they never trigger a split.
    """
    data, offsets = flat_bytes(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space = data == _SPACE
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_space[1:] | (data[1:] == _NEWLINE))
    is_lowercase = (data >= ord("a")) & (data <= ord("z"))
    is_punctuation = (data == _STOP) | (data == _COMMA)
    is_boundary[1:-1] |= is_lowercase[:-1] & is_punctuation[1:]
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    return split_at_boundaries(data, offsets, is_boundary)


def split_at_boundaries(
    data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> TokenizedBatch:
    """Split `data` before each flagged byte. Also flags the text `offsets` in `is_boundary`, in place."""
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = to_binary_array(data, boundaries).dictionary_encode()
    return TokenizedBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


class ChunkCache:
    """Size-bounded, array-backed cache of the `compute_fn` result for each chunk.

    When full, it evicts the newest quarter, because frequent words tend to be cached first.
    """

    def __init__(
        self, compute_fn: Callable[[list[str]], Sequence], result_type: pa.DataType
    ) -> None:
        self._compute, self._lasting_rows = compute_fn, 1
        # The empty chunk never occurs, so it is a sentinel that gives every lookup a valid row.
        self._known = pa.record_batch(
            {"chunk": [b""], "result": pa.nulls(1, result_type)}
        )
        self._hashes = np.zeros(1, np.uint32)
        self._rows = np.zeros(1, np.int32)

    def __call__(self, distinct_chunks: pa.Array) -> pa.Array:
        """Return the result for each chunk. Hash matches are checked for equality to handle collisions."""
        hashes = hash_strings(distinct_chunks).astype(np.uint32)
        order = np.argsort(hashes)
        positions = self._hashes.searchsorted(hashes[order])
        row_indices = np.empty(len(order), np.int32)
        row_indices[order] = self._rows.take(positions, mode="clip")
        is_miss = np.asarray(
            pc.not_equal(self._known["chunk"].take(row_indices), distinct_chunks)
        )

        new_chunks = distinct_chunks.filter(is_miss)
        new_results = self._compute([chunk.decode() for chunk in as_bytes(new_chunks)])
        row_indices[is_miss] = len(self._known) + np.arange(len(new_chunks))
        new_entries = pa.record_batch(
            [new_chunks, new_results], schema=self._known.schema
        )
        self._known = pa.concat_batches([self._known, new_entries])
        # Each copy is too large to reuse earlier freed buffers, so they would accumulate in the pool.
        pa.default_memory_pool().release_unused()
        positions = positions[is_miss[order]]
        order = order[is_miss[order]]
        self._hashes = np.insert(self._hashes, positions, hashes[order])
        self._rows = np.insert(self._rows, positions, row_indices[order])

        results = self._known["result"].take(row_indices)
        self._make_room()
        return results

    def _make_room(self) -> None:
        if self._known.nbytes <= _CACHE_BYTES * 3 // 4:
            self._lasting_rows = len(self._known)
        elif self._known.nbytes > _CACHE_BYTES:
            is_retained = self._rows < self._lasting_rows
            self._known = self._known[: self._lasting_rows]
            self._hashes, self._rows = (
                self._hashes[is_retained],
                self._rows[is_retained],
            )
