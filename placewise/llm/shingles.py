"""Build word shingle sets for a batch of texts, as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from placewise.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_runs,
    spans,
)
from placewise.llm.texts import hash_strings, split_words

_WORD_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


class ShingleSets(NamedTuple):
    """The shingle sets of a batch. The set for text `i` is `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit hash of each set, or null for an empty set."""
        digests = [
            xxhash.xxh3_128_digest(self.hashes[start:end]) if end > start else None
            for start, end in pairwise(self.offsets.tolist())
        ]
        return pa.array(digests, pa.binary())


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return each text's distinct shingles of `width` words, after ASCII lowercasing.

    A non-blank text with fewer than `width` words produces a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text to complete a short text's shingle and keep shingles from spanning texts.
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words.codes) + width * len(texts), np.uint64)
    padded[spans(starts, words.counts)] = hash_strings(words.distinct)[words.codes]
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        rolling_hashes *= _WORD_HASH_MULTIPLIER
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]

    counts = np.minimum(words.counts, np.maximum(words.counts - width + 1, 1))
    hashes = splitmix64(rolling_hashes[spans(starts, counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    unique_indices, _ = find_runs(hashes, lengths_to_parent_indices(counts))
    return ShingleSets(hashes[unique_indices], np.searchsorted(unique_indices, offsets))
