"""Assemble segments from a text split that arrives in blocks, each with its own segment offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class BlockSplits(NamedTuple):
    """A block of text, its segment start offsets (`places`) and their arrays of numeric labels."""

    text: bytes
    places: np.ndarray
    labels: Sequence[np.ndarray]


class SegmentBatch(NamedTuple):
    """Consecutive segments. `is_cut` flags those that may extend past either end of the split."""

    texts: pa.Array
    labels: np.ndarray
    is_cut: np.ndarray


def iter_segment_batches(
    blocks: Iterable[BlockSplits], first_labels: Sequence[int]
) -> Iterator[SegmentBatch]:
    """Yield segments in batches. `first_labels` applies to the text before the first boundary."""
    pending_parts = []
    pending_labels = np.array(first_labels, np.int64)[:, None]
    is_first = True
    for text, offsets, labels in blocks:
        if len(offsets):
            data = b"".join([*pending_parts, text[: offsets[-1]]])
            segments = slice_binary_array(
                data, np.append(0, offsets + (len(data) - offsets[-1]))
            )
            labels = np.hstack([pending_labels, labels])
            yield SegmentBatch(
                segments, labels[:, :-1], (np.arange(len(offsets)) == 0) & is_first
            )
            pending_parts = []
            text = text[offsets[-1] :]
            pending_labels = labels[:, -1:]
            is_first = False
        pending_parts.append(text)
    yield SegmentBatch(
        pa.array([b"".join(pending_parts)], pa.large_binary()),
        pending_labels,
        np.ones(1, bool),
    )


def slice_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of the slices between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
