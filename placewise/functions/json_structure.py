"""Scan a byte range of JSON text for string boundaries and nesting, without parsing it.

A range is read as blocks of bytes, none of which starts inside an escape sequence. A *delimiter*
is a bracket or comma outside any string. Its *level* is 1 for the outermost brackets and the commas
directly within them, and increases by one with each level of nesting.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from placewise.functions.cuts import BlockSplits

_CLOSER, _COMMA, _OPENER, _QUOTE = range(1, 5)
_TOKEN_TYPES = dict(
    zip(b']},[{"', (_CLOSER, _CLOSER, _COMMA, _OPENER, _OPENER, _QUOTE))
)
_TOKEN_TYPE_BY_BYTE = bytes(_TOKEN_TYPES.get(byte, 0) for byte in range(256))
_MAY_PRECEDE_A_STRING = np.isin(np.arange(256), list(b"[{,: \t\r\n"))

# Approximate size of each chunk of cells that is parsed together.
_RUN_BYTES = 16 << 10


class StructuralChars(NamedTuple):
    """A block's brackets and commas, including those in strings, and the byte before each quote."""

    places: np.ndarray
    steps: np.ndarray
    follows_odd_quotes: np.ndarray
    before_quotes: np.ndarray

    @classmethod
    def of(cls, block: bytes) -> StructuralChars:
        masked = block.replace(b"\\\\", b"__").replace(b'\\"', b"__")
        token_types = np.frombuffer(masked.translate(_TOKEN_TYPE_BY_BYTE), np.int8)
        offsets = np.flatnonzero(token_types != 0)
        is_quote = token_types[offsets] == _QUOTE
        non_quote_offsets = offsets[~is_quote]
        is_odd = np.logical_xor.accumulate(is_quote)[~is_quote]
        before_quotes = np.frombuffer(masked, np.uint8)[offsets[is_quote] - 1]
        return cls(
            non_quote_offsets,
            token_types[non_quote_offsets] - _COMMA,
            is_odd,
            before_quotes,
        )


@dataclass
class ScanState:
    """Scanner state carried over from earlier blocks, needed to find a block's delimiters."""

    in_string: bool = False
    depth: int = 0
    has_stray_quote: bool = False

    def advance(self, chars: StructuralChars) -> tuple[np.ndarray, np.ndarray]:
        """Advance past a block and return the offset and level of each of its delimiters."""
        is_delimiter = chars.follows_odd_quotes == self.in_string
        depth_deltas = chars.steps[is_delimiter]
        before_strings = chars.before_quotes[self.in_string :: 2]
        levels = (
            self.depth + np.cumsum(depth_deltas, dtype=np.int64) + (depth_deltas < 0)
        )
        self.has_stray_quote |= not _MAY_PRECEDE_A_STRING[before_strings].all()
        self.in_string ^= len(chars.before_quotes) % 2 == 1
        self.depth += int(depth_deltas.sum())
        return chars.places[is_delimiter], levels


class Reading(NamedTuple):
    """Scan summary of a range for one initial state: either outside or inside a string.

    Depth and levels assume a starting depth of 0. `n_least` counts the delimiters at the minimum
    level, and `n_next` counts those one level deeper.
    """

    depth: int
    least_level: int | None
    n_least: int
    n_next: int
    has_stray_quote: bool

    @classmethod
    def of(cls, state: ScanState, level_counts: Counter[int]) -> Reading:
        min_level = min(level_counts, default=None)
        counts = (
            (0, 0)
            if min_level is None
            else (level_counts[min_level], level_counts[min_level + 1])
        )
        return cls(state.depth, min_level, *counts, state.has_stray_quote)


def summarise_blocks(blocks: Iterable[bytes]) -> tuple[int, bool, Reading, Reading]:
    """Return a range's length, whether its quote count is odd, and a summary per initial state."""
    length = 0
    states = (ScanState(False), ScanState(True))
    counters = (Counter(), Counter())
    for block in blocks:
        length = length + len(block)
        chars = StructuralChars.of(block)
        for state, level_counts in zip(states, counters):
            if len(levels := state.advance(chars)[1]):
                min_level = int(levels.min())
                level_counts.update(
                    {
                        level: np.count_nonzero(levels == level)
                        for level in (min_level, min_level + 1)
                    }
                )
    return length, states[0].in_string, *map(Reading.of, states, counters)


def cut_elements(
    blocks: Iterable[bytes], in_string: bool, depth: int, piece: int
) -> Iterator[BlockSplits]:
    """Split a range before each level-1 delimiter, numbering the splits from `piece + 1`."""
    state = ScanState(in_string, depth)
    for block in blocks:
        offsets, levels = state.advance(StructuralChars.of(block))
        offsets = offsets[levels == 1]
        yield BlockSplits(block, offsets, [piece + 1 + np.arange(len(offsets))])
        piece += len(offsets)


def cut_cells(
    blocks: Iterable[bytes], in_string: bool, depth: int, piece: int, field: int
) -> Iterator[BlockSplits]:
    """Split a JSON object of objects into its field names and small chunks of their cells.

    Each split is labelled by the delimiter it starts at: its sequence number among the delimiters
    of levels 1 and 2, the running count of level-1 delimiters, and its level.
    """
    state = ScanState(in_string, depth)
    for block in blocks:
        offsets, levels = state.advance(StructuralChars.of(block))
        offsets = offsets[levels <= 2]
        levels = levels[levels <= 2]
        is_outer = levels == 1
        labels = np.array(
            [piece + 1 + np.arange(len(offsets)), field + is_outer.cumsum(), levels]
        )
        is_bracket = np.frombuffer(block, np.uint8)[offsets] != ord(",")
        is_split_start = (
            is_outer | is_bracket | (np.diff(offsets // _RUN_BYTES, prepend=-1) > 0)
        )
        # Always split at the last delimiter: the next range can identify the unfinished split
        # only by that delimiter's sequence number.
        is_split_start[-1:] = True
        yield BlockSplits(block, offsets[is_split_start], labels[:, is_split_start])
        piece = piece + len(offsets)
        field = field + np.count_nonzero(is_outer)
