"""Track quote state through a split of CSV text to find which line breaks end a record.

A split arrives as blocks of whole lines, each line prefixed with its preceding LF. A quote opens a
quoted field only at the start of a field, so counting quotes is not enough: an inch mark, for
example, opens nothing. Instead, each line is evaluated for both start states, outside and inside
quotes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from placewise.functions.cuts import BlockSplits, slice_binary_array


class CsvLines(NamedTuple):
    """Line offsets and quote state transitions for one block.

    Without a separator, every line is a record, even if it is empty. `opens` flags lines that end
    inside quotes when they start outside; `stays` flags those that do so when they start inside.
    """

    offsets: np.ndarray
    ends_in_cr: np.ndarray
    may_begin_record: np.ndarray
    opens: np.ndarray
    stays: np.ndarray

    @classmethod
    def of(cls, block: bytes, separator: str | None) -> CsvLines:
        data = np.frombuffer(block, np.uint8)
        offsets = np.append(np.flatnonzero(data == ord("\n")), len(data))
        ends_in_cr = data[offsets[1:] - 1] == ord("\r")
        if separator is None:
            all_false = np.zeros_like(ends_in_cr)
            return cls(offsets, ends_in_cr, ~all_false, all_false, all_false)
        lines = slice_binary_array(block, offsets)
        end_states = (
            np.asarray(pc.match_substring_regex(lines, pattern))
            for pattern in _open_quote_patterns(separator)
        )
        return cls(offsets, ends_in_cr, np.diff(offsets) > 1 + ends_in_cr, *end_states)

    def follow(self, in_quotes: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the `offsets` inside quotes and of the lines that start a record."""
        # A line with the same end state for both start states resets the quote state. Any other
        # line preserves or toggles it.
        toggles = np.append(in_quotes, self.opens)
        resets = np.append(True, self.opens == self.stays)
        last_reset = np.maximum.accumulate(resets * np.arange(len(resets)))
        prefix_xor = np.logical_xor.accumulate(toggles)
        is_quoted = prefix_xor ^ prefix_xor[last_reset] ^ toggles[last_reset]
        return is_quoted, self.may_begin_record & ~is_quoted[:-1]


class Reading(NamedTuple):
    """The quote state at the end of a split and the number of records that start in it."""

    ends_in_quotes: bool
    records: int


def summarise_lines(
    blocks: Iterable[bytes], separator: str | None
) -> tuple[Reading, ...]:
    """Return a split's `Reading` for each start state: outside quotes, then inside quotes."""

    def advance(state: Reading, lines: CsvLines) -> Reading:
        is_quoted, is_record_start = lines.follow(state.ends_in_quotes)
        return Reading(
            bool(is_quoted[-1]), state.records + np.count_nonzero(is_record_start)
        )

    states = Reading(False, 0), Reading(True, 0)
    for block in blocks:
        lines = CsvLines.of(block, separator)
        states = tuple(advance(state, lines) for state in states)
    return states


def cut_records(
    blocks: Iterable[bytes], separator: str | None, in_quotes: bool, piece: int
) -> Iterator[BlockSplits]:
    """Strip unquoted line endings and split at record starts, numbering them from `piece + 1`."""
    for block in blocks:
        lines = CsvLines.of(block, separator)
        is_quoted, is_record_start = lines.follow(in_quotes)
        starts = lines.offsets[:-1]
        ends = lines.offsets[1:]
        eol_offsets = np.sort(
            np.append(
                starts[~is_quoted[:-1]], ends[lines.ends_in_cr & ~is_quoted[1:]] - 1
            )
        )
        text = np.delete(np.frombuffer(block, np.uint8), eol_offsets).tobytes()
        record_offsets = starts[is_record_start] - eol_offsets.searchsorted(
            starts[is_record_start]
        )
        yield BlockSplits(
            text, record_offsets, [piece + 1 + np.arange(len(record_offsets))]
        )
        in_quotes = is_quoted[-1]
        piece = piece + len(record_offsets)


def _open_quote_patterns(separator: str) -> tuple[str, str]:
    """Return linear-time regexes for lines that end inside quotes, starting outside and inside."""
    escaped_sep = rf"\x{ord(separator):02x}"
    quoted_text = r'(?:[^"]|"")*'
    unquoted_text = rf'(?:[^{escaped_sep}"\n][^{escaped_sep}]*)?'
    unclosed_quote = (
        rf'(?:(?:"{quoted_text}")?{unquoted_text}{escaped_sep})*"{quoted_text}'
    )
    return (
        rf"\A\n{unclosed_quote}\z",
        rf'\A{quoted_text}(?:"{unquoted_text}{escaped_sep}{unclosed_quote})?\z',
    )
