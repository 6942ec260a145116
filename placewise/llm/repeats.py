"""Find all maximal tandem repeats (runs) in a text, for any period and repeat count."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class Run(NamedTuple):
    """A maximal substring made of two or more copies of a primitive (non-repeating) unit."""

    start: int
    end: int
    period: int


def find_runs(text: str) -> list[Run]:
    """Return all runs sorted by start position, using about n log n comparisons for n characters."""
    runs, active_runs, reversed_text = [], [], text[::-1]
    for period in range(1, len(text) // 2 + 1):
        active_runs = [run for run in active_runs if run.end - run.start >= 2 * period]
        known_runs = sorted(
            (run for run in active_runs if period % run.period == 0), reverse=True
        )
        new_runs = list(_find_runs_with_period(period, text, reversed_text, known_runs))
        runs += new_runs
        active_runs += new_runs
    return sorted(runs)


def _find_runs_with_period(
    period: int, text: str, reversed_text: str, known_runs: list[Run]
) -> Iterator[Run]:
    """Yield the runs with the given period, skipping `known_runs`.

    A run has at least `period` consecutive characters that match those `period` positions later,
    so it is enough to probe one position per period. `known_runs` holds runs whose periods divide
    `period`, sorted by descending start position.
    """
    pos = 0
    while pos + period < len(text):
        while known_runs and known_runs[-1].end - period <= pos:
            known_runs.pop()
        if known_runs and known_runs[-1].start <= pos:
            pos = known_runs[-1].end - period
        elif text[pos] == text[pos + period]:
            start = pos - _common_prefix_length(
                reversed_text, len(text) - pos - period, period
            )
            pos += _common_prefix_length(text, pos, period)
            if pos - start >= period:
                yield Run(start, pos + period, period)
        pos += period


def _common_prefix_length(text: str, start: int, shift: int) -> int:
    """Return the length of the longest common prefix of `text[start:]` and `text[start + shift:]`."""
    pos, step = start, 1
    while step:
        if text.startswith(text[pos : pos + step], pos + shift):
            pos, step = pos + step, 2 * step
        else:
            step //= 2
    return pos - start
