"""Estimate password strength against an attacker who knows common patterns (after Wheeler, 2016).

Costs are in bits (log2 of the number of guesses), so the costs of a value's segments are additive.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise
from math import inf, log2
from typing import NamedTuple

from placewise.llm.repeats import Run, find_runs

# Common passwords and placeholder words, in roughly descending order of likelihood.
COMMON_WORDS = """
    password admin secret test changeme example your my here token key api default root user guest
    welcome letmein login master dragon monkey football baseball iloveyou sunshine princess shadow
    pass hello dummy sample placeholder redacted insert replace todo none null true false string
    value access private required hidden senha
""".split()

# US keyboard rows, unshifted and shifted. A space is padding for a non-printing key.
_KEY_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
_SHIFTED_ROWS = ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?")
KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEY_ROWS, _SHIFTED_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
    if key != " "
}
ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

# Normalize uppercase letters and common leetspeak substitutions to lowercase letters.
_LEET_TRANSLATION = str.maketrans(
    string.ascii_uppercase + "013457@$!", string.ascii_lowercase + "oieastasi"
)

_DAY = r"(?:0?[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0?[1-9]|1[0-2])"
_YEAR = r"(?:19|20)?\d\d"
_DATE = re.compile(
    rf"{_DAY}([-/._]?){_MONTH}\1{_YEAR}"
    rf"|{_MONTH}([-/._]?){_DAY}\2{_YEAR}"
    rf"|{_YEAR}([-/._]?){_MONTH}\3{_DAY}",
    re.ASCII,
)
_FULL_YEAR = re.compile(r"(?:19|20)\d\d", re.ASCII)
_YEAR_BITS = log2(200)

# The attacker must also guess which of the five pattern types each segment uses.
PATTERN_TYPE_BITS = log2(5)

# A keyboard walk's base cost covers its first key and direction. Each later step is assumed to
# continue straight with probability 3/4.
KEYBOARD_WALK_BITS = log2(len(KEY_POSITIONS) * len(ADJACENT_KEY_OFFSETS))
STRAIGHT_BITS = log2(4 / 3)
TURN_BITS = log2(4 * (len(ADJACENT_KEY_OFFSETS) - 1))


class PatternMatch(NamedTuple):
    pattern: str
    start: int
    end: int
    bits: float


# The cumulative cost of a prefix, and the match that ends it.
_Candidate = tuple[float, PatternMatch]


class GuessCostEstimator:
    """Finds the minimum-cost segmentation into words, dates, repeats, walks and brute force."""

    def __init__(self, words: Iterable[str] = ()) -> None:
        """Extend the built-in dictionary with `words`, ordered from most to least likely."""
        ranked_words = dict.fromkeys(
            word.translate(_LEET_TRANSLATION) for word in (*COMMON_WORDS, *words)
        )
        self._ranks = {word: rank for rank, word in enumerate(ranked_words, 1)}
        self._prefixes = {
            word[:end] for word in ranked_words for end in range(1, len(word) + 1)
        }

    def bits(self, value: str) -> float:
        """Return the minimum segmentation cost using constant memory, or 0 for an empty value."""
        return deque(self._cheapest_prefixes(value), maxlen=1)[0][0] if value else 0.0

    def segment(self, value: str) -> list[PatternMatch]:
        """Return the minimum-cost segmentation of `value`."""
        last_matches = [match for _, match in self._cheapest_prefixes(value)]
        segments, end = [], len(value)
        while end:
            segments.append(last_matches[end - 1])
            end = segments[-1].start
        return segments[::-1]

    def _cheapest_prefixes(self, value: str) -> Iterator[tuple[float, PatternMatch]]:
        """Yield the minimum cost and final match of each non-empty prefix of `value`.

        Uses single-pass dynamic programming. `best_by_end` holds the best candidate for each end
        position reached so far by a word or date. Brute-force spans, keyboard walks and repeats
        have unbounded length, so only their start positions that can still be optimal are tracked.
        """
        best_by_end: dict[int, _Candidate] = {}
        min_cost, brute_force, walk = (
            0.0,
            _SpanTracker("brute_force"),
            _SpanTracker("keyboard_walk"),
        )
        pending_runs, repeats, prev_min_cost, direction = (
            find_runs(value)[::-1],
            [],
            0.0,
            None,
        )
        for pos, character in enumerate(value):
            brute_force.begin(pos, min_cost, 0.0)
            candidates = [brute_force.extend(pos + 1, brute_bits(character))]

            direction, prev_direction = _keyboard_direction(value, pos), direction
            if direction and prev_direction:
                step_bits = STRAIGHT_BITS if direction == prev_direction else TURN_BITS
                candidates.append(walk.extend(pos + 1, step_bits))
            elif direction:
                walk = _SpanTracker(walk.pattern)
            if direction:
                walk.begin(pos - 1, prev_min_cost, KEYBOARD_WALK_BITS)

            matches = self.units_at(value, pos)
            candidates += [(min_cost + match.bits, match) for match in matches]
            while pending_runs and pending_runs[-1].start == pos:
                repeats.append(_RepeatTracker(value, pending_runs.pop()))
            for tracker in (
                repeats := [tracker for tracker in repeats if pos < tracker.run.end]
            ):
                tracker.begin(pos, min_cost, matches)
                candidates += tracker.ending_at(pos + 1)

            for cost, match in candidates:
                if match.end not in best_by_end or cost < best_by_end[match.end][0]:
                    best_by_end[match.end] = cost, match
            cost, last_match = best_by_end.pop(pos + 1)
            prev_min_cost, min_cost = min_cost, cost + PATTERN_TYPE_BITS
            yield min_cost, last_match

    def units_at(self, value: str, start: int) -> list[PatternMatch]:
        """Return all dictionary word and date matches that begin at `start`."""
        return [*self._words(value, start), *_match_dates(value, start)]

    def _words(self, value: str, start: int) -> Iterator[PatternMatch]:
        for end in range(start + 1, len(value) + 1):
            substring = value[start:end]
            if (word := substring.translate(_LEET_TRANSLATION)) not in self._prefixes:
                return
            if rank := self._ranks.get(word):
                substitutions = sum(a != b for a, b in zip(substring, word))
                if substring in (word.upper(), word.capitalize()):
                    substitutions = min(substitutions, 1)
                yield PatternMatch("word", start, end, log2(rank) + substitutions)


def brute_bits(character: str) -> float:
    """Return the brute-force cost of a character, based on the size of its character class."""
    if not character.isascii():
        return log2(256)
    if character.isdigit():
        return log2(10)
    if character.isalpha():
        return log2(26 if character.islower() else 52)
    return log2(33)


def _match_dates(value: str, start: int) -> Iterator[PatternMatch]:
    if not value[start].isdigit():
        return
    if _FULL_YEAR.match(value, start):
        yield PatternMatch("date", start, start + 4, _YEAR_BITS)
    for end in range(
        start + len("010199"), min(start + len("01-01-1999"), len(value)) + 1
    ):
        if _DATE.fullmatch(value, start, end):
            separator_bits = 0 if value[start:end].isdigit() else 2
            yield PatternMatch(
                "date", start, end, _YEAR_BITS + log2(366) + separator_bits
            )


def _keyboard_direction(value: str, pos: int) -> tuple[int, int] | None:
    """Return the (row, column) offset from the previous key, or None if they are not adjacent."""
    prev_key = pos and KEY_POSITIONS.get(value[pos - 1])
    key = KEY_POSITIONS.get(value[pos])
    offset = prev_key and key and (key[0] - prev_key[0], key[1] - prev_key[1])
    return offset if offset in ADJACENT_KEY_OFFSETS else None


class _SpanTracker:
    """Tracks the cheapest span up to the current position for a pattern with per-character costs."""

    def __init__(self, pattern: str) -> None:
        self.pattern = pattern
        self._start = 0
        self._before = inf
        self._bits = 0.0

    def begin(self, start: int, prefix_cost: float, bits: float) -> None:
        if prefix_cost + bits < self._before + self._bits:
            self._start, self._before, self._bits = start, prefix_cost, bits

    def extend(self, end: int, bits: float) -> _Candidate:
        self._bits += bits
        return self._before + self._bits, PatternMatch(
            self.pattern, self._start, end, self._bits
        )


class _RepeatTracker:
    """Tracks repeats within one run. Each costs log2(count) plus the cost of its repeated unit."""

    def __init__(self, value: str, run: Run) -> None:
        self.run = run
        self._beginnings = defaultdict(list)
        self._brute_bits = sum(
            map(brute_bits, value[run.start : run.start + run.period])
        )
        # Prefix sums give the keyboard-walk cost of each rotation of the unit. Non-adjacent keys
        # are penalized so that the walk costs more than brute force.
        directions = (
            _keyboard_direction(value, run.start + i) for i in range(1, 2 * run.period)
        )
        step_costs = (
            (STRAIGHT_BITS if a == b else TURN_BITS) if a and b else self._brute_bits
            for a, b in pairwise(directions)
        )
        self._walked = list(accumulate(step_costs, initial=0.0))

    def begin(
        self, start: int, prefix_cost: float, matches: list[PatternMatch]
    ) -> None:
        period = self.run.period
        phase = (start - self.run.start) % self.run.period
        if start + 2 * period <= self.run.end:
            costs = [
                self._brute_bits,
                *(match.bits for match in matches if match.end == start + period),
            ]
            if period > 2:
                costs.append(
                    KEYBOARD_WALK_BITS
                    + self._walked[phase + period - 2]
                    - self._walked[phase]
                )
            self._beginnings[phase].append((start, prefix_cost, min(costs)))

    def ending_at(self, end: int) -> list[_Candidate]:
        """Return the cheapest repeat ending at `end`, if any, and prune dominated start positions.

        The logarithm is concave, so a start can be dropped once an earlier one is at least as cheap.
        """
        period = self.run.period
        candidates = []
        viable_starts = []
        starts = self._beginnings.get((end - self.run.start) % period, [])
        for start, prefix_cost, unit_bits in starts:
            bits = unit_bits + log2(count := (end - start) // period)
            if count == 1 or not candidates or prefix_cost + bits < candidates[-1][0]:
                viable_starts.append((start, prefix_cost, unit_bits))
                candidates += [
                    (prefix_cost + bits, PatternMatch("repeat", start, end, bits))
                ] * (count > 1)
        starts[:] = viable_starts
        return candidates[-1:]
