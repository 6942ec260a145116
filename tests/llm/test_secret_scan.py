"""Tests for secret detection and redaction. All keys and passwords in this file are fake."""

import random
import re
import tracemalloc
from functools import cache
from itertools import pairwise, product
from math import log2

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placewise.llm.guess_cost import (
    KEY_POSITIONS,
    ADJACENT_KEY_OFFSETS,
    PATTERN_TYPE_BITS,
    STRAIGHT_BITS,
    TURN_BITS,
    KEYBOARD_WALK_BITS,
    GuessCostEstimator,
    brute_bits,
)
from placewise.llm.repeats import find_runs
from placewise.llm.secret_scan import (
    PATTERN_KINDS,
    SecretScanner,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents

COST = GuessCostEstimator(["correct", "horse", "telecommunications"])
SCANNER = SecretScanner()
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
HEX = "0123456789abcdef"
ACCESS = "AKIA" + "MADEUPMADEUP42"
FRAGMENTS = ["TOKEN", "api_key", "=", ": ", '"', " ", "é", "abc123", HEX, ACCESS]

REDACTIONS = {
    f'🙂 é Token = "{HEX}" end': '🙂 é Token = "#" end',
    f"{ACCESS} {ACCESS[:-1]} {HEX[:-1]} {HEX}": f"# {ACCESS[:-1]} {HEX[:-1]} #",
    "token=secret: abcdefghijkl": "token=secret: abcdefghijkl",
    "ſecret=abcdefghijklmnop toKen=abcdefghijklmnop": None,
    "pwd: 'v9#Kq!7 zR2m' ok": "pwd: '#' ok",
    "password=abcdefghijkl!Zq9#x7 ok": "password=# ok",
    "postgres://app:x8Qz!r2LmW4@db/main": "postgres://app:#@db/main",
    "Authorization: Bearer Zk3q9XvB7mWp2": "Authorization: Bearer #",
    "password = changeme123, pwd=P@ssw0rd1999, pwd: qwertyuiop, pwd=************": None,
    "password = ${DB_PASSWORD_X9} token: <paste it> secret = os.environ['SECRET']": None,
    "word " * 200_000 + HEX: "word " * 200_000 + "#",
    "a" * 3001: "#",
    "pwd=" + "*" * 5000: None,
}


def reference_spans(text, whole_matches=False):
    rules = [
        (ASSIGNMENT_PATTERN, re.A | re.I, 2, 12),
        ("AKIA[A-Z0-9]+", 0, 0, 18),
        ("[0-9a-f]+", 0, 0, 16),
    ]
    spans = [
        (match.start(0 if whole_matches else group), kind, match.end(group))
        for kind, (pattern, flags, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "", flags)
        if len(match[group]) >= min_length
    ]
    return [(PATTERN_KINDS[kind], start, end) for start, kind, end in sorted(spans)]


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("", []),
        ("C0rrectHorse", ["word", "word"]),
        ("admin31/12/1999", ["word", "date"]),
        ("asdfghjklzqzqzqzq", ["keyboard_walk", "repeat"]),
        ("horsehorsehorse%x7Q", ["repeat", "brute_force"]),
    ],
)
def test_patterns_are_recognised(value, patterns):
    segments = COST.segment(value)
    assert [segment.pattern for segment in segments] == patterns
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


def reference_unit_bits(text):
    """Return the minimum bit cost of `text` as one word, date, keyboard walk or brute-force span."""
    costs = [
        segment.bits for segment in COST.units_at(text, 0) if segment.end == len(text)
    ]
    key_positions = [KEY_POSITIONS.get(char, (99, 99)) for char in text]
    steps = [(b[0] - a[0], b[1] - a[1]) for a, b in pairwise(key_positions)]
    if len(steps) >= 2 and set(steps) <= ADJACENT_KEY_OFFSETS:
        turns = sum(a != b for a, b in pairwise(steps))
        costs.append(
            KEYBOARD_WALK_BITS
            + turns * TURN_BITS
            + (len(steps) - 1 - turns) * STRAIGHT_BITS
        )
    return min([sum(map(brute_bits, text)), *costs])


def reference_bits(value):
    """Return the minimum bit cost over all segmentations, with no length or count limits."""

    @cache
    def compute_segment_bits(text):
        period = (text + text).index(text, 1)
        return min(
            reference_unit_bits(text),
            reference_unit_bits(text[:period]) + log2(len(text) / period),
        )

    min_bits = [0]
    for end in range(1, len(value) + 1):
        min_bits.append(
            PATTERN_TYPE_BITS
            + min(
                min_bits[start] + compute_segment_bits(value[start:end])
                for start in range(end)
            )
        )
    return min_bits[-1]


UNITS = st.lists(
    st.sampled_from("my K3y 1999 12 qwe rfd sa a ab ! é".split()), max_size=3
)


@settings(deadline=None, max_examples=400)
@given(st.lists(st.tuples(UNITS, st.integers(1, 4)), max_size=3), st.integers(1, 2))
def test_segmentation_cost_is_minimal(runs, repetitions):
    value = "".join("".join(unit) * count for unit, count in runs) * repetitions
    assert COST.bits(value) == pytest.approx(reference_bits(value))


@pytest.mark.parametrize(
    "value",
    [
        "*" * 192,
        "telecommunications" * 3,
        "1234567890poiuytrewqasdfghjkl.,mnbvcxzaq1234567890",
    ],
)
def test_long_repeats_and_keyboard_walks_form_one_segment(value):
    assert (
        COST.bits(value) == pytest.approx(reference_bits(value))
        and len(COST.segment(value)) == 1
    )


def test_finds_all_periodic_runs():
    for text in map("".join, product("ab", repeat=12)):
        expected = {
            (*match.span(), period)
            for period in range(1, 7)
            for start in range(12)
            if (match := re.compile(rf"(.{{{period}}})\1+").match(text, start))
            and (match[1] * 2).index(match[1], 1) == period
            and not (start and text[start - 1] == match[1][-1])
        }
        full_period_runs = {
            (start, end - (end - start) % period, period)
            for start, end, period in find_runs(text)
        }
        assert full_period_runs == expected and len(find_runs(text)) == len(expected)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_known_secret_formats_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert [
        s[:3] for s in SCANNER.spans(text) if s.kind in PATTERN_KINDS
    ] == reference_spans(text)


def test_cost_estimation_does_not_truncate_long_values():
    assert (
        COST.bits("x" * 5000)
        < 1000
        < COST.bits("x" * 5000 + "".join(map(chr, range(300, 900))))
    )


def test_cost_estimation_uses_bounded_memory_for_long_values():
    value = "".join(random.Random(0).choices(HEX, k=10_000))
    tracemalloc.start()
    bits, (_, peak_bytes) = COST.bits(value), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bits == pytest.approx(
        sum(segment.bits + PATTERN_TYPE_BITS for segment in COST.segment(value))
    )
    assert peak_bytes < 20 * len(value)


def test_scans_and_redacts_table(spark):
    rows = EDGE_CASE_ROWS + list(enumerate(REDACTIONS, 100))
    docs_df = documents(spark, rows)
    for row in scan_secrets(docs_df).collect():
        assert list(map(tuple, row.secrets)) == SCANNER.spans(row.text or "")
        assert [
            s[:3] for s in row.secrets if s.kind in PATTERN_KINDS
        ] == reference_spans(row.text)

    redacted_df = redact_secrets(docs_df, mark="#")
    assert redacted_df.columns == docs_df.columns
    expected = [(doc_id, REDACTIONS.get(text) or text) for doc_id, text in rows]
    assert to_multiset(redacted_df.select("doc_id", "text").collect()) == to_multiset(
        expected
    )
    assert scan_secrets(redact_secrets(docs_df)).filter("size(secrets) > 0").isEmpty()


def test_handles_empty_table(spark):
    empty_df = documents(spark, [])
    assert scan_secrets(empty_df).collect() == redact_secrets(empty_df).collect() == []
