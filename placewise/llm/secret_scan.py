"""Detect and redact secrets: keys in known formats, and credentials that are hard to guess.

| Kind | Span |
| --- | --- |
| `assign` | 12 or more key characters assigned to a password, secret, token or API key |
| `access` | a cloud access key: `AKIA` and 14 or more uppercase letters or digits |
| `hex` | 16 or more lowercase hexadecimal digits |
| `credential` | any other value in a credential context whose guess cost meets a threshold |

The guess cost lets `credential` cover many more contexts, as well as short values, without false
positives on `password = changeme123` or `token: xxxxxxxx`.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from placewise.functions.columns import quoted
from placewise.llm.guess_cost import GuessCostEstimator
from placewise.llm.models import broadcast_model
from placewise.llm.texts import as_bytes, use_small_batches

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "credential")
MIN_GUESS_BITS = 40.0

_IGNORE_CASE_FLAGS = re.ASCII | re.IGNORECASE
_ASSIGN_PATTERN = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS = r"(AKIA[A-Z0-9]{14,})"
_HEX = r"([0-9a-f]{16,})"
_PATTERNS_BY_KIND = {
    "assign": re.compile(_ASSIGN_PATTERN, _IGNORE_CASE_FLAGS),
    "access": re.compile(_ACCESS),
    "hex": re.compile(_HEX),
}
_MIN_PATTERN_SECRET_LENGTH = 12

# Credential contexts: assignments, authorization headers and the userinfo part of a URL.
_CREDENTIAL_NAME_PATTERN = r"password|passwd|passphrase|pwd|secret|token|credentials?|(?:api|access|private)[_-]?key"
_ASSIGNMENT_PREFIX = (
    rf"""(?:{_CREDENTIAL_NAME_PATTERN})(?:[_-]?key)?["']?[ \t]*(?:=>|:=|[:=])[ \t]*"""
)
_AUTH_HEADER_PREFIX = r"authorization: *(?:bearer|basic) +"
_URL_USER_PREFIX = r"://[^\s:/@]+:"
_CREDENTIAL_RE = re.compile(
    rf"""{_ASSIGNMENT_PREFIX}(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]+))"""
    rf"""|{_AUTH_HEADER_PREFIX}([^\s"',;]+)|{_URL_USER_PREFIX}([^\s/@]+)@""",
    _IGNORE_CASE_FLAGS,
)
# Placeholders and code that looks up a credential: ${NAME}, <key>, env["KEY"], f(x).
_PLACEHOLDER_RE = re.compile(
    r"\$?\{.*|<.*>|\[.*\]\.?|\$[A-Z_]+|[A-Za-z_.]+[(\[][\w.]*[)\]]?"
)
_PREFILTER_PATTERN = f"(?i:{_ASSIGNMENT_PREFIX}|{_AUTH_HEADER_PREFIX})|{_URL_USER_PREFIX}|{_ACCESS}|{_HEX}"

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "guess_bits": pa.float64(),
            "match_start": pa.int64(),
        }
    )
)


class SecretSpan(NamedTuple):
    """A secret at code point offsets `[start, end)`. `guess_bits` is set only for a `credential`.

    For an `assign`, `match_start` is the offset of the key name. Otherwise it equals `start`.
    """

    kind: str
    start: int
    end: int
    guess_bits: float | None
    match_start: int


def scan_secrets(
    docs: DataFrame,
    text_col: str = "text",
    words: Iterable[str] = (),
    min_bits: float = MIN_GUESS_BITS,
) -> DataFrame:
    """Add `secrets`, an array of `SecretSpan`s sorted by start and then kind, without a shuffle.

    `words` extends the attacker's dictionary, most likely first. Spans of different kinds may
    overlap. A null or empty text has no spans, and long texts are scanned in full. All rows and
    columns are preserved, except that an existing `secrets` column is replaced.
    """
    use_small_batches(docs.sparkSession)
    scanner = broadcast_model(docs.sparkSession, SecretScanner(words, min_bits))

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = [[]] * len(texts)
        for row_index, text in _suspects(texts):
            spans_by_row[row_index] = scanner.value.spans(text)
        return pa.array(spans_by_row, _SPANS_TYPE)

    return docs.withColumn("secrets", scan_batch(col(quoted(text_col)).cast("string")))


def redact_secrets(
    docs: DataFrame,
    text_col: str = "text",
    words: Iterable[str] = (),
    min_bits: float = MIN_GUESS_BITS,
    mark: str = "[REDACTED]",
) -> DataFrame:
    """Replace each span that `scan_secrets` detects with `mark`, merging overlapping spans.

    Null texts and texts without secrets are unchanged. All rows and other columns are preserved.
    """
    use_small_batches(docs.sparkSession)
    scanner = broadcast_model(docs.sparkSession, SecretScanner(words, min_bits))

    @arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        is_redacted = [False] * len(texts)
        redacted_texts = []
        for row_index, text in _suspects(texts):
            if spans := scanner.value.spans(text):
                is_redacted[row_index] = True
                redacted_texts.append(mark.join(_split_around_spans(text, spans)))
        mask = pa.array(is_redacted, pa.bool_())
        return pc.replace_with_mask(texts, mask, pa.array(redacted_texts, texts.type))

    return docs.withColumn(text_col, redact_batch(col(quoted(text_col)).cast("string")))


def load_vocabulary_words(tokenizer_path: str) -> list[str]:
    """Return the whole words in a byte-level BPE vocabulary, roughly in frequency order."""
    vocab = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))["model"][
        "vocab"
    ]
    matches = (
        re.fullmatch("Ġ([A-Za-z]{3,})", token) for token in sorted(vocab, key=vocab.get)
    )
    return [match[1] for match in matches if match]


class SecretScanner:
    """Detects secrets in a single text."""

    def __init__(
        self, words: Iterable[str] = (), min_bits: float = MIN_GUESS_BITS
    ) -> None:
        self._cost = GuessCostEstimator(words)
        self._min_bits = min_bits

    def spans(self, text: str) -> list[SecretSpan]:
        spans = [
            SecretSpan(kind, *match.span(1), None, match.start())
            for kind, pattern in _PATTERNS_BY_KIND.items()
            for match in pattern.finditer(text)
            if len(match[1]) >= _MIN_PATTERN_SECRET_LENGTH
        ]
        matched_offsets = {(span.start, span.end) for span in spans}
        for match in _CREDENTIAL_RE.finditer(text):
            value = match[match.lastindex]
            offsets = match.span(match.lastindex)
            if offsets in matched_offsets or _PLACEHOLDER_RE.fullmatch(value):
                continue
            if (bits := self._cost.bits(value)) >= self._min_bits:
                spans.append(SecretSpan("credential", *offsets, bits, offsets[0]))
        return sorted(
            spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind))
        )


def _suspects(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Yield the row index and text of the few candidates that match a fast, vectorized prefilter."""
    indices = pc.indices_nonzero(
        pc.match_substring_regex(texts.cast(pa.large_binary()), _PREFILTER_PATTERN)
    )
    for row_index, text in zip(indices.to_pylist(), as_bytes(texts.take(indices))):
        yield row_index, text.decode(errors="replace")


def _split_around_spans(text: str, spans: list[SecretSpan]) -> Iterator[str]:
    """Yield the substrings before, between and after the spans."""
    cursor = 0
    for span in spans:
        if span.start >= cursor:
            yield text[cursor : span.start]
        cursor = max(cursor, span.end)
    yield text[cursor:]
