"""ChatML template helpers. A turn consists of a start token, role, newline, text and end token.

All control tokens in the template and its vocabularies begin with `<|`. Escaping inserts a backslash
after any `<` that is followed by zero or more backslashes and a `|`. This prevents control token
injection and is fully reversible.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
)

START_MARK = "<|im_start|>"
END_MARK = "<|im_end|>"
SEPARATOR = "\n"


def escape_control_tokens(text: Column | str) -> Column:
    """Escape all control tokens in `text`."""
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape_control_tokens(text: Column | str) -> Column:
    """Reverse `escape_control_tokens`, restoring the original text."""
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def format_role_header(role: Column | str) -> Column:
    """Format the role line after a start token, percent-encoding any control tokens and newlines."""
    return concat(url_encode(role), lit(SEPARATOR))


def parse_turns(formatted_text: Column | str) -> Column:
    """Parse ChatML text into an array of the original `(role, text)` turns."""
    fragments = split(formatted_text, re.escape(END_MARK) + SEPARATOR)
    turns = F.filter(fragments, lambda turn: turn.startswith(START_MARK))
    header_text_pairs = transform(turns, lambda turn: split(turn, SEPARATOR, 2))

    def decode_turn(pair: Column) -> Column:
        role = url_decode(substr(pair[0], lit(len(START_MARK) + 1)))
        return struct(
            role.alias("role"), unescape_control_tokens(pair[1]).alias("text")
        )

    return transform(header_text_pairs, decode_turn)


def extract_spans(formatted_text: Column | str, spans: Column | str) -> Column:
    """Extract the unescaped text of each `(start, end)` span, given in code point offsets."""

    def extract_span(span: Column) -> Column:
        return unescape_control_tokens(
            substr(formatted_text, span.start + 1, span.end - span.start)
        )

    return transform(spans, extract_span)
