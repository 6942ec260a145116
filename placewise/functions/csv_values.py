"""Parse CSV text stored in a column.

Spark's CSV source only reads files and applies one column order to all of them, and `from_csv`
parses a single record. Exports arrive as whole CSV documents, each with its own header order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

# Possessive quantifiers avoid backtracking and stack growth on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'


def records(text: Column, separator: str) -> Column:
    """Split CSV text into non-empty records at each LF or CRLF outside double quotes."""
    field_pattern = _field_pattern(separator)
    pattern = (
        rf"({field_pattern}(?:{re.escape(separator)}{field_pattern})*+)(?:\r?\n|\z)"
    )
    return array_remove(regexp_extract_all(text, lit(pattern)), "")


def fields(record: Column, separator: str) -> Column:
    """Split a record into raw fields, preserving quotes."""
    pattern = f"{re.escape(separator)}({_field_pattern(separator)})"
    return regexp_extract_all(concat(lit(separator), record), lit(pattern))


def as_text(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    pattern = rf'(?s)^"({_QUOTED_TEXT})"?(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(field, pattern, 2))
    is_empty = field.isin("", '"', '""')
    return when(is_empty, None).when(field.startswith('"'), unquoted).otherwise(field)


def as_whole_number(field: Column) -> Column:
    """Parse digits as a bigint, allowing the `.0` that spreadsheets append; null if invalid."""
    return _extract_number(field, r"([0-9]+)(?:\.0)?").try_cast("bigint")


def as_number(field: Column) -> Column:
    """Parse digits with an optional minus sign and fraction as a double; null if invalid."""
    return _extract_number(field, r"(-?[0-9]+(?:\.[0-9]+)?)").try_cast("double")


def _extract_number(field: Column, pattern: str) -> Column:
    return regexp_extract(
        regexp_replace(field, '^"([^"]*+)"?', "$1"), rf"^{pattern}\z", 1
    )


def _field_pattern(separator: str) -> str:
    return rf'(?:"{_QUOTED_TEXT}"?)?+(?:[^{re.escape(separator)}\r\n]++|\r(?!\n))*+'
