"""Shared helpers for reading large JSON files: a prefix scan of string state and bracket depth."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    lit,
    min_by,
    when,
    zeroifnull,
)

from placewise.functions.json_structure import summarise_blocks
from placewise.operators.lookup import lookup_flag
from placewise.sources.byte_ranges import ByteRanges
from placewise.storage.scratch import materialize_to_table

WHITESPACE_PATTERN = r"[ \t\r\n]*"

# Matches a field whose value Spark's parser might round.
LONG_INTEGER_PATTERN = rf":{WHITESPACE_PATTERN}-?[0-9]{{19}}"

_BRACKETS = {b"[": "square", b"{": "curly"}
_BYTE_ORDER_MARK_BYTES = 3
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(?:gz|gzip|bz2|zst|zstd|lz4|snappy|deflate)\z"

_SCAN_RESULT_SCHEMA = "struct<depth long, least_level long, n_least long, n_next long, has_stray_quote boolean>"
_SUMMARY_SCHEMA = f"is_opened boolean, bytes long, has_odd_quotes boolean, outside {_SCAN_RESULT_SCHEMA}, inside {_SCAN_RESULT_SCHEMA}"


def compute_range_states(ranges: ByteRanges, opening_bracket: bytes) -> DataFrame:
    """Return a materialized table of each range's starting state and its file's `problem`, if any.

    The state is `in_string`, `depth`, and the number of preceding structural characters at level 1
    (`n_outer`) and level 2 (`n_inner`). A file must begin with `opening_bracket`. Do not split a
    file that has a problem, as a single fragment might contain the entire rest of the file.
    """

    def summarise_range(blocks: Iterator[bytes]) -> tuple:
        first_block = next(blocks)
        return first_block.lstrip().startswith(opening_bracket), *summarise_blocks(
            chain([first_block], blocks)
        )

    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    min_level = col("depth") + col("reading.least_level")

    def count_preceding_tokens(level: int) -> Column:
        token_count = when(min_level == level, col("reading.n_least"))
        token_count = token_count.when(min_level == level - 1, col("reading.n_next"))
        return zeroifnull(F.sum(token_count).over(preceding_window))

    states = (
        ranges.summaries(summarise_range, _SUMMARY_SCHEMA)
        .withColumn(
            "in_string", count_if("has_odd_quotes").over(preceding_window) % 2 == 1
        )
        .withColumn("reading", expr("if(in_string, inside, outside)"))
        .withColumn("depth", zeroifnull(F.sum("reading.depth").over(preceding_window)))
        .withColumns(
            {"n_outer": count_preceding_tokens(1), "n_inner": count_preceding_tokens(2)}
        )
    )

    has_opening_bracket = bool_or(col("is_opened") & (col("start") == 0)).over(
        file_window
    )
    has_unterminated_string = count_if("has_odd_quotes").over(file_window) % 2 == 1
    has_stray_quote = bool_or("reading.has_stray_quote").over(file_window)
    # The text source strips a byte order mark and a trailing delimiter.
    stripped_bytes = col("file_bytes") - F.sum("bytes").over(file_window)
    ends_in_delimiter = stripped_bytes.isin(
        1, 1 + _BYTE_ORDER_MARK_BYTES
    ) & ~states.file.rlike(_COMPRESSED_SUFFIX_PATTERN)
    is_closed = (F.sum("reading.depth").over(file_window) == 0) & ~ends_in_delimiter
    problem = (
        when(
            ~has_opening_bracket,
            f"it does not begin with a {_BRACKETS[opening_bracket]} bracket",
        )
        .when(has_unterminated_string | has_stray_quote, "its quotes do not match")
        .when(
            ~is_closed | (F.min(min_level).over(file_window) < 1),
            "its brackets do not match",
        )
    )
    state_columns = "in_string", "depth", "n_outer", "n_inner"
    return materialize_to_table(
        states.select("file", "start", *state_columns, problem.alias("problem"))
    )


def find_unreadable_files(
    ranges: ByteRanges, states: DataFrame, fragment_errors: DataFrame
) -> DataFrame:
    """Return a materialized table of each malformed `file` and its `problem`.

    `fragment_errors` holds a file and the error found in its fragments, or null. That error is
    reported only if the file's quotes and brackets are balanced.
    """
    empty_files = ranges.files().join(states, "file", "anti")
    problems = (
        states.select("file", "problem", lit(0).alias("order"))
        .union(fragment_errors.select("*", lit(1)))
        .union(empty_files.select("file", lit("it is empty"), lit(2)))
        .dropna(subset="problem")
    )
    first_problem = min_by("problem", "order").alias("problem")
    return materialize_to_table(problems.groupBy("file").agg(first_problem))


def exclude_unreadable_files(df: DataFrame, unreadable_files: DataFrame) -> DataFrame:
    """Return the rows whose `file` is not in the materialized table `unreadable_files`."""
    if unreadable_files.isEmpty():
        return df
    return (
        lookup_flag(df, unreadable_files.select("file"), "is_out")
        .filter("not is_out")
        .drop("is_out")
    )
