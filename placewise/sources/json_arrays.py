"""Read files that each hold one JSON array in parallel, regardless of size or formatting.

Files are split with `byte_ranges`. A piece runs from one level-1 delimiter (a bracket or comma) to
the next, so piece 1 holds the first element.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    isnull,
    lit,
    nullifzero,
    regexp_instr,
    substr,
    try_parse_json,
    try_validate_utf8,
    when,
)

from placewise.functions import json_values
from placewise.functions.json_structure import cut_elements
from placewise.sources.byte_ranges import ByteRanges, merge_boundary_fragments
from placewise.sources.json_ranges import (
    LONG_INTEGER_PATTERN,
    WHITESPACE_PATTERN,
    compute_range_states,
    find_unreadable_files,
    exclude_unreadable_files,
)
from placewise.storage.scratch import materialize_to_table

# The text source splits on this byte. It is common, and never in an escape or multibyte character.
_DELIMITER = b"{"
_INITIAL_STATE = {"in_string": False, "depth": 0, "piece": 0}


class JsonArrays(NamedTuple):
    """The two materialized tables returned by `read_json_arrays`.

    `elements` has `file`, `pos`, `text` and `is_plain` for each element of a well-formed array.
    `text` is a single JSON value with no leading whitespace. If `is_plain` is true, Spark's built-in
    parsers read it losslessly; otherwise it needs `json_values`. `unreadable` has the `file` and
    `problem` of each rejected file.
    """

    elements: DataFrame
    unreadable: DataFrame


def read_json_arrays(
    spark: SparkSession, paths: str | list[str], **options: str
) -> JsonArrays:
    """Read JSON arrays from UTF-8 files or folders on any file system that Spark supports.

    A file is valid only if its entire content is one JSON array. There are no limits on numbers,
    keys, strings or nesting, but each element must fit in a task. A non-splittable compressed file
    is streamed through a single task. `spark.sql.files.maxPartitionBytes` caps the range size.
    `options` are passed to the reader.
    """
    ranges = ByteRanges(spark, paths, _DELIMITER, options)
    states = compute_range_states(ranges, b"[")
    valid_states = states.filter(isnull("problem")).withColumnRenamed(
        "n_outer", "piece"
    )
    pieces = materialize_to_table(
        _extract_elements(ranges.pieces(cut_elements, valid_states, _INITIAL_STATE))
    )
    fragments = pieces.select(
        "file", "start", (pieces.pos + 1).alias("piece"), "is_cut", "bytes"
    )
    unvalidated = pieces.filter("not (is_cut or is_plain)").union(
        _extract_elements(merge_boundary_fragments(fragments))
    )
    rows = pieces.filter("is_plain").withColumn("is_sound", lit(True))
    rows = rows.union(
        materialize_to_table(unvalidated.withColumn("is_sound", _is_well_formed()))
    )

    # An array with a leading comma is missing element 0.
    first_error_pos = when(F.min("pos") > 0, 0).otherwise(
        F.min(when(~rows.is_sound, rows.pos))
    )
    errors = rows.groupBy("file").agg(
        concat(lit("it is malformed at element "), first_error_pos)
    )
    unreadable = find_unreadable_files(ranges, states, errors)
    elements = exclude_unreadable_files(rows, unreadable).select(
        "file", "pos", "text", "is_plain"
    )
    return JsonArrays(elements, unreadable)


def _extract_elements(pieces: DataFrame) -> DataFrame:
    """Extract each complete piece's element as `text`. Boundary fragments keep their `bytes`.

    `text` is null where no element is allowed. Valid pieces that hold no element are dropped.
    """
    piece_index = col("piece")
    raw_text = col("bytes").cast("string")
    text = col("text")
    is_empty = (
        when(piece_index == 0, raw_text.rlike(rf"\A{WHITESPACE_PATTERN}\z"))
        .when(piece_index == 1, raw_text.rlike(rf"\A\[{WHITESPACE_PATTERN}\z"))
        .otherwise(
            raw_text.startswith("]") & raw_text.rlike(rf"\A\]{WHITESPACE_PATTERN}\z")
        )
    )
    has_element = ~col("is_cut") & (
        (piece_index == 1) | ((piece_index > 1) & raw_text.startswith(","))
    )
    element_start = regexp_instr(raw_text, lit(r"(?!\A)[^ \t\r\n]"), 0)
    element = try_validate_utf8(
        substr("bytes", nullifzero(element_start)).cast("string")
    )
    # Spark's parser ignores trailing content unless it is in brackets. It also rounds long integers.
    is_parseable = try_parse_json(concat(lit("["), text, lit("]"))).isNotNull()
    return (
        pieces.filter(col("is_cut") | ~is_empty)
        .withColumn("text", when(has_element, element))
        .select(
            "file",
            "start",
            (piece_index - 1).alias("pos"),
            "is_cut",
            when(col("is_cut"), col("bytes")).alias("bytes"),
            "text",
            (is_parseable & ~text.rlike(LONG_INTEGER_PATTERN)).alias("is_plain"),
        )
    )


def _is_well_formed() -> Column:
    fallback_texts = array(when(~col("is_plain"), col("text")))
    value = get(
        json_values.parse_json_in_python(fallback_texts, json_values.VALUE_SCHEMA), 0
    )
    return col("is_plain") | value.isNotNull()
