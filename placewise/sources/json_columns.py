"""Read column-oriented JSON files of any size in parallel.

In this layout, the pandas default, a file is one `{field name: {row label: value}}` object. A row's
values are far apart and one column can span many ranges, so files are split into short runs of
cells (`byte_ranges`), which a single shuffle by row label assembles into records.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    map_from_entries,
    map_keys,
    max_by,
    octet_length,
    struct,
    substr,
    substring,
    try_validate_utf8,
    when,
)

from placewise.functions import json_values
from placewise.functions.json_structure import cut_cells
from placewise.operators.lookup import lookup_join
from placewise.session import task_count
from placewise.sources.byte_ranges import ByteRanges, merge_boundary_fragments
from placewise.sources.json_ranges import (
    WHITESPACE_PATTERN,
    compute_range_states,
    find_unreadable_files,
    exclude_unreadable_files,
)
from placewise.storage.scratch import materialize_to_table

ROW_LABEL_PATTERN = r"^(?:0|[1-9][0-9]{0,17})\z"

# Every cell contains this byte, and it is never part of an escape or multibyte character.
_DELIMITER = b":"
_INITIAL_STATE = {"in_string": False, "depth": 0, "piece": 0, "field": 0}

# Per-cell memory overhead in a sort, excluding strings, and the maximum bytes to sort per task.
_CELL_BYTES = 112
_SORT_BYTES = 64 << 20
_MAX_TASKS = 200_000


class JsonColumns(NamedTuple):
    """The result of reading column-oriented JSON files.

    `fields` has the `file`, `name` and position (`place`) of each field in a well-formed file.
    `cells` has the `file`, `name`, row label (`pos`) and parsed `value` of each cell. Among duplicate
    cells, the highest `piece` has the last value. `unreadable` has the `file` and `problem` of each
    rejected file. `cell_bytes` is the estimated in-memory size of all cells.
    """

    fields: DataFrame
    cells: DataFrame
    unreadable: DataFrame
    cell_bytes: int

    def records(self) -> DataFrame:
        """Return one `record`, a map of field names to values, for each `pos` and `file`."""
        # Cells compress tenfold in a shuffle, so tasks that Spark sized by shuffle bytes would spill.
        required_partitions = min(math.ceil(self.cell_bytes / _SORT_BYTES), _MAX_TASKS)
        num_partitions = max(task_count(self.cells.sparkSession), required_partitions)
        # Put the row label first so that the sort rarely has to compare long file names.
        return (
            self.cells.repartition(num_partitions, "pos", "file")
            .groupBy("pos", "file", "name")
            .agg(max_by("value", "piece").alias("value"))
            .groupBy("pos", "file")
            .agg(
                map_from_entries(collect_list(struct("name", "value"))).alias("record")
            )
        )


def read_json_columns(
    spark: SparkSession, paths: str | list[str], **options: str
) -> JsonColumns:
    """Read column-oriented JSON from UTF-8 files or folders on any file system that Spark supports.

    A file is valid only if its entire content is one JSON object of objects. A duplicate field or
    label keeps its first position and its last value. Labels are ignored unless they are 1 to 18
    digits with no leading zeros. Each row must fit in a task, but a column need not.
    """
    ranges = ByteRanges(spark, paths, _DELIMITER, options)
    states = compute_range_states(ranges, b"{")
    offsets = {"piece": col("n_outer") + col("n_inner"), "field": col("n_outer")}
    valid_states = states.where(isnull("problem")).withColumns(offsets)
    parsed = _materialize_fragments(
        ranges.pieces(
            cut_cells, valid_states, _INITIAL_STATE, ["piece", "field", "level"]
        )
    )

    field_summaries = materialize_to_table(_summarize_fields(parsed))
    unreadable = find_unreadable_files(
        ranges, states, field_summaries.groupBy("file").agg(_first_error())
    )
    fields = materialize_to_table(
        exclude_unreadable_files(field_summaries.where(isnotnull("name")), unreadable)
        .groupBy("file", "name")
        .agg(
            F.min("field").alias("place"),
            F.max("field").alias("field"),
            max_by("cell_bytes", "field").alias("cell_bytes"),
        )
    )
    cell_bytes = fields.agg(F.sum("cell_bytes")).first()[0] or 0
    fields = fields.drop("cell_bytes")
    cells = (
        lookup_join(parsed.where("role = 'cells'"), fields, "file", "field")
        .where(isnotnull("name"))
        .select("file", "name", "piece", explode("members").alias("label", "value"))
        .where(col("label").rlike(ROW_LABEL_PATTERN))
        .select(
            "file", "name", col("label").try_cast("long").alias("pos"), "value", "piece"
        )
    )
    return JsonColumns(fields.drop("field"), cells, unreadable, cell_bytes)


def _materialize_fragments(pieces: DataFrame) -> DataFrame:
    """Parse and materialize pieces as they are split. Only boundary fragments are stored raw."""
    is_cut = col("is_cut")
    fragment = when(is_cut, struct("start", "level", "is_cut", "bytes"))
    parse_input = pieces.withColumns(
        {"part": fragment, "bytes": when(~is_cut, col("bytes"))}
    )
    parsed = materialize_to_table(_parse_fragments(parse_input, "part"))
    merged = materialize_to_table(
        _parse_fragments(
            merge_boundary_fragments(parsed.select("file", "piece", "field", "part.*"))
        )
    )
    return parsed.where(isnull("part")).drop("part").union(merged)


def _parse_fragments(pieces: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse each complete piece into its `role` (null if malformed) and its `members`.

    A run of cells is parsed as a standalone object. So is a field name, with a placeholder value.
    """
    piece_index = col("piece")
    level = col("level")
    delimiter = col("sign")
    content = try_validate_utf8(substr("bytes", lit(2)).cast("string"))
    decoded = pieces.select(
        "file",
        "piece",
        "field",
        "level",
        *passthrough_columns,
        length("bytes").alias("text_bytes"),
        substring("bytes", 1, 1).cast("string").alias("sign"),
        content.alias("text"),
    )
    is_blank = col("text").rlike(rf"\A{WHITESPACE_PATTERN}\z")
    object_text = concat(lit("{"), "text", when(level == 1, "{}}").otherwise("}"))
    decoded = decoded.withColumns(
        {"is_blank": is_blank, "text": when(~is_blank, object_text)}
    )
    parsed = json_values.with_parsed_json(
        decoded, {"members": ("array(text)", json_values.OBJECT_SCHEMA)}
    )

    is_blank = col("is_blank")
    members = get("members", 0)
    # Only the file's first delimiter may open a level-1 object.
    opens_object = (delimiter == "{") & ((level == 2) | (piece_index == 1))
    has_members = (opens_object | (delimiter == ",")) & members.isNotNull()
    role = (
        when(piece_index == 0, when(is_blank & delimiter.isin("", *" \t\r\n"), "space"))
        .when(is_blank & opens_object, "nothing")
        .when(is_blank & (delimiter == "}"), "end")
        .when(has_members, when(level == 1, "name").otherwise("cells"))
    )
    parsed_columns = (
        role.alias("role"),
        (opens_object & (level == 2)).alias("opens"),
        members.alias("members"),
    )
    return parsed.select(
        "file", "piece", "field", "text_bytes", *parsed_columns, *passthrough_columns
    )


def _summarize_fields(parsed: DataFrame) -> DataFrame:
    """Aggregate the pieces after each level-1 delimiter into a `name` (if any), size and validity."""
    role = col("role")
    name = F.max(when(role == "name", get(map_keys("members"), 0)))
    is_empty = count_if(role == "nothing") > 0
    is_valid = (
        (count_if(role.isNull()) == 0)
        & (count_if("opens") == count_if(role == "name"))
        & ~(is_empty & (count_if(role == "cells") > 0))
    )
    aggregates = (
        name.alias("name"),
        is_empty.alias("is_empty"),
        is_valid.alias("is_sound"),
    )
    bytes_per_cell = _CELL_BYTES + octet_length("file") + octet_length(name)
    cell_bytes = (
        F.sum("text_bytes") + F.sum(array_size(map_keys("members"))) * bytes_per_cell
    )
    return parsed.groupBy("file", "field").agg(
        *aggregates, cell_bytes.alias("cell_bytes")
    )


def _first_error() -> Column:
    """Aggregate a file's field summaries into its first error message, or null if there is none."""
    has_leading_comma = bool_or(col("is_empty") & isnull("name")) & (count("name") > 0)
    first_invalid_field = F.min(when(~col("is_sound"), col("field") - 1))
    first_error_pos = when(has_leading_comma, 0).otherwise(first_invalid_field)
    return concat(lit("it is malformed at field "), first_error_pos)
