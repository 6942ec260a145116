"""Read CSV and line-delimited files of any size in parallel, and number their records.

Spark's CSV source reads each file in a single task when fields may contain line breaks. This module
splits files into `byte_ranges` and uses a prefix scan to find which ranges start inside quotes.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    decode,
    expr,
    from_csv,
    lag,
    lit,
    lower,
    make_valid_utf8,
    struct,
    transform,
    translate,
)
from pyspark.sql.types import StructType

from placewise.functions import csv_values
from placewise.functions.csv_structure import cut_records, summarise_lines
from placewise.sources.byte_ranges import ByteRanges, merge_boundary_fragments
from placewise.storage.files import infer_csv_schema
from placewise.storage.scratch import materialize_to_table

_SCAN_RESULT_SCHEMA = "struct<ends_in_quotes boolean, records long>"
_INITIAL_STATE = {"in_quotes": False, "piece": 0}

# Spark CSV options that do not affect record boundaries, and the encodings in which quotes,
# separators and line breaks have the same bytes as in ASCII.
_VALUE_OPTIONS = {
    "inferSchema",
    "nullValue",
    "nanValue",
    "dateFormat",
    "timestampFormat",
    "locale",
}
_ENCODINGS = ("UTF-8", "ISO-8859-1", "WINDOWS-1252")

# Spark lacks Windows-1252, which spreadsheet exports use. It differs from ISO-8859-1 in these bytes.
_WINDOWS_1252_SPECIAL_BYTES = bytes(range(0x80, 0xA0))


def is_supported_separator(separator: str) -> bool:
    """Return whether CSV with this separator can be read in byte ranges."""
    return len(separator.encode()) == 1 and separator not in '"\r\n'


def read_text_records(
    spark: SparkSession, paths: str | list[str], separator: str | None = None
) -> DataFrame:
    """Return each record's `file`, zero-based `pos` and `bytes`, backed by materialized tables.

    Without a `separator`, every line is a record. With one, the files are CSV: line breaks within
    double quotes belong to their record, empty lines are skipped, and an unterminated quote runs to
    the end of the last line. Each record excludes its trailing LF or CRLF and must fit in one task.
    """
    if separator is not None and not is_supported_separator(separator):
        raise ValueError(
            f"A separator must be one ASCII character, but this is {separator!r}."
        )
    ranges = ByteRanges(spark, paths, b"\n", {}, before_file=b"\n")
    summarise_range = partial(summarise_lines, separator=separator)
    summaries = ranges.summaries(
        summarise_range, f"outside {_SCAN_RESULT_SCHEMA}, inside {_SCAN_RESULT_SCHEMA}"
    )
    states = materialize_to_table(_compute_range_states(summaries))
    split_range = partial(cut_records, separator=separator)
    fragments = materialize_to_table(ranges.pieces(split_range, states, _INITIAL_STATE))
    records = fragments.filter("not is_cut").union(
        materialize_to_table(merge_boundary_fragments(fragments))
    )
    return records.filter("piece > 0").select(
        "file", (col("piece") - 1).alias("pos"), "bytes"
    )


def supports_csv_options(options: Mapping[str, str]) -> bool:
    """Return whether `read_csv_rows` supports these Spark CSV options."""
    return (
        options.keys() <= {"sep", "encoding", *_VALUE_OPTIONS}
        and is_supported_separator(options.get("sep", ","))
        and options.get("encoding", "UTF-8").upper() in _ENCODINGS
    )


def read_csv_rows(
    spark: SparkSession, path: str, schema: StructType | None = None, **options: str
) -> DataFrame:
    """Return `file`, `pos` and the typed `row` for each record after the header of a CSV file.

    Spark's built-in parser casts the values and infers the schema if none is given. Headers that
    differ from each other or from the schema, and records that do not match it, raise an error.
    """
    options = {
        "sep": ",",
        "escape": '"',
        "inferSchema": "true",
        "mode": "FAILFAST",
    } | options
    text = _decode_bytes(col("bytes"), options.pop("encoding", "UTF-8")).alias("text")
    records = read_text_records(spark, path, options["sep"]).select("file", "pos", text)
    headers = records.filter("pos = 0").select("text")
    data_rows = records.filter("pos > 0")

    raw_fields = csv_values.fields(col("text"), options["sep"])
    names = transform(raw_fields, lambda field: lower(csv_values.as_text(field)))
    distinct_headers = (
        headers.groupBy(names.alias("names")).agg(F.min("text").alias("text")).take(2)
    )
    expected_headers = [[name.lower() for name in schema.names]] if schema else []
    if (
        len(
            {
                tuple(columns)
                for columns in [
                    *expected_headers,
                    *(header.names for header in distinct_headers),
                ]
            }
        )
        > 1
    ):
        raise ValueError(
            f"The headers in {path} differ from each other or from the schema."
        )
    if distinct_headers and not schema:
        header = spark.range(1, numPartitions=1).select(lit(distinct_headers[0].text))
        schema = infer_csv_schema(
            header.union(data_rows.select("text")), header="true", **options
        )
    row = from_csv("text", schema.toDDL(), options) if schema else struct()
    return data_rows.select("file", "pos", row.alias("row"))


def _decode_bytes(encoded: Column, encoding: str) -> Column:
    if encoding.upper() == "UTF-8":
        return make_valid_utf8(encoded.cast("string"))
    latin1_chars, target_chars = (
        _WINDOWS_1252_SPECIAL_BYTES.decode(codec, "replace")
        for codec in ("latin-1", encoding)
    )
    text = decode(encoded, "ISO-8859-1")
    return (
        text
        if latin1_chars == target_chars
        else translate(text, latin1_chars, target_chars)
    )


def _compute_range_states(summaries: DataFrame) -> DataFrame:
    """Compute each range's starting `in_quotes` state and preceding record count by prefix scan.

    A range that ends in the same state whether it starts inside or outside quotes resets the state.
    Any other range either preserves or toggles it.
    """
    file_window = Window.partitionBy("file").orderBy("start")
    since_reset_window = Window.partitionBy("file", "settled").orderBy("start")
    toggles_state = col("outside.ends_in_quotes")
    record_count = expr("if(in_quotes, inside, outside).records")
    return (
        summaries.withColumn(
            "settled",
            count_if(toggles_state == col("inside.ends_in_quotes")).over(file_window),
        )
        .withColumn(
            "ends_in_quotes", count_if(toggles_state).over(since_reset_window) % 2 == 1
        )
        .withColumn("in_quotes", lag("ends_in_quotes", 1, False).over(file_window))
        .withColumn("piece", F.sum(record_count).over(file_window) - record_count)
        .select("file", "start", *_INITIAL_STATE)
    )
