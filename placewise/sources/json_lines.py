"""Read JSON Lines files without the limits of Spark's JSON source.

That source fails on very long numbers, keys or strings, and on keys that differ only in case. A
newline always ends a record, so no prefix scan is needed: one pass of the text source is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    get,
    lit,
    monotonically_increasing_id,
    nvl,
    struct,
    try_validate_utf8,
)

from placewise.functions import json_values
from placewise.functions.columns import quoted
from placewise.operators.ordinals import with_row_index
from placewise.sources.json_ranges import LONG_INTEGER_PATTERN
from placewise.storage.scratch import materialize_to_table


def read_record_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 files and return the `index`, `text` and `is_plain` of each non-blank line.

    `index` is zero-based, ordered by file name and then by line. If `is_plain` is true, Spark's
    built-in parsers read the text losslessly; otherwise it needs `json_values`. Values of any
    `column=value` partition folders are returned in the `folders` struct. Raises `ValueError` if a
    line is not exactly one JSON object.
    """
    lines = materialize_to_table(
        _add_line_positions(spark.read.text(path, lineSep="\n"))
    )
    indexed = with_row_index(lines, ["file", "start"], "position", "index")

    record = get(
        json_values.parse_json_in_python(array("text"), json_values.OBJECT_SCHEMA), 0
    )
    malformed = indexed.filter("not is_plain").filter(record.isNull())
    if invalid_row := malformed.select("index", "file").orderBy("index").first():
        file_start_index = (
            indexed.filter(col("file") == invalid_row.file)
            .agg(F.min("index"))
            .first()[0]
        )
        raise ValueError(
            f"Record {invalid_row['index'] - file_start_index} of {invalid_row.file} is not a JSON object."
        )
    return indexed.drop("file", "start", "position")


def _add_line_positions(scan: DataFrame) -> DataFrame:
    """Return non-blank lines with their `file`, byte range `start` and `position` in the range."""
    line = btrim("value", lit(" \t\r"))
    text = col("text")
    partition_columns = [*map(quoted, scan.columns[1:])]
    is_plain = (
        text.startswith("{")
        & json_values.is_single_json_value(text)
        & ~text.rlike(LONG_INTEGER_PATTERN)
    )
    return (
        scan.filter(line != "")
        .select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("start"),
            monotonically_increasing_id().alias("position"),
            try_validate_utf8(line).alias("text"),
            *(
                [struct(*partition_columns).alias("folders")]
                if partition_columns
                else []
            ),
        )
        .withColumn("is_plain", nvl(is_plain, lit(False)))
    )
