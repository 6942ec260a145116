"""Read JSON object dictionaries from a folder or from `(file_id, kind, saved_at, body)` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    struct,
)

from placewise.functions import json_values
from placewise.operators.dictionaries import (
    build_edits_dictionary,
    build_ordered_dictionary,
)
from placewise.sources.folders import read_text_files
from placewise.storage.files import NO_LOCAL_CHECKSUMS
from placewise.storage.outputs import publish_table
from placewise.storage.scratch import materialize_to_table


def read_dictionary_folder(
    spark: SparkSession, folder: str, kind: str | None = None
) -> DataFrame:
    """Read the dictionary files in a folder. `kind` defaults to each file's subfolder name."""
    return read_text_files(spark, folder).select(
        "file_id",
        (lit(kind) if kind else col("subfolder")).alias("kind"),
        col("modified_at").alias("saved_at"),
        "body",
    )


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON file or folder at `path` as a single dictionary that a store can save.

    Later files override earlier ones. Raises `ValueError` if any file is not a JSON object.
    """
    files = materialize_to_table(
        _parse_dictionary_files(read_dictionary_folder(spark, path))
    )
    if not files.filter(isnull("entries")).isEmpty():
        raise ValueError(f"Not every file in {path} is a JSON object.")
    return build_edits_dictionary(_explode_entries(files))


def read_dictionary_export(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines from `write_dictionary_json`, possibly edited, as a dictionary for a store.

    Entries are ordered by file name and then by line; any `ord` field is ignored. Raises
    `ValueError` if a non-blank line is not an object with string `key` and `value` fields.
    """
    lines = spark.read.options(**NO_LOCAL_CHECKSUMS).text(path, lineSep="\n")
    position_columns = [
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    ]
    positioned_lines = lines.select(
        struct(*position_columns).alias("place"), col("value").alias("line")
    )
    schema = f"struct<key {json_values.VALUE_SCHEMA}, value {json_values.VALUE_SCHEMA}>"
    parsed = json_values.with_parsed_json(
        positioned_lines.filter(col("line").rlike(r"\S")),
        {"entries": ("array(try_validate_utf8(line))", schema)},
    )
    entry_columns = [
        json_values.as_string(get("entries", 0)[n]).alias(n) for n in ("key", "value")
    ]
    entries = materialize_to_table(parsed.select("place", *entry_columns))
    if invalid_row := entries.filter(isnull("key") | isnull("value")).first():
        raise ValueError(
            f"Not every line of {invalid_row.place.file_path} is a dictionary entry."
        )
    return build_ordered_dictionary(entries, col("key"), "value", col("place"))


def extract_dictionary_entries(files: DataFrame) -> DataFrame:
    """Return `(file_id, entry_key, kind, entry_value, pos, saved_at)` for each string-valued key.

    A duplicate key keeps its first position and its last value. `pos` indexes all distinct keys in
    a file, so keys with non-string values leave gaps.
    """
    return _explode_entries(_parse_dictionary_files(files))


def load_entries(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine files that are not JSON objects and return the entries of the valid files."""
    parsed = materialize_to_table(_parse_dictionary_files(files))
    publish_table(parsed.filter(isnull("entries")).drop("entries"), quarantine_path)
    return _explode_entries(parsed)


def _parse_dictionary_files(files: DataFrame) -> DataFrame:
    parse_specs = {"entries": ("array(body)", json_values.OBJECT_SCHEMA)}
    parsed = json_values.with_parsed_json(files, parse_specs, ordered=True)
    return parsed.withColumn("entries", get("entries", 0))


def _explode_entries(parsed: DataFrame) -> DataFrame:
    entry = posexplode_outer("entries").alias("pos", "entry_key", "value")
    return (
        parsed.select("file_id", "kind", "saved_at", entry)
        .withColumn("entry_value", json_values.as_string(col("value")))
        .filter(isnotnull("entry_value"))
        .withColumn("pos", col("pos").cast("long"))
        .select("file_id", "entry_key", "kind", "entry_value", "pos", "saved_at")
    )
