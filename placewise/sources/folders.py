"""Read a folder of UTF-8 text files as a table with one row per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    substring_index,
    try_validate_utf8,
    xxhash64,
)

from placewise.session import task_count
from placewise.storage.files import list_input_paths, escape_glob
from placewise.storage.scratch import materialize

_TASK_INPUT_BYTES = 64 << 20


def read_text_files(
    spark: SparkSession, folder: str, exclude: Column | bool = False
) -> DataFrame:
    """Return `(file_id, subfolder, modified_at, body)` for every file under `folder`.

    A file named `<number>.<extension>` uses that number as its ID, which must be unique. Other
    files use a stable hash of their name. `body` is null unless the file is valid UTF-8. Files
    whose `_metadata` matches the `exclude` condition are not opened.
    """
    scan = _scan(spark, folder)
    path = col("_metadata.file_path").alias("path")
    num_tasks = task_count(spark)
    sizes = scan.select(path, col("_metadata.file_size").alias("bytes"))
    sizes = materialize(assign_file_ids(sizes).coalesce(num_tasks))
    # Spark assumes a 4 MB open cost per file, so small files would create thousands of tiny tasks.
    total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
    non_empty_files = scan.filter(~lit(exclude)).select(
        path,
        col("modificationTime").alias("modified_at"),
        try_validate_utf8(col("content").cast("string")).alias("body"),
    )
    non_empty_files = non_empty_files.coalesce(
        max(num_tasks, total_bytes // _TASK_INPUT_BYTES)
    )
    # The scan skips zero-byte files, but they are failed deliveries that must be reported.
    all_files = assign_file_ids(list_input_paths(scan))
    empty_files = all_files.join(sizes, "file_id", "left_anti").withColumn(
        "body", lit("")
    )
    return assign_file_ids(non_empty_files).unionByName(
        empty_files, allowMissingColumns=True
    )


def find_matching_paths(
    spark: SparkSession, folder: str, condition: Column
) -> list[str]:
    """Return glob-escaped paths of the files under `folder` whose `_metadata` matches `condition`.

    The paths are collected to the driver, so only a few files should match.
    """
    matches = _scan(spark, folder).filter(condition).select("path")
    return [escape_glob(path) for (path,) in matches.collect()]


def assign_file_ids(paths: DataFrame) -> DataFrame:
    """Replace each file's `path` with its `file_id` and `subfolder`."""
    numeric_id = regexp_extract("path", r"/(-?[0-9]+)(?:\.[^/]*)?\z", 1).try_cast(
        "bigint"
    )
    short_path = substring_index("path", "/", -2)
    return paths.select(
        coalesce(numeric_id, xxhash64(short_path)).alias("file_id"),
        substring_index(short_path, "/", 1).alias("subfolder"),
        *paths.drop("path").columns,
    )


def _scan(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
