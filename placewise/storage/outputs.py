"""Publish results by staging and swapping, so a failed run leaves the previous result intact.

A new result is written to a hidden sidecar folder next to the output path, and one rename marks it
as ready. Two more renames archive the previous result and move the new one into place, so any tool
can read the output as a plain folder. If the swap is interrupted between those two, the next writer
completes it, and `read_result` still returns a complete result in the meantime.

Previous results are never deleted. Concurrent writers are not supported. On object stores that
implement rename as a copy, a failed write is still harmless, but the swap is slower.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from placewise.storage import files


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a temporary output folder that replaces `path` if the block succeeds."""
    _complete_pending_swap(spark, path)
    temp_path = (
        f"{get_sidecar_folder(spark, path)}/draft-{files.generate_unique_name()}"
    )
    try:
        yield temp_path
    except BaseException:
        files.delete_temp_folder(spark, temp_path)
        raise
    files.rename(spark, temp_path, _get_staging_folder(spark, path))
    _complete_pending_swap(spark, path)


def publish_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the result at `path` with a Parquet table and read it back.

    `df` may be derived from the result that it replaces.
    """
    with replacing(df.sparkSession, path) as temp_path:
        files.save_table(df, temp_path, list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Read the table published at `path`, even if its swap was interrupted."""
    return spark.read.parquet(resolve_result_folder(spark, path))


def resolve_result_folder(spark: SparkSession, path: str) -> str:
    """Return the folder that currently holds the result published at `path`."""
    staging_path = _get_staging_folder(spark, path)
    return (
        staging_path
        if not files.exists(spark, path) and files.exists(spark, staging_path)
        else path
    )


def list_previous_results(spark: SparkSession, path: str) -> list[str]:
    """List the archived result folders for `path`, oldest first."""
    return sorted(
        files.glob(
            spark, f"{files.escape_glob(get_sidecar_folder(spark, path))}/earlier-*"
        )
    )


def get_sidecar_folder(spark: SparkSession, path: str) -> str:
    """Return the hidden folder next to a result, used for data that persists across versions."""
    parent, _, name = files.qualify_path(spark, path).rpartition("/")
    if not name:
        raise ValueError(f"A result cannot take the place of the root folder {path}.")
    return f"{parent}/_{name}.placewise"


def _get_staging_folder(spark: SparkSession, path: str) -> str:
    return f"{get_sidecar_folder(spark, path)}/ready"


def _complete_pending_swap(spark: SparkSession, path: str) -> None:
    if files.exists(spark, staging_path := _get_staging_folder(spark, path)):
        if files.exists(spark, path):
            files.rename(
                spark,
                path,
                f"{get_sidecar_folder(spark, path)}/earlier-{files.generate_unique_name()}",
            )
        files.rename(spark, staging_path, path)
