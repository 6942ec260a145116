"""Intermediate results, kept in the shared folder named by `spark.checkpoint.dir`.

Nothing is kept only on an executor, so losing one costs no more than its running tasks. All tables
of one run lie in its `run_folder`, which can be expired as a whole once the run has ended.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from placewise.storage.files import (
    delete_temp_folder,
    generate_unique_name,
    write_table,
)

CHECKPOINT_DIR = "spark.checkpoint.dir"

_RUN_NAME = f"placewise-{generate_unique_name()}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a reliable checkpoint and return it with its lineage truncated."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize_to_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as a Parquet table. Use instead of `materialize` for iterative self-joins.

    A checkpoint preserves Spark's size estimate, which each self-join squares until the number is
    large enough to stall query planning. Writing a table resets the estimate to the actual size.
    """
    return write_table(df, resolve_work_folder(df.sparkSession))


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize_to_table`, but delete the table on exit. For repeated streaming steps."""
    path = resolve_work_folder(df.sparkSession)
    try:
        yield write_table(df, path)
    finally:
        delete_temp_folder(df.sparkSession, path)


def resolve_work_folder(spark: SparkSession, folder: str | None = None) -> str:
    """Return `folder` if given, otherwise a unique path under `get_run_folder`."""
    return folder or f"{get_run_folder(spark)}/{uuid.uuid4().hex}"


def get_run_folder(spark: SparkSession) -> str:
    """Return this process's subfolder of the shared folder, named after its start time."""
    return f"{_get_shared_folder(spark).rstrip('/')}/{_RUN_NAME}"


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
        )
    return _get_local_folder()


@cache
def _get_local_folder() -> str:
    return tempfile.mkdtemp(prefix="placewise-")
