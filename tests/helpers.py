"""Helpers for building test inputs and inspecting query plans."""

from contextlib import contextmanager
from unittest import mock

import pyarrow as pa
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import assert_true, spark_partition_id
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def table(spark, rows, ddl):
    """Create a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def stored_plans(check=None):
    """Capture the plan of each checkpoint and Parquet write, or pass it to `check` if given."""
    plans = []
    original_checkpoint = DataFrame.checkpoint
    original_parquet = DataFrameWriter.parquet
    on_plan = check or plans.append

    def checkpoint_spy(df):
        on_plan(get_physical_plan(df))
        return original_checkpoint(df)

    def parquet_spy(writer, *args, **kwargs):
        on_plan(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    with (
        mock.patch.object(DataFrame, "checkpoint", checkpoint_spy),
        mock.patch.object(DataFrameWriter, "parquet", parquet_spy),
    ):
        yield plans


def get_file_mtimes(folder):
    """Map each file under `folder` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def write_files(folder, contents):
    """Write a mapping of relative paths to text or bytes under `folder` and return its path."""
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def with_injected_failure(df):
    """Return `df` with a filter that raises an error when its rows are evaluated."""
    return df.repartition(2).where(assert_true(spark_partition_id() < 0).isNull())
