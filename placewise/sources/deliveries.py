"""Track the ingested files of a growing table so that incremental loads never reread them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from placewise.session import task_count
from placewise.storage.files import escape_glob, get_partition_columns
from placewise.storage.scratch import materialize
from placewise.storage.versions import AppendTable


@contextmanager
def new_deliveries(
    spark: SparkSession, path: str, ledger_path: str
) -> Iterator[DataFrame]:
    """Yield the rows from the new or modified files of a Parquet table.

    Files are recorded in the ledger only if the `with` block succeeds; otherwise the next run
    reads them again.
    """
    # List files first so that a file arriving mid-run is never recorded without being read.
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length", "modificationTime")
    )
    table = spark.read.parquet(path)
    ledger = AppendTable(spark, ledger_path)
    if previous_loads := ledger.loads():
        files = materialize(files.join(ledger.read(), files.columns, "left_anti"))
        paths = [escape_glob(file.path) for file in files.select("path").collect()]
        read_options = {"basePath": path} if get_partition_columns(table) else {}
        yield spark.read.schema(table.schema).options(**read_options).parquet(*paths)
        if not paths:
            return
    else:
        yield table
    ledger.append(len(previous_loads), files.coalesce(task_count(spark)))
