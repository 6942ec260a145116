"""Utilities for Parquet tables and small files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMMIT_MARKER = "_SUCCESS"

# Hadoop's default local file system writes checksum sidecars and refuses to read modified files.
NO_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def save_table(
    df: DataFrame,
    path: str,
    partition_by: str | list[str] | None = None,
    **options: str | int,
) -> None:
    """Write an internal Parquet table. Use `outputs.publish_table` for results.

    The commit marker is written last, so incomplete writes can be detected.
    """
    (
        df.write.options(**options)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .option("partitionOverwriteMode", "static")
        .parquet(path, mode="overwrite", partitionBy=partition_by)
    )


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | list[str] | None = None,
    **options: str | int,
) -> DataFrame:
    """Write a table with `save_table` and read it back from `path`."""
    save_table(df, path, partition_by, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def generate_unique_name() -> str:
    """Generate a unique name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains a commit marker."""
    return exists(spark, f"{path}/{COMMIT_MARKER}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def list_file_statuses(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Return the path, size and modification time of each file matching a glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or ()
    return [
        (s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in statuses
    ]


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(bytearray(content))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if `target` already exists."""
    file_system, target_path = _resolve(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(f"{target} exists already; is another run writing there?")
    if not file_system.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"{source} could not be renamed to {target}.")


def delete_temp_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on uniquely named folders the caller just created."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.delete(hadoop_path, True)


def get_partition_columns(df: DataFrame) -> list[str]:
    """Return the partition columns of a file scan, inferred from its folder names."""
    paths = df._jdf.inputFiles()
    names = re.findall(r"([^/=]+)=[^/]*/", paths[0]) if len(paths) else []
    return [name for name in df.columns if name in names]


def list_input_paths(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the `path` of each input file. The file list stays in the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("path")


def infer_csv_schema(records: DataFrame, **options: str) -> StructType:
    """Infer a schema from a column of records with Spark's CSV reader. Records stay in the JVM."""
    spark = records.sparkSession
    dataset = getattr(records._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(spark.read.options(**options)._jreader.csv(dataset), spark).schema


def with_fixed_ranges(df: DataFrame) -> DataFrame:
    """Pin a scan's input splits so that every query reads the same byte ranges.

    Spark recomputes split sizes for each query from the cores available at the time. This plans
    them once. The rows stay in the JVM and are re-read from the files on each use.
    """
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?{}\[\],]", r"\\\g<0>", path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def count_files(spark: SparkSession, path: str) -> int:
    """Count the files at or under `path`."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getFileCount()


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether `path` is `folder` or one of its descendants."""
    return f"{to_arrow_uri(spark, path)}/".startswith(
        to_arrow_uri(spark, folder).rstrip("/") + "/"
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and no trailing slash."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a fully qualified URI that PyArrow can open inside a task."""
    file_system, hadoop_path = _resolve(spark, path)
    return re.sub(
        "^s3a:", "s3:", file_system.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects, which PySpark does not wrap."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
