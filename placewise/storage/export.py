"""CSV, JSON and text exports for consumers that do not read Parquet."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, to_json
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from placewise.functions.columns import quoted
from placewise.operators.ordinals import with_row_index
from placewise.storage.files import to_arrow_uri, make_folder
from placewise.storage.outputs import replacing
from placewise.storage.scratch import materialize_to_table

# Spreadsheet-compatible CSV with no trimming or rounding. Spark's defaults escape with
# backslashes, strip whitespace and truncate timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, row_column: str = "row_idx") -> StructType:
    """Overwrite the export at `path` with CSV files sorted by `row_column` in ascending order.

    Each file holds one range of rows and has a header; file names sort in row order. Nested values
    are serialized as JSON. Sorting samples its input first, so `df` should be materialized. Returns
    the schema for reading the files back.
    """
    columns = [row_column, *(name for name in df.columns if name != row_column)]
    nested_columns = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, (ArrayType, MapType, StructType))
    ]
    variant_columns = [f.name for f in df.schema if isinstance(f.dataType, VariantType)]
    serialized_df = df.withColumns(
        {name: to_json(quoted(name)) for name in nested_columns}
    )
    serialized_df = serialized_df.withColumns(
        {name: col(quoted(name)).cast("string") for name in variant_columns}
    )
    sorted_df = serialized_df.select(*map(quoted, columns)).orderBy(quoted(row_column))
    with replacing(df.sparkSession, path) as staging_path:
        sorted_df.write.options(**_CSV_OPTIONS).csv(staging_path, emptyValue="")
    return sorted_df.schema


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export, adding a `record_no` index ordered by file name and then position."""
    records = spark.read.options(**_CSV_OPTIONS).csv(path, schema, multiLine=True)
    with_positions = records.withColumns(
        {
            "_file": col("_metadata.file_name"),
            "_position": monotonically_increasing_id(),
        }
    )
    indexed = with_row_index(
        materialize_to_table(with_positions), ["_file"], "_position", "record_no"
    )
    return indexed.drop("_file", "_position")


def write_dictionary_json(dictionary: DataFrame, path: str) -> DataFrame:
    """Export a dictionary as JSON Lines, sorted by `ord` with accents unescaped, and read it back."""
    with replacing(dictionary.sparkSession, path) as staging_path:
        dictionary.orderBy("ord").write.json(staging_path)
    return dictionary.sparkSession.read.json(path, dictionary.schema)


def write_text_files(texts: DataFrame, folder: str) -> int:
    """Write each `(file_id, subfolder, body)` row as the UTF-8 file `<subfolder>/<file_id>.txt`.

    Spark's writers choose file names and add line endings, so tasks write the files directly. Task
    retries are idempotent: they write the same bytes to the same paths. A null body produces an
    empty file. Returns the number of files.
    """
    uri = to_arrow_uri(texts.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for row in batch.to_pylist():
                parent = f"{root}/{_sanitize_folder_name(row['subfolder'])}"
                file_system.create_dir(parent)
                with file_system.open_output_stream(
                    f"{parent}/{row['file_id']}.txt"
                ) as file:
                    file.write((row["body"] or "").encode())
            yield batch.select(["file_id"])

    make_folder(texts.sparkSession, folder)
    files = texts.select("file_id", "subfolder", "body")
    return files.mapInArrow(write_partition, "file_id bigint").count()


def _sanitize_folder_name(text: str) -> str:
    """Escape a folder name to prevent path traversal and keep Spark from treating it as hidden."""
    name = quote(text, safe="")
    return name if name[:1].isalnum() else f"-{name}"
