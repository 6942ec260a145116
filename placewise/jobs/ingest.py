"""Jobs that ingest and validate the raw export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placewise.reports.files import count_field_types, validate_files
from placewise.sources.listing_files import load_records
from placewise.sources.tables import Tables
from placewise.storage.scratch import resolve_work_folder


def read_json_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read exports stored as JSON arrays of records; quarantine unreadable files."""
    return _read_layout(spark, data_dir, work_dir, "records")


def read_json_columns(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read column-oriented JSON exports as one row per index label; quarantine unreadable files."""
    return _read_layout(spark, data_dir, work_dir, "columns")


def read_json_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read JSON Lines exports; quarantine malformed lines and keep the valid ones."""
    return _read_layout(spark, data_dir, work_dir, "lines")


def read_csv_listings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read CSV exports by header name; quarantine records with the wrong number of fields."""
    return _read_layout(spark, data_dir, work_dir, "csv")


def listing_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the types of each field in the JSON exports, to detect schema drift before loading."""
    return count_field_types(Tables(spark, data_dir).read_spread("listing_files"))


def validate_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every export for readable records, both name columns and duplicate delivery."""
    return validate_files(Tables(spark, data_dir).read_spread("listing_files"))


def _read_layout(
    spark: SparkSession, data_dir: str, work_dir: str | None, layout: str
) -> DataFrame:
    files_df = (
        Tables(spark, data_dir)
        .read_spread("listing_files")
        .filter(col("layout") == layout)
    )
    return load_records(
        files_df,
        f"{resolve_work_folder(spark, work_dir)}/quarantine/{layout}",
        [layout],
    )
