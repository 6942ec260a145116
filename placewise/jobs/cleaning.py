"""Jobs that clean the listings and report the dropped rows and columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placewise.functions.columns import select_or_null
from placewise.jobs.common import CORE_COLUMNS
from placewise.operators import cleaning
from placewise.sources.tables import Tables
from placewise.storage.outputs import publish_table
from placewise.storage.scratch import resolve_work_folder


def clean_listings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Drop test records and rows without a city, decode coded columns and write the result."""
    raw_df = Tables(spark, data_dir).read("listings")
    cleaned_df = publish_table(
        cleaning.clean(raw_df),
        f"{resolve_work_folder(spark, work_dir)}/cleaned/listings",
    )
    detail_columns = [
        "uf",
        "id_anunciante",
        "tipo",
        "preco",
        "area_m2",
        "descricao",
        "obs",
    ]
    return select_or_null(
        cleaned_df, ["row_idx", *CORE_COLUMNS, *detail_columns], raw_df.schema.toDDL()
    )


def rejected_listings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine every row dropped by cleaning, with its rejection reason for auditing."""
    raw_df = Tables(spark, data_dir).read("listings")
    rejected_df = cleaning.get_rejected_rows(raw_df)
    quarantine_df = publish_table(
        rejected_df, f"{resolve_work_folder(spark, work_dir)}/quarantine/listings"
    )
    return quarantine_df.select("row_idx", "id", "bairro", "reason")


def profile_listing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, empty and populated values per column, and flag columns cleaning drops."""
    return cleaning.profile_columns(Tables(spark, data_dir).read("listings"))
