"""Constants and helpers shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from placewise.config import ESTIMATE_COLUMNS
from placewise.plans.normalization import Normalization
from placewise.sources.tables import Tables
from placewise.storage.scratch import resolve_work_folder
from placewise.storage.store import Store

# Dimension of the stored name and city vectors.
VECTOR_WIDTH = 384

CORE_COLUMNS = ("id", "id_modalidade", "status", "cidade", "bairro")
RESULT_COLUMNS = ("row_idx", *CORE_COLUMNS, *ESTIMATE_COLUMNS)


def union_by_kind(dictionaries: dict[str, DataFrame]) -> DataFrame:
    """Union the city and neighbourhood DataFrames, tagging each row with its `kind`."""
    cities_df, neighbourhoods_df = (
        df.select(lit(kind).alias("kind"), "*") for kind, df in dictionaries.items()
    )
    combined_df = cities_df.union(neighbourhoods_df)
    return combined_df.withColumnsRenamed({"key": "entry_key", "value": "entry_value"})


def open_store(spark: SparkSession, work_dir: str | None) -> Store:
    """Open the store in a work directory."""
    return Store(spark, f"{resolve_work_folder(spark, work_dir)}/store")


def open_run(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> Normalization:
    """Create a normalisation run over the listings and source tables in a data directory."""
    tables = Tables(spark, data_dir)
    return Normalization(tables.read("listings"), tables, store)
