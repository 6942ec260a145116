"""End-to-end jobs that read raw listings and write a table of normalised places."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, schema_of_variant, try_variant_get, when

from placewise.config import ESTIMATE_COLUMNS, ListingRules
from placewise.encoders.sentence import onnx_encoder, table_encoder
from placewise.functions.columns import collection_literal, select_or_null
from placewise.jobs.common import CORE_COLUMNS, RESULT_COLUMNS, open_store
from placewise.jobs.dictionaries import merge_dictionary_edits
from placewise.plans.corrections import CORRECTION_COLUMNS, StoredResult
from placewise.plans.runs import (
    FULL_EXPORT_SCHEMA,
    normalize_export_folder,
    normalize_table,
)
from placewise.sources.listing_files import EXPORT_SCHEMA, ExportSchema
from placewise.sources.tables import Tables
from placewise.storage.export import read_csv, write_csv, write_text_files
from placewise.storage.files import is_committed
from placewise.storage.outputs import resolve_result_folder
from placewise.storage.scratch import resolve_work_folder

_RECORD_COLUMNS = ("row_idx", "file_id", "pos", *CORE_COLUMNS)


def normalize_listings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Clean the listings and match each to its official city and nearest known neighbourhood.

    Both dictionaries and their vectors are built and saved if missing from the store. The output
    table contains all cleaned columns and keeps the raw names alongside the estimates.
    """
    return _normalize(spark, data_dir, "listings", work_dir).select(*RESULT_COLUMNS)


def normalize_listing_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Extract the archived export files into a folder and normalise all of their records.

    Each row keeps its file ID and position, so an estimate can be traced to its source record.
    """
    result = _normalize_exports(spark, data_dir, work_dir, EXPORT_SCHEMA)
    return result.select(*_RECORD_COLUMNS, *ESTIMATE_COLUMNS)


def normalize_files_with_all_fields(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Normalise the export files, preserving every field found in any record.

    The output table contains all fields. The returned DataFrame lists the extra field names in
    `further_columns` and includes a few common fields, each null unless it has the expected type.
    """
    result = _normalize_exports(spark, data_dir, work_dir, FULL_EXPORT_SCHEMA)
    extra_columns = sorted(
        set(result.columns) - {*_RECORD_COLUMNS, "preco", *ESTIMATE_COLUMNS}
    )

    def get_variant(name: str, path: str = "$") -> Column:
        column = col(name) if name in result.columns else lit(None)
        return try_variant_get(column.cast("variant"), path, "variant")

    def cast_if_type(value: Column, type_pattern: str, data_type: str) -> Column:
        return when(
            schema_of_variant(value).rlike(f"^(?:{type_pattern})"),
            value.try_cast(data_type),
        )

    rooms = get_variant("detalhes", "$.quartos")
    is_integer = cast_if_type(rooms, "BIGINT|DECIMAL|DOUBLE", "double") % 1 == 0
    return result.select(
        *_RECORD_COLUMNS,
        cast_if_type(get_variant("preco"), "DOUBLE", "double").alias("preco"),
        cast_if_type(get_variant("descricao"), "STRING", "string").alias("descricao"),
        cast_if_type(get_variant("tipo"), "STRING", "string").alias("tipo"),
        when(is_integer, rooms.try_cast("bigint")).alias("quartos"),
        cast_if_type(
            get_variant("comodidades"), "ARRAY<(?:STRING|VOID)>", "array<string>"
        ).alias("comodidades"),
        cast_if_type(get_variant("destaque"), "BOOLEAN", "boolean").alias("destaque"),
        *ESTIMATE_COLUMNS,
        collection_literal(extra_columns, "array<string>").alias("further_columns"),
    )


def normalize_with_stored_dictionaries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge manual edits into the store, then normalise using only the stored dictionaries.

    The second step gets no dictionary sources, like a routine run after the initial build.
    """
    work_path = resolve_work_folder(spark, work_dir)
    merge_dictionary_edits(spark, data_dir, work_path)
    result = normalize_table(
        spark,
        Tables(spark, data_dir).path("listings"),
        store_path=open_store(spark, work_path).path,
        output_path=f"{work_path}/normalized/listings",
    )
    return result.select(*RESULT_COLUMNS)


def normalize_advertiser_places(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Normalise advertiser addresses using the listings pipeline with different column names.

    Uses a separate store, because a neighbourhood dictionary only covers one table's cities.
    """
    work_path = f"{resolve_work_folder(spark, work_dir)}/advertisers"
    rules = ListingRules.places_only("advertiser_id", "municipio", "localidade")
    result = _normalize(spark, data_dir, "advertisers", work_path, rules=rules)
    columns = ["advertiser_id", "nome", "municipio", "localidade", *ESTIMATE_COLUMNS]
    return select_or_null(result, columns, "nome string")


def normalize_with_sentence_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Normalise the listings with a sentence transformer model as the encoder.

    Uses the ONNX export in `model_dir` if given, otherwise the latest model in `sentence_models`.
    """
    if model_dir:
        encoder = onnx_encoder(spark, model_dir)
    else:
        encoder = table_encoder(Tables(spark, data_dir).read("sentence_models"))
    result = _normalize(spark, data_dir, "listings", work_dir, encoder=encoder)
    return result.select(*RESULT_COLUMNS)


def apply_match_reviews(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply review labels to the stored result, overriding the estimates.

    Normalises the listings first if `work_dir` has no committed result. Each listing takes the
    labels from its latest review, and they are preserved when it is normalised again.
    """
    work_path = resolve_work_folder(spark, work_dir)
    result_path = f"{work_path}/normalized/listings"
    if not is_committed(spark, resolve_result_folder(spark, result_path)):
        _normalize(spark, data_dir, "listings", work_path)
    corrected = StoredResult(spark, result_path).apply(
        Tables(spark, data_dir).read("match_reviews")
    )
    return corrected.select("row_idx", *ESTIMATE_COLUMNS, *CORRECTION_COLUMNS)


def export_results_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the normalised listings to CSV in source order and read the exported rows back."""
    work_path = resolve_work_folder(spark, work_dir)
    schema = write_csv(
        _normalize(spark, data_dir, "listings", work_path), f"{work_path}/csv"
    )
    columns = [
        "row_idx",
        "record_no",
        *CORE_COLUMNS,
        "preco",
        "descricao",
        *ESTIMATE_COLUMNS,
    ]
    exported = read_csv(spark, f"{work_path}/csv", schema)
    return select_or_null(exported, columns, "preco double, descricao string")


def _normalize_exports(
    spark: SparkSession, data_dir: str, work_dir: str | None, schema: ExportSchema
) -> DataFrame:
    work_path = resolve_work_folder(spark, work_dir)
    archive = Tables(spark, data_dir).read_spread("listing_files")
    write_text_files(
        archive.withColumnRenamed("layout", "subfolder"), f"{work_path}/exports"
    )
    return normalize_export_folder(
        spark,
        f"{work_path}/exports",
        sources_path=data_dir,
        store_path=open_store(spark, work_path).path,
        output_path=f"{work_path}/normalized/listing_files",
        quarantine_path=f"{work_path}/quarantine/listing_files",
        schema=schema,
    )


def _normalize(
    spark: SparkSession, data_dir: str, table: str, work_dir: str | None, **options: Any
) -> DataFrame:
    work_path = resolve_work_folder(spark, work_dir)
    return normalize_table(
        spark,
        Tables(spark, data_dir).path(table),
        sources_path=data_dir,
        store_path=open_store(spark, work_path).path,
        output_path=f"{work_path}/normalized/{table}",
        **options,
    )
