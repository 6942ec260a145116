"""Entry points for running the full pipeline on shared storage or building a single dictionary."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from placewise.concurrency import run_in_parallel
from placewise.config import (
    DIRECTORY_CONFIG,
    ESTIMATE_COLUMNS,
    LISTING_RULES,
    Directory,
    ListingRules,
)
from placewise.functions.columns import quoted
from placewise.operators.cleaning import exclude_ids
from placewise.operators.dictionaries import (
    CITIES,
    NEIGHBOURHOODS,
    city_dictionary,
    neighbourhood_dictionary,
)
from placewise.operators.sizes import inherit_size_estimate
from placewise.plans.normalization import Normalization
from placewise.sources.dictionary_files import read_dictionary_export
from placewise.sources.directory import (
    parse_city_pages,
    listed_names,
    filter_contiguous_pages,
    get_latest_state_pages,
)
from placewise.sources.further_fields import discover_fields, expand_fields
from placewise.sources.gazetteer import load_municipalities
from placewise.sources.listing_files import ExportSchema, load_folder
from placewise.sources.listings import read_listings
from placewise.sources.tables import Tables
from placewise.storage.files import is_within
from placewise.storage.store import Store

FULL_EXPORT_SCHEMA = ExportSchema(keeps_further=True)


def normalize_table(
    spark: SparkSession,
    input_path: str,
    *,
    store_path: str,
    output_path: str,
    sources_path: str | None = None,
    input_format: str = "parquet",
    input_schema: StructType | None = None,
    input_options: Mapping[str, str] | None = None,
    rules: ListingRules = LISTING_RULES,
    **options: Any,
) -> DataFrame:
    """Normalise the table at `input_path`, write the result and return the written table.

    `sources_path` contains `municipality_payloads.parquet` and `directory_pages.parquet`. It is
    optional if both dictionaries are already stored. `options` are passed to `Normalization`.
    The input format, schema and options (e.g. `sep` for CSV) are passed to `read_listings`.
    If the run fails, for example on corrupt input, existing output is left unchanged.
    """
    _validate_output_path(spark, output_path, input_path, store_path, sources_path)
    raw = read_listings(
        spark,
        input_path,
        input_format,
        input_schema,
        rules.row_column,
        **(input_options or {}),
    )
    if raw.columns == [rules.row_column] and raw.isEmpty():
        # No schema can be inferred from an empty file, so add the required columns.
        raw = raw.withColumns({name: lit("") for name in rules.required_columns[1:]})
    return _run_normalization(
        raw, sources_path, store_path, output_path, rules=rules, **options
    )


def normalize_export_folder(
    spark: SparkSession,
    input_folder: str,
    *,
    store_path: str,
    output_path: str,
    quarantine_path: str,
    sources_path: str | None = None,
    schema: ExportSchema = FULL_EXPORT_SCHEMA,
    extra_fields: Mapping[str, str] | None = None,
    most_common: int | None = None,
    rules: ListingRules = LISTING_RULES,
    **options: Any,
) -> DataFrame:
    """Normalise raw exports laid out as `<layout>/<file_id>.<extension>`. See `normalize_table`.

    Unreadable files and records are quarantined. Each output row keeps its `file_id` and `pos`,
    and `row_idx` is assigned before cleaning drops any records.

    If `schema` keeps extra fields, each becomes a column. `extra_fields` maps their names to types
    and defaults to every field populated in a non-test record, with no limit. If `most_common` is
    set, only that many become columns and the rest are stored in a single map column.
    """
    for target in (output_path, quarantine_path):
        _validate_output_path(spark, target, input_folder, store_path, sources_path)
    records = load_folder(spark, input_folder, quarantine_path, schema)
    if schema.keeps_further:
        if extra_fields is None:
            non_test_records = exclude_ids(records, rules.id_column, rules.excluded_ids)
            extra_fields = discover_fields(non_test_records, most_common)
        records = expand_fields(
            records, extra_fields, ESTIMATE_COLUMNS, most_common is not None
        )
    # Cleaning may drop only declared columns as empty; the rest were already selected on load.
    loader_columns = tuple(
        name for name in records.columns if name not in schema.fields
    )
    rules = replace(rules, loader_columns=loader_columns)
    return _run_normalization(
        records, sources_path, store_path, output_path, rules=rules, **options
    )


def load_exported_dictionaries(store: Store, folder: str) -> dict[str, DataFrame]:
    """Overwrite both stored dictionaries with the exports in `<folder>/<kind>` and return them.

    Both exports are fully read before writing, so an unreadable file leaves the store unchanged.
    """
    kinds = (CITIES, NEIGHBOURHOODS)
    spark = store.spark
    read_tasks = (
        partial(read_dictionary_export, spark, f"{folder}/{kind}") for kind in kinds
    )
    save_tasks = [
        partial(store.save, *args)
        for args in zip(kinds, run_in_parallel(spark, *read_tasks))
    ]
    return dict(zip(kinds, run_in_parallel(spark, *save_tasks)))


def build_cities(payloads: DataFrame, store: Store, report_path: str) -> DataFrame:
    """Rebuild and return the stored city dictionary, reporting any unreadable payloads."""
    names = load_municipalities(payloads, report_path)
    return store.save(CITIES, inherit_size_estimate(city_dictionary(names), names))


def build_neighbourhoods(
    matched_listings: DataFrame,
    fetches: DataFrame,
    store: Store,
    row_column: str = LISTING_RULES.row_column,
    directory: Directory = DIRECTORY_CONFIG,
) -> DataFrame:
    """Rebuild the neighbourhood dictionary from listings that already have a `city_key`.

    Cities are ordered by their minimum `row_column` value. Returns the stored dictionary.
    """
    cities = matched_listings.groupBy("city_key").agg(
        F.min(quoted(row_column)).alias("first_row")
    )
    pages = parse_city_pages(
        cities, fetches, get_latest_state_pages(fetches, directory), directory
    )
    names = listed_names(cities, filter_contiguous_pages(pages))
    return store.save(NEIGHBOURHOODS, neighbourhood_dictionary(names))


def _validate_output_path(
    spark: SparkSession, target: str, *input_paths: str | None
) -> None:
    for path in input_paths:
        if path and is_within(spark, path, target):
            raise ValueError(
                f"Replacing {target} would delete {path}; write somewhere else."
            )


def _run_normalization(
    raw: DataFrame,
    sources_path: str | None,
    store_path: str,
    output_path: str,
    **options: Any,
) -> DataFrame:
    spark = raw.sparkSession
    sources = Tables(spark, sources_path) if sources_path else None
    run = Normalization(
        raw, sources, Store(spark, store_path), single_scan=True, **options
    )
    return run.write(output_path)
