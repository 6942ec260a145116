"""Jobs that build, edit and inspect the dictionaries of canonical names."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placewise.concurrency import run_in_parallel
from placewise.jobs.common import union_by_kind, open_run, open_store
from placewise.operators.aliases import resolve_chains
from placewise.operators.dictionaries import CITIES, apply_edits, city_dictionary
from placewise.plans.runs import build_cities, build_neighbourhoods
from placewise.reports import gazetteer
from placewise.sources.dictionary_files import extract_dictionary_entries, load_entries
from placewise.sources.gazetteer import load_municipalities, parse_municipalities
from placewise.sources.tables import Tables
from placewise.storage.export import write_dictionary_json
from placewise.storage.scratch import materialize, resolve_work_folder

_PAYLOAD_QUARANTINE_PATH = "quarantine/municipality_payloads"


def read_gazetteer(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Unpack the municipality downloads in order, and report those that cannot be read."""
    quarantine_path = (
        f"{resolve_work_folder(spark, work_dir)}/{_PAYLOAD_QUARANTINE_PATH}"
    )
    return load_municipalities(_read_payloads(spark, data_dir), quarantine_path)


def read_dictionary_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the curated JSON dictionaries as ordered entries; quarantine unreadable files."""
    return _load_dictionary_edits(
        spark, data_dir, resolve_work_folder(spark, work_dir)
    ).drop("saved_at")


def build_city_dictionary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build and store the ordered dictionary mapping folded city names to official spellings."""
    work = resolve_work_folder(spark, work_dir)
    dictionary_df = build_cities(
        _read_payloads(spark, data_dir),
        open_store(spark, work),
        f"{work}/{_PAYLOAD_QUARANTINE_PATH}",
    )
    return dictionary_df.toDF("city_key", "city_name", "ord")


def build_neighbourhood_dictionary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build and store the ordered dictionary of neighbourhoods for the cities in the listings."""
    run = open_run(spark, data_dir)
    store = open_store(spark, work_dir)
    # Each distinct raw city name is represented by its first listing.
    matched_df = run.city_matches.withColumnRenamed("first_row", "row_idx")
    dictionary_df = build_neighbourhoods(
        matched_df, run.source("directory_pages"), store
    )
    return dictionary_df.toDF("name", "city", "ord")


def merge_dictionary_edits(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the manual edits into both stored dictionaries, preserving entry order."""
    work = resolve_work_folder(spark, work_dir)
    store = open_store(spark, work)
    dictionaries, edits_df = run_in_parallel(
        spark,
        open_run(spark, data_dir, store).dictionaries,
        lambda: materialize(_load_dictionary_edits(spark, data_dir, work)),
    )
    merged_dfs = run_in_parallel(
        spark, *(partial(store.merge_edits, kind, edits_df) for kind in dictionaries)
    )
    return union_by_kind(dict(zip(dictionaries, merged_dfs)))


def export_dictionaries_json(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export both dictionaries as ordered JSON Lines for curators and return the exported rows."""
    work = resolve_work_folder(spark, work_dir)
    dictionaries = open_run(spark, data_dir, open_store(spark, work)).dictionaries()
    return union_by_kind(
        {
            kind: write_dictionary_json(dictionaries[kind], f"{work}/json/{kind}")
            for kind in dictionaries
        }
    )


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each city entry to its final name through aliases and former names; flag cycles."""
    tables = Tables(spark, data_dir)
    edits_df = extract_dictionary_entries(
        tables.read("dictionary_files").filter(col("kind") == CITIES)
    )
    dictionary_df = city_dictionary(
        parse_municipalities(tables.read("municipality_payloads"))
    )
    chains_df = resolve_chains(
        materialize(apply_edits(dictionary_df, edits_df).select("key", "value"))
    )
    return chains_df.withColumnRenamed("key", "entry_key")


def gazetteer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the municipalities that changed between downloads, to detect a stale dictionary."""
    return gazetteer.diff_downloads(
        parse_municipalities(_read_payloads(spark, data_dir))
    )


def city_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the municipalities that share a dictionary key, and the spelling that is kept."""
    return gazetteer.find_name_collisions(
        parse_municipalities(_read_payloads(spark, data_dir))
    )


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read_spread("municipality_payloads")


def _load_dictionary_edits(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    files_df = Tables(spark, data_dir).read("dictionary_files")
    return load_entries(files_df, f"{work}/quarantine/dictionary_files")
