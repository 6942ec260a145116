"""Run the streaming jobs over a stored table, replayed as micro-batches.

When rerun with the same `work_dir`, a job resumes from its checkpoint. For a live source, pass
the stream to the job's class in `placewise.streaming`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from placewise.jobs.common import CORE_COLUMNS, RESULT_COLUMNS, open_run, open_store
from placewise.operators.dictionaries import city_dictionary
from placewise.operators.matching import NameMatcher
from placewise.sources.gazetteer import parse_municipalities
from placewise.sources.tables import Tables
from placewise.storage.scratch import materialize, resolve_work_folder
from placewise.streaming.base import StreamJob, replay_as_stream
from placewise.streaming.counts import ActiveListings, DailyCityCounts, UnknownSpellings
from placewise.streaming.directory import DirectoryHarvest
from placewise.streaming.listings import ExportFiles, NormalizedListings

_COUNTED_COLUMNS = ("row_idx", "delivered_at", "atualizado_em", *CORE_COLUMNS)


def stream_normalize_listings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Normalise incoming listings against the stored dictionaries and append the results."""
    work_path = resolve_work_folder(spark, work_dir)
    run = open_run(spark, data_dir, open_store(spark, work_path))
    job = NormalizedListings(spark, _folder(spark, work_path, "normalized"), run)
    return _replay_and_catch_up(job, data_dir, "listings").select(*RESULT_COLUMNS)


def stream_listing_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest export files of any layout as they arrive and match their records to cities."""
    city_matcher = NameMatcher(_city_dictionary(spark, data_dir))
    job = ExportFiles(spark, _folder(spark, work_dir, "export_files"), city_matcher)
    records = _replay_and_catch_up(job, data_dir, "listing_files")
    return records.select("file_id", "pos", "id", "cidade", "city_key")


def stream_directory_harvest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the latest names per place, handling late, duplicate and out-of-order pages."""
    job = DirectoryHarvest(spark, _folder(spark, work_dir, "directory"))
    return _replay_and_catch_up(job, data_dir, "directory_pages")


def stream_daily_city_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count listing updates by city and update date, reporting late arrivals separately."""
    city_matcher = NameMatcher(_city_dictionary(spark, data_dir))
    job = DailyCityCounts(spark, _folder(spark, work_dir, "daily_counts"), city_matcher)
    return _replay_and_catch_up(job, data_dir, "listings", _COUNTED_COLUMNS)


def stream_unknown_spellings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track city spellings missing from the dictionary, with counts and a suggested match."""
    dictionary = _city_dictionary(spark, data_dir)
    folder = _folder(spark, work_dir, "unknown_spellings")
    job = UnknownSpellings(spark, folder, dictionary, NameMatcher(dictionary))
    return _replay_and_catch_up(job, data_dir, "listings", _COUNTED_COLUMNS)


def stream_active_listings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain active listing counts by city as updates relocate or deactivate listings."""
    city_matcher = NameMatcher(_city_dictionary(spark, data_dir))
    job = ActiveListings(
        spark, _folder(spark, work_dir, "active_listings"), city_matcher
    )
    return _replay_and_catch_up(job, data_dir, "listings", _COUNTED_COLUMNS)


def _city_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    payloads = Tables(spark, data_dir).read("municipality_payloads")
    return materialize(city_dictionary(parse_municipalities(payloads)))


def _folder(spark: SparkSession, work_dir: str | None, name: str) -> str:
    return f"{resolve_work_folder(spark, work_dir)}/streams/{name}"


def _replay_and_catch_up(
    job: StreamJob, data_dir: str, table_name: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    path = Tables(job.spark, data_dir).path(table_name)
    return job.catch_up(
        replay_as_stream(job.spark, path, f"{job.folder}/landing", columns)
    )
