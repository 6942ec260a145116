"""Tests that streaming jobs neither lose nor duplicate records after a crash and restart."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from placewise.jobs.catalog import all_jobs
from placewise.jobs.common import RESULT_COLUMNS, open_run, open_store
from placewise.streaming.counts import ActiveListings, DailyCityCounts, UnknownSpellings
from placewise.streaming.directory import DirectoryHarvest
from placewise.streaming.listings import ExportFiles, NormalizedListings
from tests import odd_tables
from tests.comparison import assert_job_result
from tests.helpers import table
from tests.odd_tables import START, build_page_html, url

STREAMS = {
    "stream_normalize_listings": (NormalizedListings, "listings", lambda run: [run]),
    "stream_listing_files": (
        ExportFiles,
        "listing_files",
        lambda run: [run.city_matcher],
    ),
    "stream_directory_harvest": (DirectoryHarvest, "directory_pages", lambda run: []),
    "stream_daily_city_counts": (
        DailyCityCounts,
        "listings",
        lambda run: [run.city_matcher],
    ),
    "stream_active_listings": (
        ActiveListings,
        "listings",
        lambda run: [run.city_matcher],
    ),
    "stream_unknown_spellings": (
        UnknownSpellings,
        "listings",
        lambda run: [run.city_dictionary, run.city_matcher],
    ),
}
COMPARED_COLUMNS = {
    "stream_normalize_listings": RESULT_COLUMNS,
    "stream_listing_files": ["file_id", "pos", "id", "cidade", "city_key"],
}


@pytest.fixture(scope="module")
def run(spark, odd):
    return open_run(spark, odd.folder)


@pytest.mark.parametrize("name", STREAMS)
def test_restart_recovers_from_written_but_uncommitted_batch(
    spark, odd, run, tmp_path, name
):
    job_class, source, get_job_args = STREAMS[name]

    class CrashingJob(job_class):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise RuntimeError("power cut")

    rows = odd_tables.get_table_rows(source)
    input_dir = tmp_path / "inbox"
    random.Random(0).shuffle(rows)
    input_dir.mkdir()
    stream = spark.readStream.schema(run.source(source).schema).parquet(str(input_dir))

    odd_tables.write_table(input_dir / "first.parquet", source, rows[::2])
    with pytest.raises(StreamingQueryException, match="power cut"):
        CrashingJob(spark, f"{tmp_path}/job", *get_job_args(run)).catch_up(stream)
    odd_tables.write_table(input_dir / "second.parquet", source, rows[1::2])
    result = job_class(spark, f"{tmp_path}/job", *get_job_args(run)).catch_up(stream)
    assert_job_result(
        name, result.select(*COMPARED_COLUMNS.get(name, ["*"])).collect(), odd
    )


@pytest.mark.parametrize("name", STREAMS)
def test_rerun_ingests_only_new_files(spark, odd, tmp_path, name):
    source = STREAMS[name][1]
    data_dir = tmp_path / "data"
    work_dir = f"{tmp_path}/work"
    (data_dir / f"{source}.parquet").mkdir(parents=True)
    for table_name in odd_tables.SCHEMAS.keys() - {source}:
        (data_dir / f"{table_name}.parquet").symlink_to(
            f"{odd.folder}/{table_name}.parquet"
        )
    if name == "stream_normalize_listings":
        open_run(spark, odd.folder, open_store(spark, work_dir)).dictionaries()

    for file_idx in range(3):
        path = data_dir / f"{source}.parquet" / f"{file_idx}.parquet"
        odd_tables.write_table(
            path, source, odd_tables.get_table_rows(source)[file_idx::3]
        )
        if file_idx == 2:
            os.utime(path, (1e9, 1e9))
        result = all_jobs()[name](spark, str(data_dir), work_dir)
    assert_job_result(name, result.collect(), odd)
    assert len(list(tmp_path.glob("work/streams/*/checkpoint/commits/[0-9]*"))) > 3


def test_page_updates_include_or_retract_subsequent_pages(spark, tmp_path):
    job = DirectoryHarvest(spark, str(tmp_path))
    schema = "fetch_id bigint, url string, fetched_at timestamp_ntz, html string"
    fetches = [
        (5, 2, build_page_html("b"), []),
        (6, 1, build_page_html("a"), ["a", "b"]),
        (1, 1, build_page_html("older"), ["a", "b"]),
        (7, 1, build_page_html(), []),
    ]
    for batch_id, (fetch_id, page_number, html, expected_names) in enumerate(fetches):
        batch = table(
            spark, [(fetch_id, url("ipira", page_number), START, html)], schema
        )
        job.apply(job.prepare(batch), batch_id)
        assert sorted(row.name for row in job.result().collect()) == expected_names


def test_counts_reflect_latest_listing_version_across_batches(spark, run, tmp_path):
    job = ActiveListings(spark, f"{tmp_path}/job", run.city_matcher)
    schema = (
        "row_idx bigint, id bigint, id_modalidade int, status int, cidade string, bairro string, "
        "atualizado_em timestamp_ntz"
    )
    far_future = START.replace(year=9000)
    steps = [
        ((5, -7, 1, 1, "Ipirá", None, None), ("ipira", 1, 1)),
        ((2, -7, 1, 2, "Uberlândia", None, far_future), ("uberlandia", 1, 0)),
        ((9, -7, 1, 1, "Ipirá", None, START), ("uberlandia", 1, 0)),
    ]
    for version, expected_counts in steps:
        table(spark, [version], schema).write.parquet(
            f"{tmp_path}/inbox", mode="append"
        )
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/inbox")
        assert job.catch_up(stream).collect() == [expected_counts]
