"""Test that incremental loads and lookups access only the relevant buckets and files."""

import random
import re
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from placewise.jobs.common import open_run, open_store
from placewise.plans.growth import IncrementalDictionary
from placewise.plans.incremental import iter_new_loads
from placewise.session import BUCKET_BYTES
from placewise.storage.merged import MergedTable
from tests.helpers import get_file_mtimes, stored_plans, table
from tests.odd_tables import START


def totals(rows):
    return rows.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in rows.drop("key").columns)
    )


def open_totals_table(spark, folder):
    return MergedTable(spark, str(folder), ["key"], totals)


def extract_bucket_ids(paths):
    return {
        match[1] for path in paths if (match := re.search(r"_bucket=(\d+)", str(path)))
    }


def test_small_load_reads_and_writes_only_affected_buckets(spark, configure, tmp_path):
    configure({BUCKET_BYTES: "20000"})
    open_totals_table(spark, tmp_path).merge(
        0, spark.range(60_000).selectExpr("id key", "1L n")
    )
    merged = open_totals_table(spark, tmp_path)
    keys = table(spark, [(7,), (8,), (-1,)], "key int")
    affected_buckets = extract_bucket_ids(merged.read_matching(keys).inputFiles())
    assert (
        len(extract_bucket_ids(merged.read().inputFiles())) >= 16
        and 1 <= len(affected_buckets) <= 3
    )

    before = get_file_mtimes(tmp_path)
    for path in tmp_path.rglob("*.parquet"):
        if not extract_bucket_ids([path]) <= affected_buckets:
            path.write_text("Reading this file would fail.")
    for load_number in range(1, 6):
        merged.merge(load_number, keys.selectExpr("bigint(key) key", "1L n"))
    assert sorted(merged.read_matching(keys).collect()) == [(-1, 5), (7, 6), (8, 6)]
    new_files = get_file_mtimes(tmp_path).keys() - before.keys()
    assert extract_bucket_ids(new_files) == affected_buckets and any(
        "folded" in path.parts for path in new_files
    )


def test_bucket_splitting_and_compaction_preserve_rows(spark, configure, tmp_path):
    configure({BUCKET_BYTES: "6000"})
    rng = random.Random(0)
    expected = Counter()
    bucket_counts = []
    for load_number, size in enumerate([0, 50, 3000, 1, 0, 400, 9000, 3]):
        keys = rng.choices([None, *range(20_000)], k=size)
        expected.update(keys)
        df = table(spark, [(key, 1) for key in keys], "key bigint, n bigint")
        open_totals_table(spark, tmp_path).merge(load_number, df)
        current = open_totals_table(spark, tmp_path).read()
        assert dict(current.collect()) == expected
        bucket_counts.append(len(extract_bucket_ids(current.inputFiles())))
    assert (
        bucket_counts == sorted(bucket_counts)
        and bucket_counts[1] == 1 < bucket_counts[2] < bucket_counts[-1]
    )


def test_merge_supports_schema_evolution_and_detects_concurrent_writer(spark, tmp_path):
    writer = open_totals_table(spark, tmp_path)
    stale_writer = open_totals_table(spark, tmp_path)
    assert stale_writer.loads() == []
    with pytest.raises(FileNotFoundError):
        writer.read()
    writer.merge(0, table(spark, [(1, 1), (2, 1)], "key int, n bigint"))
    writer.merge(1, table(spark, [(1, 5)], "key int, m bigint"))
    with pytest.raises(FileExistsError, match="another run"):
        stale_writer.merge(0, table(spark, [(3, 1)], "key int, n bigint"))
    assert sorted(open_totals_table(spark, tmp_path).read().collect()) == [
        (1, 1, 5),
        (2, 1, None),
    ]


def test_ingested_files_are_not_reread(spark, tmp_path):
    path = tmp_path / "deliveries"
    completed_loads = []

    def write_delivery(*row_ids):
        rows = [(row_id, START + timedelta(days=row_id), "a") for row_id in row_ids]
        rows = table(
            spark, rows, "row_idx int, delivered_at timestamp_ntz, source string"
        )
        rows.coalesce(1).write.parquet(str(path), mode="append", partitionBy="source")

    def ingest(max_loads=None):
        opened_files, loaded_ids = [], []

        def prepare(df):
            opened_files.extend(df.inputFiles())
            return df.filter("source = 'a'")

        for load in iter_new_loads(
            spark, str(path), prepare, f"{tmp_path}/ledgers", completed_loads
        ):
            if len(loaded_ids) == max_loads:
                break
            completed_loads.append(load.number)
            loaded_ids.append(sorted(row.row_idx for row in load.rows.collect()))
        return len(opened_files), loaded_ids

    write_delivery(1, 2)
    assert ingest() == (1, [[1, 2]])
    write_delivery(2, 3, 40)
    assert ingest(max_loads=1) == (1, [[3]])
    assert ingest() == (1, [[40]])
    assert ingest() == (0, [])


def test_load_of_known_names_writes_only_cities_and_listings(spark, odd, tmp_path):
    run = open_run(spark, odd.folder, open_store(spark, str(tmp_path)))

    def add_load(load_number, *place):
        before = get_file_mtimes(tmp_path)
        df = table(
            spark, [(load_number, *place)], "row_idx int, cidade string, bairro string"
        )
        IncrementalDictionary(run, str(tmp_path)).add(
            load_number, date(2024, 1 + load_number, 1), df
        )
        assert before.items() <= get_file_mtimes(tmp_path).items()
        new_files = get_file_mtimes(tmp_path).keys() - before.keys()
        return {path.relative_to(tmp_path).parts[0] for path in new_files}

    add_load(0, "Belo Horizonte", "Fabricas")
    assert add_load(1, "sao joao del rei", None) == {
        "cities",
        "names",
        "store",
        "matches",
        "listings",
    }
    with stored_plans() as plans:
        assert add_load(2, "BELO HORIZONTE", "Fabricas") == {"cities", "listings"}
    assert not re.search("ReadSchema: .*(html|vector)", "".join(plans))
    rows = (
        IncrementalDictionary(run, str(tmp_path)).result().orderBy("row_idx").collect()
    )
    assert [(row.bairro_estimado, row.revised_month) for row in rows] == [
        ("Fábricas", date(2024, 2, 1)),
        (None, None),
        ("Fábricas", None),
    ]
