"""Tests for state persistence across runs and recovery from interrupted runs."""

import os
import re
import shutil
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from placewise.cli import main
from placewise.encoders.spelling import TRIGRAM_ENCODER
from placewise.jobs.catalog import all_jobs
from placewise.operators.dictionaries import CITIES
from placewise.operators.matching import NameMatcher
from placewise.plans.incremental import (
    Load,
    open_listings_table,
    update_match_cache,
    open_match_cache,
    iter_monthly_loads,
    rematch,
    upsert_listings,
)
from placewise.storage.store import Store
from placewise.storage.versions import SnapshotTable
from tests import odd_tables
from tests.comparison import assert_job_result
from tests.helpers import with_injected_failure, get_file_mtimes, stored_plans, table
from tests.odd_tables import START

VERSION_SCHEMA = "id int, row_idx int, atualizado_em timestamp_ntz"


@dataclass
class RecordingEncoder:
    """Trigram encoder wrapper that records the texts it embeds."""

    encoder_id: str = "recording"
    width: int = TRIGRAM_ENCODER.width
    seen: list = field(default_factory=list)

    def embed(self, df, column):
        self.seen += sorted(row[column] for row in df.collect())
        return TRIGRAM_ENCODER.embed(df, column)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def dictionary(spark, *keys):
    entries = [(key, key.title(), 10 * n) for n, key in enumerate(keys)]
    return table(spark, entries, "key string, value string, ord int")


def collect_keys(df):
    return [row.key for row in df.orderBy("ord").collect()]


def test_dictionary_is_built_once_unless_refreshed(spark, store):
    result = store.load_or_build(CITIES, lambda: dictionary(spark, "b", "a"))
    assert sorted(result.collect()) == [("a", "A", 1), ("b", "B", 0)]
    assert collect_keys(store.load_or_build(CITIES, pytest.fail)) == ["b", "a"]
    store.load_or_build(CITIES, lambda: dictionary(spark, "c"), refresh=True)
    assert collect_keys(store.load_or_build(CITIES, pytest.fail)) == ["c"]


def test_failed_build_leaves_no_dictionary(spark, store, tmp_path):
    with pytest.raises(Exception, match="is not true"):
        store.load_or_build(
            CITIES, lambda: with_injected_failure(dictionary(spark, "a"))
        )
    assert not get_file_mtimes(tmp_path)


def test_dictionary_without_success_marker_is_rebuilt(spark, store):
    store.save(CITIES, dictionary(spark, "half"))
    Path(store.dictionary(CITIES).folder(0), "_SUCCESS").unlink()
    assert collect_keys(
        store.load_or_build(CITIES, lambda: dictionary(spark, "a", "b"))
    ) == ["a", "b"]


def test_merge_edits_is_idempotent(spark, store):
    store.save(CITIES, dictionary(spark, "a", "b"))
    edits = table(
        spark,
        [(1, "z", CITIES, "Zê", 0, START), (1, "b", CITIES, "Bê", 1, START)],
        "file_id int, entry_key string, kind string, entry_value string, pos int, "
        "saved_at timestamp_ntz",
    )
    expected = [
        ("a", "A", 0, "built"),
        ("b", "Bê", 1, "updated"),
        ("z", "Zê", 2, "added"),
    ]
    assert sorted(store.merge_edits(CITIES, edits).collect()) == expected
    assert sorted(store.merge_edits(CITIES, edits).collect()) == expected


def test_each_key_is_embedded_once_per_encoder(spark, store):
    encoder = RecordingEncoder()
    other_encoder = RecordingEncoder("other")
    for keys in ("ab", "ab", "bc"):
        assert collect_keys(
            store.with_vectors(CITIES, dictionary(spark, *keys), encoder)
        ) == list(keys)
    store.with_vectors(CITIES, dictionary(spark, "a"), other_encoder)
    assert (encoder.seen, other_encoder.seen) == (["a", "b", "c"], ["a"])


def test_extending_dictionary_writes_only_new_entries(spark, store, tmp_path):
    store.extend(CITIES, dictionary(spark, "b", "a"))
    before = get_file_mtimes(tmp_path)
    for keys in ("dac", "dac", "e"):
        store.extend(CITIES, dictionary(spark, *keys))
    expected = [(key, key.title(), pos) for pos, key in enumerate("badce")]
    assert store.dictionary(CITIES).read().orderBy("ord").collect() == expected
    assert before.items() < get_file_mtimes(tmp_path).items()
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        == 5
    )
    assert collect_keys(
        store.load_or_build(CITIES, lambda: dictionary(spark, "z"), True)
    ) == ["z"]
    assert collect_keys(store.dictionary(CITIES).read()) == ["z"]


@pytest.fixture
def filled(spark, tmp_path):
    """Return a store with twelve vectors in four files, plus its encoder and dictionary."""
    store = Store(spark, f"{tmp_path}/store", file_rows=3)
    encoder = RecordingEncoder()
    entries = store.save(CITIES, dictionary(spark, *"abcdefghijkl")).coalesce(1)
    store.refresh_vectors(CITIES, entries, encoder)
    encoder.seen.clear()
    return store, encoder, entries


def overwrite_in_place(path, keeps_time):
    original_stat = path.stat()
    path.write_bytes(path.read_bytes()[::-1])
    os.utime(
        path,
        ns=(
            original_stat.st_atime_ns,
            original_stat.st_mtime_ns + (0 if keeps_time else 10**9),
        ),
    )


# Synthetic file corruption scenarios.
FILE_CORRUPTIONS = {
    "lost": Path.unlink,
    "emptied": lambda path: path.write_bytes(b""),
    "replaced": lambda path: path.write_text("not Parquet"),
    "altered": lambda path: overwrite_in_place(path, keeps_time=False),
    "altered without a trace": lambda path: overwrite_in_place(path, keeps_time=True),
}


@pytest.mark.parametrize("damage", FILE_CORRUPTIONS)
def test_only_keys_in_corrupt_file_are_reembedded(spark, filled, damage):
    store, encoder, entries = filled
    corrupt_path, *intact_paths = map(Path, store.vectors(CITIES, encoder).file_paths())
    affected_keys = sorted(pq.read_table(corrupt_path)["key"].to_pylist())
    FILE_CORRUPTIONS[damage](corrupt_path)
    repaired = Store(spark, store.path).with_vectors(CITIES, entries, encoder)
    assert sorted(repaired.collect()) == sorted(
        TRIGRAM_ENCODER.embed(entries, "key").collect()
    )
    assert encoder.seen == affected_keys and len(affected_keys) == 3
    assert [*map(Path, store.vectors(CITIES, encoder).file_paths())][:3] == intact_paths


def test_refresh_reads_no_vectors_and_repair_reads_all(filled):
    store, encoder, entries = filled
    with stored_plans() as plans:
        store.refresh_vectors(CITIES, entries, encoder)
    assert not re.search("ReadSchema: .*vector", "".join(plans))

    vectors = store.vectors(CITIES, encoder)
    corrupt_path = vectors.file_paths()[2]
    overwrite_in_place(Path(corrupt_path), keeps_time=True)
    assert vectors.drop_damaged() == []
    assert (
        store.repair_vectors(CITIES, encoder) == [corrupt_path]
        and len(encoder.seen) == 3
    )
    assert vectors.read().count() == 12 and Path(corrupt_path).exists()


def test_copied_store_and_corrupt_manifest_do_not_trigger_reembedding(
    spark, filled, tmp_path
):
    store, encoder, entries = filled
    copied_store = Store(
        spark,
        shutil.copytree(store.path, f"{tmp_path}/copy", copy_function=shutil.copy),
    )
    assert copied_store.refresh_vectors(CITIES, entries, encoder).count() == 12
    (manifest,) = Path(copied_store.path).rglob("1.json")
    manifest.write_text('{"schema"')
    assert (
        copied_store.refresh_vectors(CITIES, entries, encoder).count() == 12
        and encoder.seen == []
    )


def test_failed_append_or_transient_error_leaves_vectors_intact(
    spark, filled, monkeypatch
):
    store, encoder, entries = filled
    before = get_file_mtimes(Path(store.path))
    with pytest.raises(Exception, match="is not true"):
        store.vectors(CITIES, encoder).append(
            with_injected_failure(store.vectors(CITIES, encoder).read())
        )

    def raise_timeout(df):
        raise PySparkException("java.net.SocketTimeoutException: Read timed out")

    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="timed out"
    ):
        patch.setattr(type(entries), "checkpoint", raise_timeout)
        store.with_vectors(CITIES, entries, encoder)
    assert get_file_mtimes(Path(store.path)) == before
    assert (
        store.with_vectors(CITIES, entries, encoder).count() == 12
        and encoder.seen == []
    )


def test_cli_repairs_store(spark, store, capsys):
    store.refresh_vectors(
        CITIES, store.save(CITIES, dictionary(spark, "a")), TRIGRAM_ENCODER
    )
    Path(store.vectors(CITIES, TRIGRAM_ENCODER).file_paths()[-1]).unlink()
    main(["repair-vectors", f"--store={store.path}"])
    assert capsys.readouterr().out == "cidades: 1 damaged files replaced\n"
    assert store.vectors(CITIES, TRIGRAM_ENCODER).read().count() == 1


@pytest.mark.parametrize("name", ["upsert_normalized_listings", "extend_match_cache"])
def test_merges_late_arriving_rows_for_processed_months(spark, odd, tmp_path, name):
    job = all_jobs()[name]
    rows = odd_tables.get_table_rows("listings")
    initial_rows = [row for row in rows if row[0] < 100 or row[5] != "Belo Horizonte"]
    job(
        spark,
        odd_tables.write_tables(tmp_path, listings=initial_rows),
        f"{tmp_path}/work",
    )
    for _ in range(2):
        assert_job_result(
            name, job(spark, odd.folder, f"{tmp_path}/work").collect(), odd
        )


def test_recorded_but_incomplete_load_is_replayed(spark, tmp_path):
    def get_pending_loads(row_count, completed):
        rows = [(row_idx, START) for row_idx in range(row_count)]
        rows = table(spark, rows, "row_idx int, delivered_at timestamp_ntz")
        loads = iter_monthly_loads(rows, str(tmp_path), completed)
        return [
            (load.number, sorted(row.row_idx for row in load.rows.collect()))
            for load in loads
        ]

    assert get_pending_loads(2, completed=[]) == [(0, [0, 1])]
    assert get_pending_loads(3, completed=[]) == [(0, [0, 1]), (1, [2])]
    assert get_pending_loads(3, completed=[0, 1]) == []


def test_small_loads_are_compacted_without_rewriting_base_load(spark, tmp_path):
    versions = spark.range(50_000).selectExpr(
        "id", "id AS row_idx", "id AS atualizado_em"
    )
    upsert_listings(open_listings_table(spark, str(tmp_path)), 0, versions)
    base_files = get_file_mtimes(tmp_path)
    for load_id in range(1, 10):
        upsert_listings(
            open_listings_table(spark, str(tmp_path)), load_id, versions.limit(load_id)
        )
    merged = open_listings_table(spark, str(tmp_path)).read()
    assert merged.agg(count("*"), F.sum("n_versions")).first() == (50_000, 50_045)

    new_files = get_file_mtimes(tmp_path).items() - base_files.items()
    assert (
        sum(path.stat().st_size for path, _ in new_files)
        < sum(p.stat().st_size for p in base_files) / 10
    )
    assert len({Path(path).parent for path in merged.inputFiles()}) <= 5


def test_upserts_are_atomic_and_idempotent(spark, tmp_path):
    target = open_listings_table(spark, f"{tmp_path}/table")
    newer = table(spark, [(7, 1, START)], VERSION_SCHEMA)
    older = table(spark, [(7, 2, None)], VERSION_SCHEMA)
    upsert_listings(target, 1, newer)
    with pytest.raises(Exception, match="is not true"):
        upsert_listings(target, 3, with_injected_failure(older))
    assert target.read().collect() == [(7, 1, START, 1)]

    for load_id, df in [(3, older), (3, older), (1, newer)]:
        upsert_listings(target, load_id, df)
        assert target.read().collect() == [(7, 1, START, 2)]
    with pytest.raises(ValueError, match="older than load 3"):
        upsert_listings(target, 2, older)


def test_cache_update_matches_only_unseen_names(spark, tmp_path):
    encoder = RecordingEncoder()
    cache = open_match_cache(spark, str(tmp_path))
    matcher = NameMatcher(dictionary(spark, "ipira"), encoder)
    may, june = date(2024, 5, 1), date(2024, 6, 1)
    for month, names in [
        (may, ["Ipirá"]),
        (june, ["Ipirá", "IPIRA"]),
        (june, ["Ipirá", "IPIRA"]),
    ]:
        load = Load(month.month, month, table(spark, zip(names), "cidade string"))
        update_match_cache(cache, load, matcher)
    assert encoder.seen == ["ipira", "Ipirá", "IPIRA"]
    assert sorted(cache.read().collect()) == [
        ("IPIRA", "ipira", 0, june, june, 1),
        ("Ipirá", "ipira", 0, may, june, 2),
    ]


def test_rematch_updates_only_changed_matches(spark, tmp_path):
    matches = SnapshotTable(spark, str(tmp_path))
    rows = [("BH", 3, "ipira", "Ipirá", 2.0), ("Ipiro", 1, "ipira", "Ipirá", 0.8)]
    schema = "cidade string, n_listings bigint, city_key string, city_name string, distance double"
    matches.replace(table(spark, rows, schema))
    changes = rematch(matches, NameMatcher(dictionary(spark, "bh")))
    assert changes.collect() == [("BH", "ipira", "bh", 2.0, 0.0, 3)]
    assert sorted(matches.read().collect()) == [("BH", 3, "bh", "Bh", 0.0), rows[1]]
