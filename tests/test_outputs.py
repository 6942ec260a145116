"""Tests that results are replaced atomically and reviewer corrections are preserved."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import assert_true

from placewise.cli import main
from placewise.jobs.normalize import apply_match_reviews
from placewise.plans.corrections import StoredResult
from placewise.plans.runs import normalize_table
from placewise.storage import files
from placewise.storage.export import write_csv, write_dictionary_json
from placewise.storage.outputs import list_previous_results, publish_table, read_result
from tests.comparison import assert_job_result
from tests.helpers import get_file_mtimes, table
from tests.odd_tables import START

LISTING_SCHEMA = "n bigint, cidade_estimada string, bairro_estimado string"
REVIEW_SCHEMA = (
    "review_id bigint, n bigint, reviewed_at timestamp_ntz, city_name string, "
    "neighbourhood_name string"
)


def numbers(df):
    return sorted(row[0] for row in df.collect())


@pytest.mark.parametrize("write", [publish_table, write_csv, write_dictionary_json])
def test_failed_write_preserves_previous_result(spark, tmp_path, write):
    df = spark.range(100, numPartitions=4).selectExpr("id row_idx", "id ord")
    write(df, f"{tmp_path}/out")
    before = get_file_mtimes(tmp_path / "out")
    with pytest.raises(Exception, match="is not true"):
        write(
            df.withColumn("x", assert_true(df.ord < 90).cast("int")), f"{tmp_path}/out"
        )
    assert get_file_mtimes(tmp_path / "out") == before and not list_previous_results(
        spark, f"{tmp_path}/out"
    )


def test_publish_can_overwrite_its_own_input(spark, tmp_path):
    result = publish_table(spark.range(2), path := f"{tmp_path}/my out/")
    for _ in range(2):
        result = publish_table(result.selectExpr("id + 10 id"), path)
    assert numbers(result) == numbers(spark.read.parquet(path)) == [20, 21]
    previous_results = [
        numbers(spark.read.parquet(folder))
        for folder in list_previous_results(spark, path)
    ]
    assert previous_results == [[0, 1], [10, 11]]
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 2


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_interrupted_publish_leaves_complete_result(
    spark, tmp_path, monkeypatch, renames
):
    publish_table(spark.range(2), path := f"{tmp_path}/out")
    allowed_renames = iter([files.rename] * renames)

    def fail_rename(*_):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(
            files, "rename", lambda *paths: next(allowed_renames, fail_rename)(*paths)
        )
        publish_table(spark.range(3), path)
    assert read_result(spark, path).count() == (3 if renames == 2 else 2)
    assert publish_table(spark.range(4), path).count() == 4


def test_review_results_are_independent_of_order_and_batching(
    spark, tmp_path, either_plan
):
    listings = table(spark, [(n, "Ipirá", "Centro") for n in range(5)], LISTING_SCHEMA)
    next_day = START + timedelta(days=1)
    reviews = [
        (9, 0, START, "Older", "Older"),
        (1, 0, next_day, " not in any dictionary ", None),
        (2, 1, START, "Lesser id", "Lesser id"),
        (3, 1, START, None, "Savassi"),
        (4, 2, START, None, None),
        (4, 2, START, None, None),
        (5, 77, START, "Unknown listing", ""),
    ]
    expected = [
        (0, "Ipirá", "Centro", 1, " not in any dictionary ", None),
        (1, "Ipirá", "Centro", 3, None, "Savassi"),
        (2, "Ipirá", "Centro", 4, None, None),
        *((n, "Ipirá", "Centro", None, "Ipirá", "Centro") for n in (3, 4)),
    ]
    random.Random(either_plan).shuffle(reviews)
    result = StoredResult(spark, f"{tmp_path}/out", "n")
    assert result.replace(listings).columns == listings.columns == result.read().columns
    result.apply(table(spark, reviews[:2], REVIEW_SCHEMA))
    output_mtimes = get_file_mtimes(tmp_path / "out")
    for batch in (reviews[2:5], reviews[4:]):
        result.record(table(spark, batch, REVIEW_SCHEMA))
    assert (
        sorted(result.read().collect()) == expected
        and get_file_mtimes(tmp_path / "out") == output_mtimes
    )

    table(spark, reviews, REVIEW_SCHEMA).write.parquet(f"{tmp_path}/reviews")
    main(["apply-reviews", f"{tmp_path}/reviews", result.path, "--row-column=n"])
    assert sorted(spark.read.parquet(result.path).collect()) == expected
    before = get_file_mtimes(tmp_path)
    assert (
        sorted(result.apply(table(spark, reviews, REVIEW_SCHEMA)).collect()) == expected
    )
    assert get_file_mtimes(tmp_path) == before


def test_corrections_persist_across_successful_and_failed_runs(spark, odd, tmp_path):
    columns = apply_match_reviews(spark, odd.folder, str(tmp_path)).columns
    paths = {
        "store_path": f"{tmp_path}/store",
        "output_path": f"{tmp_path}/normalized/listings",
    }
    rerun_result = normalize_table(spark, f"{odd.folder}/listings.parquet", **paths)
    assert_job_result(
        "apply_match_reviews", rerun_result.select(columns).collect(), odd
    )

    # Simulate a truncated input file.
    (tmp_path / "cut off.json").write_text('[{"cidade": "Ipirá"}, {"cid')
    before = get_file_mtimes(tmp_path)
    with pytest.raises(ValueError, match="not a JSON array"):
        normalize_table(spark, f"{tmp_path}/cut off.json", input_format="json", **paths)
    assert get_file_mtimes(tmp_path) == before
