"""Tests comparing salted joins with standard joins."""

import re

import pytest
from pyspark.sql.functions import concat, count, lit, spark_partition_id

from placewise.jobs.common import RESULT_COLUMNS
from placewise.operators.skew import KEY_COUNT_COL, skew_joins
from placewise.plans.runs import normalize_table
from placewise.session import BROADCAST_BYTES
from placewise.storage.scratch import materialize_to_table
from tests.comparison import assert_job_result, assert_same_rows
from tests.helpers import stored_plans


def build_key_counts(df, key_col, value_col):
    """Return a lookup table with a row count and a value per distinct key, and its join keys."""
    key_counts = df.groupBy(f"`{key_col}`").agg(count("*").alias(KEY_COUNT_COL))
    return materialize_to_table(
        key_counts.withColumn(value_col, concat(lit(value_col), f"`{key_col}`"))
    ), [key_col]


@pytest.mark.parametrize(
    "limit", [0, 2000, 10**6], ids=["two shuffled", "one shuffled", "none"]
)
def test_skew_joins_match_standard_left_joins(spark, configure, limit):
    configure(
        {BROADCAST_BYTES: str(limit), "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    df = spark.range(3000).selectExpr(
        "id",
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN id % 900 ELSE 7 END AS `a.key`",
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN string(id % 9) ELSE 'hot' END AS b",
    )
    lookup_a = build_key_counts(df.filter("id < 500"), "a.key", "x y")[0]
    lookup_b = build_key_counts(df, "b", "z")[0]
    joined = skew_joins(df, [(lookup_a, ["a.key"]), (lookup_b, ["b"])], "id")
    expected = df.join(lookup_a.drop(KEY_COUNT_COL), "a.key", "left").join(
        lookup_b.drop(KEY_COUNT_COL), "b", "left"
    )
    assert joined.columns == ["id", "a.key", "b", "x y", "z"]
    assert_same_rows(
        joined.collect(), expected.select("id", "`a.key`", "b", "x y", "z").collect()
    )


@pytest.mark.parametrize("keys", ["a", "ab"])
def test_hot_and_null_keys_are_spread_across_partitions(
    spark, tiny_limits, many_partitions, keys
):
    df = spark.range(48_000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 2000 END AS a",
        "if(id % 6 < 5, 0, id % 1999) AS b",
    )
    joined = skew_joins(
        df, [build_key_counts(df, key, f"of_{key}") for key in keys], "id"
    )
    partition_counts = (
        joined.groupBy(spark_partition_id()).agg(count("*"), count("of_a")).collect()
    )
    assert (
        len(partition_counts) == 8
        and max(size for _, size, _ in partition_counts) < 1.6 * 48_000 / 8
    )
    assert sum(matched for _, _, matched in partition_counts) == 32_000


def test_large_run_scans_and_shuffles_full_listings_once(
    spark, odd, configure, tmp_path
):
    configure({BROADCAST_BYTES: "600", "spark.sql.maxMetadataStringLength": "2000"})
    paths = {"store_path": f"{tmp_path}/store", "output_path": f"{tmp_path}/out"}
    with stored_plans() as plans:
        result = normalize_table(
            spark, f"{odd.folder}/listings.parquet", sources_path=odd.folder, **paths
        )
    assert len(re.findall("ReadSchema: .*descricao", "\n".join(plans))) == 1
    assert len(re.findall(r"\) Exchange\nInput .*\bdescricao#", "\n".join(plans))) == 1
    assert_job_result(
        "normalize_listings", result.select(*RESULT_COLUMNS).collect(), odd
    )
