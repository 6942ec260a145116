"""Tests for scratch storage, task counts and parallel stages."""

import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from placewise.concurrency import run_in_parallel, stage
from placewise.session import task_count
from placewise.storage.scratch import (
    CHECKPOINT_DIR,
    get_run_folder,
    materialize_to_table,
    temporary_table,
    resolve_work_folder,
)


def make_stub_cluster_session(conf):
    """Return a minimal SparkSession stub for a two-core cluster."""
    context = SimpleNamespace(
        master="yarn", defaultParallelism=2, getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_work_folders_are_unique_and_under_checkpoint_dir():
    spark = make_stub_cluster_session({CHECKPOINT_DIR: "hdfs:///shared/"})
    first = resolve_work_folder(spark)
    second = resolve_work_folder(spark)
    assert first != second and first.startswith("hdfs:///shared/placewise-")


def test_scratch_tables_share_run_folder_and_temporary_tables_are_removed(spark):
    materialized_df = materialize_to_table(spark.range(3))
    with temporary_table(spark.range(2)) as temp_df:
        paths = [
            Path(urlparse(df.inputFiles()[0]).path) for df in (materialized_df, temp_df)
        ]
    assert {path.parent.parent for path in paths} == {Path(get_run_folder(spark))}
    assert [path.exists() for path in paths] == [True, False]


def test_work_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        resolve_work_folder(make_stub_cluster_session({}))


def test_task_count_is_max_of_shuffle_partitions_and_cores():
    configs = [{}, *({"spark.sql.shuffle.partitions": count} for count in ("1", "500"))]
    assert [task_count(make_stub_cluster_session(conf)) for conf in configs] == [
        2,
        2,
        500,
    ]


def test_stage_runs_once_under_concurrent_access(spark):
    class Run:
        calls = 0

        @stage
        def slow(self):
            self.calls += 1
            time.sleep(0.1)
            return self.calls

    run = Run()
    assert run_in_parallel(spark, *[lambda: run.slow] * 4) == [1] * 4


def test_parallel_steps_inherit_local_properties_and_propagate_errors(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "places")
    try:
        assert (
            run_in_parallel(spark, *[lambda: context.getLocalProperty("team")] * 2)
            == ["places"] * 2
        )
    finally:
        context.setLocalProperty("team", None)
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1, lambda: 1 / 0)
