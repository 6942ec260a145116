"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from placewise.session import BROADCAST_BYTES, TASK_BYTES, TILE_ROWS
from placewise.sources import byte_ranges
from placewise.storage.files import with_fixed_ranges
from tests import odd_tables
from tests.plain.dataset import Dataset

RANGE_BYTES = "spark.sql.files.maxPartitionBytes"

# Low thresholds that force small test tables to use the query plans meant for very large inputs.
TINY_LIMITS = {
    BROADCAST_BYTES: "600",
    TASK_BYTES: "0",
    TILE_ROWS: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

pytest.register_assert_rewrite("tests.comparison", "tests.plain.guarantees")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The tests run thousands of tiny stages, so fixed overhead dominates the runtime.
        .config("spark.default.parallelism", "3")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return Dataset(odd_tables.write_tables(tmp_path_factory.mktemp("odd")))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_limits(configure):
    configure(TINY_LIMITS)


@pytest.fixture
def many_partitions(configure):
    """Prevent AQE from coalescing the tests' small shuffle partitions into one."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": "8"})


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request):
    """Run a test with both the default size limits (broadcast) and tiny limits (shuffle)."""
    if request.param == "shuffled":
        request.getfixturevalue("tiny_limits")
    return request.param


@pytest.fixture
def ranges_of(spark, monkeypatch):
    """Return a function that sets the split size of text files without affecting other scans."""

    def set_split_size(split_size):
        def with_custom_ranges(scan_df):
            spark.conf.set(RANGE_BYTES, split_size)
            try:
                return with_fixed_ranges(scan_df).coalesce(12)
            finally:
                spark.conf.unset(RANGE_BYTES)

        monkeypatch.setattr(byte_ranges, "with_fixed_ranges", with_custom_ranges)

    return set_split_size
