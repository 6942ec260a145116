"""Spark session setup and library configuration settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Size thresholds for plan selection. Larger inputs fall back to an exact, distributed plan.
BROADCAST_BYTES = "spark.placewise.broadcastBytes"
TASK_BYTES = "spark.placewise.taskBytes"
TILE_ROWS = "spark.placewise.tileRows"

# Maximum on-disk bytes per micro-batch when replaying a stream.
BATCH_BYTES = "spark.placewise.batchBytes"

# On-disk size above which a bucket of a merged table is split.
BUCKET_BYTES = "spark.placewise.bucketBytes"

_DEFAULT_LIMITS = {
    BROADCAST_BYTES: 64 << 20,
    TASK_BYTES: 256 << 20,
    TILE_ROWS: 16_384,
    BATCH_BYTES: 256 << 30,
    BUCKET_BYTES: 256 << 20,
}

# Settings applied by `build_session`. The last three affect performance only, not results.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "placewise") -> SparkSession:
    """Return a session for batch use; the master and resources come from `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def get_size_limit(spark: SparkSession, config_key: str) -> int:
    """Return the configured size limit for `config_key`, or its default if unset."""
    return int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a CPU-bound stage.

    Uses the shuffle partition count if set, since it reflects the expected data volume, with the
    default parallelism as a lower bound.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 1)
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition `df` round-robin to use all cores.

    Adaptive query execution sizes partitions by bytes, so small but CPU-intensive rows, such as
    names to match, would otherwise be processed by only a few tasks.
    """
    return df.repartition(task_count(df.sparkSession))
