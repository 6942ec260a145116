"""Shared streaming components: a base class for restartable jobs and a replay source."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from placewise.session import BATCH_BYTES, get_size_limit
from placewise.storage.files import escape_glob, get_size_bytes

_LANDING_FILE_ROWS = 500_000

# By default, the file source ignores files more than a week older than the newest it has seen.
_UNLIMITED_FILE_AGE = "36500d"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one `folder`.

    After a restart, Spark replays the unfinished micro-batch with the same batch ID. Each table
    tracks its committed IDs, so every batch is applied exactly once. No job sets a watermark,
    because listings can arrive months late and must not be dropped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the query with a trigger such as `processingTime="1 minute"`.

        Defaults to `availableNow`, which processes all available data and then stops.
        """
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.apply)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede `foreachBatch`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one prepared micro-batch. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed batch."""


def replay_as_stream(
    spark: SparkSession, path: str, landing_folder: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Replay columns of a Parquet table as a stream of micro-batches, e.g. for a backfill.

    A stream cannot split a file across batches, so each call first copies any new files into
    `landing_folder`, exactly once, as smaller files. Each batch reads at most
    `spark.placewise.batchBytes` or half the table, whichever is smaller.
    """
    source_df = spark.read.parquet(path).select(*columns)
    landing_path = f"{landing_folder}/rows"
    # A streaming source only accepts a single file, rather than a folder, if the path is a glob.
    parent, slash, name = escape_glob(path.rstrip("/")).rpartition("/")
    (
        spark.readStream.schema(source_df.schema)
        .option("maxFileAge", _UNLIMITED_FILE_AGE)
        .parquet(f"{parent}{slash}{{{name}}}")
        .writeStream.option("checkpointLocation", f"{landing_folder}/checkpoint")
        .option(
            "maxRecordsPerFile", min(source_df.count() // 3 + 1, _LANDING_FILE_ROWS)
        )
        .trigger(availableNow=True)
        .start(landing_path, "parquet")
        .awaitTermination()
    )
    batch_bytes = min(
        get_size_limit(spark, BATCH_BYTES), get_size_bytes(spark, landing_path) // 2
    )
    reader = spark.readStream.schema(source_df.schema)
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(landing_path)
