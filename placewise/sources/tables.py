"""Read input tables stored in a data folder as `<name>.parquet` files or folders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from placewise.session import repartition_across_cores
from placewise.storage.files import count_files, get_size_bytes

_ROW_GROUP_BYTES = 128 << 20


@dataclass(frozen=True)
class Tables:
    """Reader for the tables in a data folder. Each table is accessed only on demand."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def read_spread(self, name: str) -> DataFrame:
        """Read a table whose rows are expensive to process, repartitioning it if needed.

        A scan cannot split a row group, so a table with too few bytes and files to provide one row
        group per core is repartitioned first. Other tables keep their input partitioning.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        df = self.read(name)
        is_small = (
            get_size_bytes(self.spark, self.path(name)) < num_cores * _ROW_GROUP_BYTES
        )
        has_few_files = count_files(self.spark, self.path(name)) < num_cores
        return repartition_across_cores(df) if is_small and has_few_files else df
