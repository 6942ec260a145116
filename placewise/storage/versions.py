"""Versioned tables stored as one Parquet folder per load.

A folder becomes visible only once Spark has committed it, and committed folders are immutable.
An interrupted load therefore leaves the table unchanged, and replaying a load is a no-op.
Concurrent writers are not supported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from placewise.storage import files


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._schema: StructType | None = None

    def folder(self, load_id: int) -> str:
        """Return the output folder for a load."""
        return f"{self.path}/load-{load_id}"

    def loads(self) -> list[int]:
        """Return the committed load IDs in ascending order."""
        markers = files.glob(self.spark, f"{self.path}/load-*/{files.COMMIT_MARKER}")
        return sorted(
            int(marker.split("/")[-2].removeprefix("load-")) for marker in markers
        )

    def _write(self, load_id: int, df: DataFrame) -> DataFrame:
        written_df = files.write_table(df, self.folder(load_id))
        self._schema = written_df.schema
        return written_df

    def _read(self, load_ids: list[int]) -> DataFrame:
        if not load_ids:
            raise FileNotFoundError(f"No complete table is stored at {self.path}.")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*map(self.folder, load_ids))


class SnapshotTable(_VersionedTable):
    """A table stored as full snapshots. The latest snapshot is current and can be appended to."""

    def read(self) -> DataFrame:
        """Read the current snapshot, including any appended rows."""
        snapshot_df = self._read(self.loads()[-1:])
        additions = self._additions()
        if not additions.loads():
            return snapshot_df
        return snapshot_df.unionByName(additions.read(), allowMissingColumns=True)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write `df` as a new snapshot and return the stored rows."""
        return self._write(max(self.loads(), default=-1) + 1, df)

    def extend(self, df: DataFrame) -> None:
        """Append rows to the current snapshot without rewriting it."""
        additions = self._additions()
        additions.append(len(additions.loads()), df)

    def _additions(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/added-to-{self.loads()[-1]}")


class AppendTable(_VersionedTable):
    """An append-only table."""

    def read(self) -> DataFrame:
        """Read all committed loads."""
        return self._read(self.loads())

    def read_before(self, load_id: int) -> DataFrame | None:
        """Read the loads before `load_id`, or return None if there are none."""
        earlier_ids = [
            committed_id for committed_id in self.loads() if committed_id < load_id
        ]
        return self._read(earlier_ids) if earlier_ids else None

    def append(self, load_id: int, df: DataFrame) -> DataFrame:
        """Append a load unless it is already committed, and return its stored rows."""
        if files.is_committed(self.spark, self.folder(load_id)):
            return self._read([load_id])
        return self._write(load_id, df)
