"""An appendable vector table with per-file integrity checks and repair.

A manifest records each file's size, modification time and checksum. Routine checks compare the
first two against a file listing without reading any vectors. A corrupt file is simply dropped from
the manifest, so only its keys become missing and are re-embedded.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index, xxhash64
from pyspark.sql.types import StructType

from placewise.storage import files
from placewise.storage.manifests import Manifests

log = logging.getLogger(__name__)

# Maximum vectors per file, which limits how many are lost when one file is corrupted.
ROWS_PER_FILE = 16_384


class VectorFile(NamedTuple):
    bytes: int
    modified: int
    checksum: int


class VectorTable:
    """A table of one encoder's vectors, stored at `path`."""

    def __init__(
        self, spark: SparkSession, path: str, file_rows: int = ROWS_PER_FILE
    ) -> None:
        self.spark, self.path = spark, path
        self._manifests = Manifests(spark, path)
        self._file_rows = file_rows

    def exists(self) -> bool:
        """Return whether the table has a committed manifest."""
        return bool(self._manifests.numbers())

    def file_paths(self) -> list[str]:
        """Return the data file paths, oldest first."""
        return [f"{self.path}/{name}" for name in self._current()[1]]

    def read(self) -> DataFrame | None:
        """Return the stored rows, or None if the table has no files."""
        schema, entries = self._current()
        paths = (f"{self.path}/{name}" for name in entries)
        return self.spark.read.schema(schema).parquet(*paths) if entries else None

    def append(self, df: DataFrame) -> None:
        """Append rows as new files. An interrupted write leaves the table unchanged."""
        batch_folder = f"batch-{files.generate_unique_name()}"
        written_df = files.write_table(
            df, f"{self.path}/{batch_folder}", maxRecordsPerFile=self._file_rows
        )
        statuses = self._listing(batch_folder)
        checksums = self._checksums(statuses)
        new_entries = {
            name: VectorFile(*statuses[name], checksums[name])
            for name in sorted(statuses)
        }
        self._commit(written_df.schema, self._current()[1] | new_entries)

    def drop_damaged(self, thorough: bool = False) -> list[str]:
        """Drop missing or corrupt files from the manifest and return their paths.

        By default, only files with the expected size but a different modification time (e.g. after
        copying the store) are checksummed. With `thorough`, all files of the expected size are,
        which also detects silent corruption. No files are deleted.
        """
        schema, entries = self._current()
        statuses = self._listing("batch-*") if entries else {}
        size_matches = [
            name
            for name in entries
            if name in statuses and statuses[name][0] == entries[name].bytes
        ]
        to_verify = [
            name
            for name in size_matches
            if thorough or statuses[name][1] != entries[name].modified
        ]
        checksums = {
            name: entries[name].checksum for name in size_matches
        } | self._checksums(to_verify)
        valid_entries = {
            name: VectorFile(*statuses[name], checksums[name])
            for name in size_matches
            if checksums[name] == entries[name].checksum
        }
        if valid_entries != entries:
            self._commit(schema, valid_entries)
        dropped_paths = [
            f"{self.path}/{name}" for name in entries if name not in valid_entries
        ]
        for path in dropped_paths:
            log.warning("%s is lost or damaged; its keys will be embedded again", path)
        return dropped_paths

    def _current(self) -> tuple[StructType | None, dict[str, VectorFile]]:
        """Load the latest readable manifest. Falling back to an older one only omits vectors."""
        for version in reversed(self._manifests.numbers()):
            try:
                manifest = self._manifests.read(version)
            except (ValueError, Py4JJavaError) as error:
                if isinstance(error, Py4JJavaError) and "ChecksumException" not in str(
                    error
                ):
                    raise
                log.warning(
                    "Passing over the damaged manifest %d of %s", version, self.path
                )
            else:
                entries = {
                    name: VectorFile(*entry)
                    for name, entry in manifest["files"].items()
                }
                return StructType.fromJson(manifest["schema"]), entries
        return None, {}

    def _commit(self, schema: StructType, entries: dict[str, VectorFile]) -> None:
        version = max(self._manifests.numbers(), default=-1) + 1
        self._manifests.commit(
            version, {"schema": schema.jsonValue(), "files": entries}
        )

    def _listing(self, batch_pattern: str) -> dict[str, tuple[int, int]]:
        """Return each file's size and modification time, keyed by its table-relative path."""
        statuses = files.list_file_statuses(
            self.spark, f"{files.escape_glob(self.path)}/{batch_pattern}/*.parquet"
        )
        return {
            "/".join(path.split("/")[-2:]): (size, mtime)
            for path, size, mtime in statuses
        }

    def _checksums(self, names: Collection[str]) -> dict[str, int]:
        if not names:
            return {}
        reader = self.spark.read.format("binaryFile").options(
            **files.NO_LOCAL_CHECKSUMS
        )
        files_df = reader.load([f"{self.path}/{name}" for name in names])
        checksums_df = files_df.select(
            substring_index("path", "/", -2), xxhash64("content")
        )
        return dict(checksums_df.collect())
