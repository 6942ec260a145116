"""Versioned JSON manifests that list a table's data files.

Data files are written under unique names and become visible once a manifest lists them. Committing
a manifest is a single rename, so table updates are atomic. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from placewise.storage import files


class Manifests:
    """Reads and commits the manifests of the table at `path`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = f"{path}/manifests"

    def numbers(self) -> list[int]:
        """Return the committed manifest versions in ascending order."""
        paths = files.glob(self._spark, f"{files.escape_glob(self._folder)}/*.json")
        return sorted(
            int(path.rpartition("/")[2].removesuffix(".json")) for path in paths
        )

    def read(self, version: int) -> Any:
        """Read and parse the manifest for `version`."""
        return json.loads(
            files.read_bytes(self._spark, f"{self._folder}/{version}.json")
        )

    def commit(self, version: int, manifest: Any) -> None:
        """Commit a manifest. Fails if `version` exists, which detects concurrent writers."""
        temp_path = f"{self._folder}/{files.generate_unique_name()}.draft"
        path = f"{self._folder}/{version}.json"
        files.write_bytes(
            self._spark, temp_path, json.dumps(manifest, separators=(",", ":")).encode()
        )
        files.rename(self._spark, temp_path, path)
