"""Persistent storage for dictionaries and their key embeddings, reused across runs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from placewise.encoders.base import Encoder
from placewise.operators.dictionaries import apply_edits, renumber_entries
from placewise.operators.nearest import VECTOR_COL
from placewise.operators.sizes import measure, materialize_with_size
from placewise.storage.vectors import ROWS_PER_FILE, VectorTable
from placewise.storage.versions import SnapshotTable


class Store:
    """A folder containing `dictionaries/<kind>` and `vectors/<kind>/<encoder_id>`.

    Each vector file holds at most `file_rows` rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, file_rows: int = ROWS_PER_FILE
    ) -> None:
        self.spark = spark
        self.path = path
        self._file_rows = file_rows

    def dictionary(self, kind: str) -> SnapshotTable:
        """Return the snapshot table for a dictionary."""
        return SnapshotTable(self.spark, f"{self.path}/dictionaries/{kind}")

    def has_dictionary(self, kind: str) -> bool:
        """Return whether the dictionary has a committed version."""
        return bool(self.dictionary(kind).loads())

    def save(self, kind: str, dictionary: DataFrame) -> DataFrame:
        """Renumber a dictionary's entries, save it and return the stored version."""
        return self.dictionary(kind).replace(renumber_entries(dictionary))

    def extend(self, kind: str, entries_df: DataFrame) -> None:
        """Append entries whose keys are not in the stored dictionary, preserving their order.

        Existing entries are not rewritten, so repeating the call with the same entries is a no-op.
        """
        if not self.has_dictionary(kind):
            self.save(kind, entries_df)
            return
        stored_df = self.dictionary(kind).read()
        new_df = materialize_with_size(entries_df.join(stored_df, "key", "left_anti"))
        if measure(new_df).rows:
            origin = {"origin": lit("built")} if "origin" in stored_df.columns else {}
            numbered_df = renumber_entries(new_df).withColumns(
                {"ord": col("ord") + stored_df.count(), **origin}
            )
            self.dictionary(kind).extend(numbered_df)

    def load_or_build(
        self, kind: str, build: Callable[[], DataFrame], refresh: bool = False
    ) -> DataFrame:
        """Return the stored dictionary, building it if none is committed or `refresh` is set.

        If the build fails, the error propagates and the store is unchanged.
        """
        if refresh or not self.has_dictionary(kind):
            return self.save(kind, build())
        return self.dictionary(kind).read()

    def merge_edits(self, kind: str, edits_df: DataFrame) -> DataFrame:
        """Upsert the manual edits for `kind` into the stored dictionary and return it."""
        kind_edits_df = edits_df.filter(col("kind") == kind)
        return self.save(kind, apply_edits(self.dictionary(kind).read(), kind_edits_df))

    def vectors(self, kind: str, encoder: Encoder) -> VectorTable:
        """Return the vector table for `encoder`. Vectors are never shared between encoders."""
        path = f"{self.path}/vectors/{kind}/{encoder.encoder_id}"
        return VectorTable(self.spark, path, self._file_rows)

    def with_vectors(
        self, kind: str, dictionary: DataFrame, encoder: Encoder
    ) -> DataFrame:
        """Join each dictionary key to its stored `vector`, embedding any missing keys.

        Only keys in the dictionary are joined, so stale vectors of removed keys are ignored.
        The result goes through `materialize_with_size`, so corruption that only surfaces on read
        is also repaired here.
        """

        def join_vectors() -> DataFrame:
            vectors_df = self._refreshed(kind, dictionary, encoder, None)
            return materialize_with_size(
                dictionary.join(vectors_df.select("key", VECTOR_COL), "key"), VECTOR_COL
            )

        return self._with_repair(kind, encoder, join_vectors)

    def refresh_vectors(
        self,
        kind: str,
        keys_df: DataFrame,
        encoder: Encoder,
        added_by: int | None = None,
    ) -> DataFrame:
        """Embed and append the keys not stored in any valid file. `key` values must be distinct.

        If `keys_df` has a `vector` column, embedding is skipped. Returns all `(key, vector,
        encoder_id, added_by)` rows. Only the key column of the stored rows is scanned.
        """
        refresh = partial(self._refreshed, kind, keys_df, encoder, added_by)
        return self._with_repair(kind, encoder, refresh)

    def repair_vectors(self, kind: str, encoder: Encoder) -> list[str]:
        """Verify every file's checksum and re-embed the keys of corrupt files.

        Returns the paths of those files, which are no longer part of the store.
        """
        corrupt_paths = self.vectors(kind, encoder).drop_damaged(thorough=True)
        self.refresh_vectors(kind, self.dictionary(kind).read(), encoder)
        return corrupt_paths

    def _with_repair(
        self, kind: str, encoder: Encoder, operation: Callable[[], DataFrame]
    ) -> DataFrame:
        """Run `operation`. If it fails and corrupt files are found, drop them and retry once."""
        try:
            return operation()
        except (PySparkException, Py4JJavaError):
            if not self.vectors(kind, encoder).drop_damaged(thorough=True):
                raise
        return operation()

    def _refreshed(
        self, kind: str, keys_df: DataFrame, encoder: Encoder, added_by: int | None
    ) -> DataFrame:
        table = self.vectors(kind, encoder)
        has_vectors = VECTOR_COL in keys_df.columns
        missing_df = (
            keys_df.select("key", VECTOR_COL) if has_vectors else keys_df.select("key")
        )
        table.drop_damaged()
        if (stored_df := table.read()) is not None:
            missing_df = materialize_with_size(
                missing_df.join(stored_df, "key", "left_anti"), VECTOR_COL
            )
            if not measure(missing_df, VECTOR_COL).rows:
                return stored_df
        metadata_cols = {
            "encoder_id": lit(encoder.encoder_id),
            "added_by": lit(added_by).cast("long"),
        }
        embedded_df = missing_df if has_vectors else encoder.embed(missing_df, "key")
        table.append(embedded_df.withColumns(metadata_cols))
        return table.read()
