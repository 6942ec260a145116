"""Load or build the dictionary of canonical names of one kind for a run."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from placewise.concurrency import run_in_parallel, stage
from placewise.encoders.base import Encoder
from placewise.encoders.spelling import TRIGRAM_ENCODER
from placewise.operators.matching import NameMatcher
from placewise.operators.matrices import VECTOR_COL
from placewise.operators.sizes import materialize_with_size, inherit_size_estimate
from placewise.storage.store import Store


@dataclass(eq=False)
class CanonicalDictionary:
    """A dictionary and its matcher, both lazily initialized.

    With a `store`, the dictionary and its key vectors are persisted, and `build` is called only if
    the dictionary is missing or `refresh` is set. Otherwise they are cached for this object's lifetime.
    """

    kind: str
    build: Callable[[], DataFrame]
    encoder: Encoder = TRIGRAM_ENCODER
    store: Store | None = None
    refresh: bool = False

    @stage
    def entries(self) -> DataFrame:
        """The `(key, value, ord)` entries, available before a new dictionary is persisted."""
        if self._is_new:
            return inherit_size_estimate(self._built.drop(VECTOR_COL), self._built)
        return self.store.dictionary(self.kind).read().select("key", "value", "ord")

    @stage
    def dictionary(self) -> DataFrame:
        """The entries, persisted first if a store is configured."""
        if self.store is None or not self._is_new:
            return self.entries
        steps = [
            lambda: self.store.load_or_build(
                self.kind, lambda: self.entries, self.refresh
            )
        ]
        if VECTOR_COL in self._built.columns:
            steps.append(
                lambda: self.store.refresh_vectors(self.kind, self._built, self.encoder)
            )
        return run_in_parallel(self.store.spark, *steps)[0]

    @stage
    def matcher(self) -> NameMatcher:
        """The matcher for the entries."""
        if self.store is None or (self._is_new and VECTOR_COL in self._built.columns):
            return NameMatcher(self._built, self.encoder)
        embedded = self.store.with_vectors(self.kind, self.entries, self.encoder)
        return NameMatcher(embedded, self.encoder)

    @stage
    def _built(self) -> DataFrame:
        """Newly built entries, embedded if the store has no vectors so matching need not wait for the write."""
        entries = self.build()
        if self.store and not self.store.vectors(self.kind, self.encoder).exists():
            entries = self.encoder.embed(entries, "key")
        return materialize_with_size(entries, VECTOR_COL)

    @stage
    def _is_new(self) -> bool:
        return (
            self.store is None
            or self.refresh
            or not self.store.has_dictionary(self.kind)
        )
