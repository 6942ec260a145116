"""Incrementally extend the neighbourhood dictionary as loads introduce new cities."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, min_by, nvl, struct, when

from placewise.concurrency import run_in_parallel
from placewise.operators.dictionaries import NEIGHBOURHOODS, neighbourhood_dictionary
from placewise.operators.lookup import lookup_join
from placewise.operators.matching import (
    NameMatcher,
    match_neighbourhoods,
    typed_neighbourhoods,
    with_city_key,
)
from placewise.operators.matrices import VECTOR_COL
from placewise.operators.sizes import (
    measure,
    materialize_with_size,
    inherit_size_estimate,
)
from placewise.operators.skew import KEY_COUNT_COL, skew_joins
from placewise.plans.normalization import Normalization
from placewise.storage.merged import MergedTable, latest_by
from placewise.storage.versions import AppendTable

_MATCH_COLUMNS = ("bairro", "bairro_estimado", "distance")


class IncrementalDictionary:
    """Incrementally maintains a stored dictionary, its vectors and the matches of all loads.

    `run` provides the city matcher, directory and store; its listings are not used. Writes to each
    table in `folder` are idempotent per load, and the final write marks the load as complete. An
    interrupted load can therefore be resumed by resubmitting it.

    A load of known cities and names reads only those names' buckets and writes only its listings.
    Only unseen input names are matched against the full dictionary, and only new dictionary entries
    are compared with the stored matches. Neither case rewrites existing data.
    """

    def __init__(self, run: Normalization, folder: str) -> None:
        self._run = run
        self._cities = AppendTable(run.spark, f"{folder}/cities")
        self._names = MergedTable(
            run.spark, f"{folder}/names", ["key"], _deduplicate_entries
        )
        self._matches = MergedTable(
            run.spark, f"{folder}/matches", ["bairro"], latest_by("bairro")
        )
        self.listings = AppendTable(run.spark, f"{folder}/listings")

    def add(self, load_id: int, month: date, listings: DataFrame) -> None:
        """Ingest one load of cleaned listings. This is a no-op if the load is already complete."""
        if load_id in self.listings.loads():
            return
        matched_listings, name_counts = run_in_parallel(
            self._run.spark,
            lambda: with_city_key(listings, self._run.city_matcher),
            lambda: materialize_with_size(
                typed_neighbourhoods(listings).toDF("bairro", KEY_COUNT_COL)
            ),
        )
        names = inherit_size_estimate(name_counts.select("bairro"), name_counts)
        if load_id not in self._matches.loads():
            changes = self._changed_matches(
                names, self._harvest_new_cities(load_id, matched_listings)
            )
            if changes is not None:
                audit_columns = {"changed_month": lit(month), "load": lit(load_id)}
                self._matches.merge(load_id, changes.withColumns(audit_columns))

        estimates = self._matches.read_matching(names).select(
            "bairro", "bairro_estimado"
        )
        lookup = materialize_with_size(name_counts.join(estimates, "bairro")), [
            "bairro"
        ]
        first_estimate = col("bairro_estimado").alias("first_estimate")
        first_load = lit(load_id).alias("first_load")
        joined = skew_joins(matched_listings, [lookup], "row_idx")
        self.listings.append(
            load_id,
            joined.select("row_idx", "city_key", "bairro", first_estimate, first_load),
        )

    def result(self) -> DataFrame:
        """Return every listing with its first and current estimates and the month of its last revision."""
        joined = lookup_join(
            self.listings.read(), materialize_with_size(self._matches.read()), "bairro"
        )
        revised_month = when(col("load") > col("first_load"), col("changed_month"))
        columns = ["row_idx", "city_key", "bairro", "first_estimate", "bairro_estimado"]
        return joined.select(*columns, revised_month.alias("revised_month"))

    def _harvest_new_cities(
        self, load_id: int, matched_listings: DataFrame
    ) -> DataFrame | None:
        """Store new dictionary entries from unseen cities and return them with their vectors, if any."""
        run = self._run
        known_cities = self._cities.read_before(load_id)
        cities = (
            matched_listings.groupBy("city_key")
            .agg(F.min("row_idx").alias("first_row"))
            .dropna()
        )
        unseen_cities = (
            cities.join(known_cities, "city_key", "anti") if known_cities else cities
        )
        new_cities = self._cities.append(load_id, unseen_cities)
        if known_cities and new_cities.isEmpty():
            return None

        entries = neighbourhood_dictionary(run.names_listed_by(new_cities))
        entries = materialize_with_size(
            entries.withColumn("ord", struct(lit(load_id).alias("load"), "ord"))
        )
        self._names.merge(load_id, entries)
        merged = self._names.read_matching(
            inherit_size_estimate(entries.select("key"), entries)
        )
        new_entries = materialize_with_size(
            run.encoder.embed(merged.filter(col("ord.load") == load_id), "key"),
            VECTOR_COL,
        )
        run_in_parallel(
            run.spark,
            lambda: run.store.extend(
                NEIGHBOURHOODS,
                inherit_size_estimate(new_entries.drop(VECTOR_COL), new_entries),
            ),
            lambda: run.store.refresh_vectors(NEIGHBOURHOODS, new_entries, run.encoder),
        )
        return new_entries if measure(new_entries, VECTOR_COL).rows else None

    def _changed_matches(
        self, names: DataFrame, new_entries: DataFrame | None
    ) -> DataFrame | None:
        """Match unseen names against the full dictionary, and known names against `new_entries` only.

        Existing matches are kept on ties.
        """
        store = self._run.store
        encoder = self._run.encoder
        changes = []
        is_first_load = not self._matches.loads()
        if not is_first_load:
            names = materialize_with_size(
                names.join(self._matches.read_matching(names), "bairro", "anti")
            )
        if is_first_load or measure(names).rows:
            dictionary = store.dictionary(NEIGHBOURHOODS).read()
            full_matcher = NameMatcher(
                store.with_vectors(NEIGHBOURHOODS, dictionary, encoder), encoder
            )
            changes.append(_match_names(names, full_matcher).select(*_MATCH_COLUMNS))
        if new_entries and not is_first_load:
            inexact = self._matches.read().filter(~col("distance").eqNullSafe(0.0))
            inexact = inexact.select("bairro", col("distance").alias("old_distance"))
            is_nearer = nvl(
                col("distance") < col("old_distance"), isnotnull("distance")
            )
            rematched = _match_names(inexact, NameMatcher(new_entries, encoder))
            changes.append(rematched.filter(is_nearer).select(*_MATCH_COLUMNS))
        return reduce(DataFrame.union, changes) if changes else None


def _match_names(names: DataFrame, matcher: NameMatcher) -> DataFrame:
    return match_neighbourhoods(matcher.embedded(names, "bairro"), matcher)


def _deduplicate_entries(entries: DataFrame) -> DataFrame:
    first_entry = min_by(struct("value", "ord"), "ord").alias("first")
    return entries.groupBy("key").agg(first_entry).select("key", "first.*")
