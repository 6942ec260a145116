"""Normalisation pipeline: clean listings, then match their cities and neighbourhoods.

    municipality lists -> city dictionary ------+
    listings -> clean -> distinct input cities -+-> city matches -> matched cities
    directory pages -> names for matched cities -> neighbourhood dictionary --+
    listings -> clean -> distinct input neighbourhoods -----------------------+-> matches

Only distinct names are shuffled, embedded and searched. Listings are scanned for their name
columns, then once in full for the final join and write, regardless of the number of matches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from placewise.concurrency import run_in_parallel, stage
from placewise.config import DIRECTORY_CONFIG, LISTING_RULES, Directory, ListingRules
from placewise.encoders.base import Encoder
from placewise.encoders.spelling import TRIGRAM_ENCODER
from placewise.functions.columns import require_columns
from placewise.operators import cleaning, matching
from placewise.operators.dictionaries import (
    CITIES,
    NEIGHBOURHOODS,
    city_dictionary,
    neighbourhood_dictionary,
)
from placewise.operators.lookup import lookup_join, lookup_joins
from placewise.operators.matching import NameMatcher
from placewise.operators.matrices import VECTOR_COL
from placewise.operators.sizes import materialize_with_size
from placewise.plans.canon import CanonicalDictionary
from placewise.plans.corrections import StoredResult
from placewise.session import repartition_across_cores
from placewise.sources.directory import (
    parse_city_pages,
    listed_names,
    filter_contiguous_pages,
    get_latest_state_pages,
)
from placewise.sources.gazetteer import parse_municipalities
from placewise.sources.tables import Tables
from placewise.storage.scratch import materialize
from placewise.storage.store import Store


@dataclass(eq=False)
class Normalization:
    """A normalisation run over `raw` listings. Each stage is evaluated lazily, at most once.

    `sources` provides the `municipality_payloads` and `directory_pages` tables. If `store` is set,
    dictionaries and key vectors are persisted and reused, and sources are read only when a
    dictionary is missing or `refresh` is set. Otherwise they are kept for this run only.

    With `single_scan`, both name columns are read and embedded together. This saves a scan of the
    listings when both columns are needed.
    """

    raw: DataFrame
    sources: Tables | None = None
    store: Store | None = None
    encoder: Encoder = TRIGRAM_ENCODER
    rules: ListingRules = LISTING_RULES
    directory: Directory = DIRECTORY_CONFIG
    refresh: bool = False
    single_scan: bool = False

    def __post_init__(self) -> None:
        require_columns(self.raw, self.rules.required_columns)

        def build_cities() -> DataFrame:
            return city_dictionary(
                parse_municipalities(
                    repartition_across_cores(self.source("municipality_payloads"))
                )
            )

        def build_neighbourhoods() -> DataFrame:
            return neighbourhood_dictionary(self.listed_names)

        common_args = self.encoder, self.store, self.refresh
        self._city_canon = CanonicalDictionary(CITIES, build_cities, *common_args)
        self._neighbourhood_canon = CanonicalDictionary(
            NEIGHBOURHOODS, build_neighbourhoods, *common_args
        )

    @property
    def spark(self) -> SparkSession:
        return self.raw.sparkSession

    def write(self, path: str) -> DataFrame:
        """Write the result to `path` and return the stored table.

        Existing output is replaced only after the write completes, and its reviewer corrections
        are reapplied.
        """
        return StoredResult(self.spark, path, self.rules.row_column).replace(
            self.result()
        )

    def result(self) -> DataFrame:
        """Return the `normalized` listings with empty columns dropped."""
        normalized, empty_columns = run_in_parallel(
            self.spark,
            lambda: self.normalized,
            lambda: cleaning.find_empty_columns(self.raw, self.rules),
        )
        return normalized.drop(*empty_columns)

    def with_estimates(self, listings: DataFrame) -> DataFrame:
        """Add `cidade_estimada` and `bairro_estimado` to a subset of the cleaned listings."""
        return matching.add_estimates(listings, *self._estimates, self.rules)

    def with_city(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        """Join the given `city_matches` columns to `df` on `cidade`."""
        return lookup_join(df, self.city_matches.select("cidade", *columns), "cidade")

    def with_neighbourhood(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        """Join the given `neighbourhood_matches` columns to `df` on `bairro`."""
        return lookup_join(
            df, self.neighbourhood_matches.select("bairro", *columns), "bairro"
        )

    def with_matches(self, df: DataFrame) -> DataFrame:
        """Add `city_key`, `city_distance`, `bairro_estimado` and its `distance` to `df`."""
        neighbourhoods = self.neighbourhood_matches.drop("n_listings")
        distance = col("distance").alias("city_distance")
        cities = self.city_matches.select("cidade", "city_key", distance)
        return lookup_joins(df, [(cities, ["cidade"]), (neighbourhoods, ["bairro"])])

    def dictionaries(self) -> dict[str, DataFrame]:
        """Return both dictionaries by kind, ensuring they are persisted if a store is set."""
        cities, neighbourhoods = run_in_parallel(
            self.spark,
            lambda: self.city_dictionary,
            lambda: self.neighbourhood_dictionary,
        )
        return {CITIES: cities, NEIGHBOURHOODS: neighbourhoods}

    def names_listed_by(self, cities: DataFrame) -> DataFrame:
        """Return the directory's neighbourhood names for a table of distinct `city_key` values."""
        return listed_names(cities, filter_contiguous_pages(self.pages_of(cities)))

    def pages_of(self, cities: DataFrame) -> DataFrame:
        """Parse only the latest fetch of each directory page for the given cities."""
        return parse_city_pages(cities, self.fetches, self.latest_pages, self.directory)

    def source(self, name: str) -> DataFrame:
        """Read a source table by name."""
        if self.sources is None:
            raise ValueError(
                f"This step needs the table {name}, but the run has no sources."
            )
        return self.sources.read(name)

    @stage
    def listings(self) -> DataFrame:
        """The cleaned listings with all their columns."""
        return cleaning.clean_rows(self.raw, self.rules)

    @property
    def city_dictionary(self) -> DataFrame:
        """The mapping from normalised city name to official spelling."""
        return self._city_canon.dictionary

    @property
    def city_matcher(self) -> NameMatcher:
        return self._city_canon.matcher

    @stage
    def typed_cities(self) -> DataFrame:
        """`(cidade, n_listings, first_row, vector)` for each distinct input city."""
        if self.single_scan:
            cities = self._typed_places.filter("is_city").drop("is_city")
            return cities.withColumnRenamed("name", "cidade")
        return self._embedded(
            matching.typed_cities(self.listings, self.rules), "cidade"
        )

    @stage
    def typed_neighbourhoods(self) -> DataFrame:
        """`(bairro, n_listings, vector)` for each distinct input neighbourhood."""
        if self.single_scan:
            names = self._typed_places.filter("not is_city")
            return names.select(col("name").alias("bairro"), "n_listings", VECTOR_COL)
        return self._embedded(
            matching.typed_neighbourhoods(self.listings, self.rules), "bairro"
        )

    def nearest_cities(self, k: int) -> DataFrame:
        """Return the top `k` matches per input city: `city_key`, `city_name`, `distance`, `rank`."""
        match_args = run_in_parallel(
            self.spark, lambda: self.typed_cities, lambda: self.city_matcher
        )
        return matching.match_cities(*match_args, k)

    @stage
    def city_matches(self) -> DataFrame:
        """The input cities with the `city_key`, `city_name` and `distance` of their best match."""
        return materialize(self.nearest_cities(1).drop("rank"))

    @stage
    def cities(self) -> DataFrame:
        """`(city_key, n_listings, first_row)` for each city matched by at least one listing."""
        return matching.aggregate_matched_cities(self.city_matches)

    @stage
    def fetches(self) -> DataFrame:
        """The crawled directory pages. File listing happens once per run."""
        return self.source("directory_pages")

    @stage
    def latest_pages(self) -> DataFrame:
        """The latest fetch of each candidate city page, excluding its HTML."""
        return get_latest_state_pages(self.fetches, self.directory)

    @stage
    def listed_names(self) -> DataFrame:
        """The matched cities with the `page`, `pos` and `name` of each directory entry."""
        cities, _ = run_in_parallel(
            self.spark, lambda: self.cities, lambda: self.latest_pages
        )
        return self.names_listed_by(cities)

    @property
    def neighbourhood_dictionary(self) -> DataFrame:
        """The mapping from neighbourhood name to the last city that lists it."""
        return self._neighbourhood_canon.dictionary

    @property
    def neighbourhood_matcher(self) -> NameMatcher:
        return self._neighbourhood_canon.matcher

    @stage
    def neighbourhood_matches(self) -> DataFrame:
        """`(bairro, n_listings, bairro_estimado, distance)` for each distinct input neighbourhood.

        Every dictionary entry is a match candidate, regardless of the listing's city.
        """
        names, matcher = run_in_parallel(
            self.spark,
            lambda: self.typed_neighbourhoods,
            lambda: self.neighbourhood_matcher,
        )
        return materialize_with_size(matching.match_neighbourhoods(names, matcher))

    @stage
    def normalized(self) -> DataFrame:
        """The cleaned listings with `cidade_estimada` and `bairro_estimado`."""
        return self.with_estimates(self.listings)

    @stage
    def _estimates(self) -> tuple[DataFrame, DataFrame]:
        """Estimates keyed by input name. New dictionaries are saved in parallel with matching."""
        cities, neighbourhoods, _ = run_in_parallel(
            self.spark,
            lambda: materialize_with_size(
                matching.match_official_cities(
                    self.city_matches, self._city_canon.entries
                )
            ),
            lambda: self.neighbourhood_matches,
            self.dictionaries,
        )
        return cities, neighbourhoods

    @stage
    def _typed_places(self) -> DataFrame:
        return self._embedded(
            matching.aggregate_place_names(self.listings, self.rules), "name"
        )

    def _embedded(self, names: DataFrame, column: str) -> DataFrame:
        return materialize(self.encoder.embed(repartition_across_cores(names), column))
