"""Streaming jobs that clean and match incoming listings and append them to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placewise.concurrency import run_in_parallel
from placewise.config import TEST_IDS
from placewise.operators import matching
from placewise.operators.cleaning import clean_rows, exclude_ids, require_values
from placewise.operators.matching import NameMatcher, with_city_key
from placewise.operators.sizes import materialize_with_size
from placewise.plans.normalization import Normalization
from placewise.sources.listing_files import (
    get_valid_records,
    parse_files,
    get_rejected_records,
)
from placewise.storage.scratch import temporary_table
from placewise.storage.versions import AppendTable
from placewise.streaming.base import StreamJob


class NormalizedListings(StreamJob):
    """Normalises listings against the static dictionaries of `batch_run`.

    All-null columns are retained, since later micro-batches may populate them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, batch_run: Normalization
    ) -> None:
        super().__init__(spark, folder)
        self._neighbourhoods, self._cities, _ = run_in_parallel(
            spark,
            lambda: batch_run.neighbourhood_matcher,
            lambda: batch_run.city_matcher,
            batch_run.dictionaries,
        )
        self._rules = batch_run.rules
        self._city_dictionary = batch_run.city_dictionary
        self._table = AppendTable(spark, f"{folder}/listings")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clean_rows(stream_df, self._rules)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def match_cities() -> DataFrame:
            matches_df = matching.match_cities(
                matching.typed_cities(batch_df, self._rules), self._cities
            )
            return materialize_with_size(
                matching.match_official_cities(matches_df, self._city_dictionary)
            )

        def match_neighbourhoods() -> DataFrame:
            names_df = matching.typed_neighbourhoods(batch_df, self._rules)
            return materialize_with_size(
                matching.match_neighbourhoods(names_df, self._neighbourhoods)
            )

        estimate_dfs = run_in_parallel(
            batch_df.sparkSession, match_cities, match_neighbourhoods
        )
        normalized_df = matching.add_estimates(batch_df, *estimate_dfs, self._rules)
        self._table.append(batch_id, normalized_df)

    def result(self) -> DataFrame:
        return self._table.read()


class ExportFiles(StreamJob):
    """Parses incoming export files of any layout, cleans the records and matches their cities."""

    def __init__(
        self, spark: SparkSession, folder: str, city_matcher: NameMatcher
    ) -> None:
        super().__init__(spark, folder)
        self._cities = city_matcher
        self._records = AppendTable(spark, f"{folder}/records")
        self.quarantine = AppendTable(spark, f"{folder}/quarantine")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_files(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_table(batch_df) as parsed_df:
            valid_df = require_values(
                exclude_ids(get_valid_records(parsed_df), "id", TEST_IDS), ["cidade"]
            )
            run_in_parallel(
                batch_df.sparkSession,
                lambda: self._records.append(
                    batch_id, with_city_key(valid_df, self._cities)
                ),
                lambda: self.quarantine.append(
                    batch_id, get_rejected_records(parsed_df)
                ),
            )

    def result(self) -> DataFrame:
        return self._records.read()
