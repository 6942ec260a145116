"""Running counts over the stream of listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    timestamp_add,
    to_date,
)

from placewise.config import ACTIVE
from placewise.functions.text import spelling
from placewise.operators.cleaning import clean_rows
from placewise.operators.lookup import lookup_flag
from placewise.operators.matching import NameMatcher, match_cities, with_city_key
from placewise.plans.incremental import version_order
from placewise.storage.merged import MergedTable
from placewise.storage.scratch import materialize
from placewise.storage.versions import AppendTable
from placewise.streaming.base import StreamJob


class DailyCityCounts(StreamJob):
    """Counts listing updates by city and event date. Late rows count towards their event date."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        city_matcher: NameMatcher,
        late_after_hours: int = 168,
    ) -> None:
        super().__init__(spark, folder)
        self._cities = city_matcher
        self._late_after_hours = late_after_hours
        self._counts = _totals_table(spark, f"{folder}/counts", "day", "city_key")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        deadline = timestamp_add("HOUR", lit(self._late_after_hours), "atualizado_em")
        return (
            clean_rows(stream_df)
            .filter(isnotnull("atualizado_em"))
            .select(
                to_date("atualizado_em").alias("day"),
                "cidade",
                (col("delivered_at") <= deadline).cast("bigint").alias("n_on_time"),
                (col("delivered_at") > deadline).cast("bigint").alias("n_late"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = with_city_key(batch_df, self._cities).drop("cidade")
        self._counts.merge(batch_id, updates_df)

    def result(self) -> DataFrame:
        return self._counts.read()


class UnknownSpellings(StreamJob):
    """Counts city spellings missing from the dictionary and suggests a key for each.

    Their cardinality is unbounded, so the counts are kept in Spark's state store and each batch
    writes only the spellings it updated.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dictionary: DataFrame,
        city_matcher: NameMatcher,
    ) -> None:
        super().__init__(spark, folder)
        self._keys = dictionary.select(col("key").alias("spelling"))
        self._cities = city_matcher
        self._updates = AppendTable(spark, f"{folder}/updates")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            clean_rows(stream_df)
            .groupBy(spelling("cidade").alias("spelling"))
            .agg(
                count("*").alias("n_listings"),
                F.min("row_idx").alias("first_row_idx"),
                min_by("cidade", "row_idx").alias("cidade"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only once the batch is fully consumed, even for a replayed batch.
        flagged_df = lookup_flag(materialize(batch_df), self._keys, "is_key")
        suggestions_df = match_cities(flagged_df.filter(~col("is_key")), self._cities)
        self._updates.append(
            batch_id, suggestions_df.select(*batch_df.columns, "city_key")
        )

    def result(self) -> DataFrame:
        # Counts increase monotonically, so the highest count is the latest update.
        update = struct(
            "n_listings",
            "first_row_idx",
            col("cidade").alias("example"),
            col("city_key").alias("suggested_key"),
        )
        latest_df = (
            self._updates.read().groupBy("spelling").agg(F.max(update).alias("latest"))
        )
        return latest_df.select("spelling", "latest.*")


class ActiveListings(StreamJob):
    """Maintains current and active listing counts per city as new listing versions arrive.

    Each batch writes a changelog of the old and new versions of only the IDs it changes. The counts
    are then updated by adding the new version and retracting the old one.
    """

    def __init__(
        self, spark: SparkSession, folder: str, city_matcher: NameMatcher
    ) -> None:
        super().__init__(spark, folder)
        self._cities = city_matcher
        self._changes = AppendTable(spark, f"{folder}/changes")
        self._current = MergedTable(
            spark, f"{folder}/current", ["id"], _get_latest_versions
        )
        self._counts = _totals_table(spark, f"{folder}/counts", "city_key")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_active = col("status").eqNullSafe(ACTIVE).alias("is_active")
        listings_df = clean_rows(stream_df).filter(isnotnull("id"))
        return listings_df.select(
            "id", "cidade", version_order().alias("order"), is_active
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = self._changes.append(batch_id, self._changes_of(batch_df))
        signed_versions = explode(create_map(lit(1), "new", lit(-1), "old")).alias(
            "sign", "version"
        )
        deltas_df = (
            changes_df.select(signed_versions)
            .filter(isnotnull("version"))
            .select(
                "version.city_key",
                col("sign").alias("n_current"),
                (col("sign") * col("version.is_active").cast("int")).alias("n_active"),
            )
        )
        self._current.merge(
            batch_id, changes_df.select("id", col("new").alias("version"))
        )
        self._counts.merge(batch_id, deltas_df)

    def result(self) -> DataFrame:
        return self._counts.read().filter("n_current > 0")

    def _changes_of(self, batch_df: DataFrame) -> DataFrame:
        version = struct("order", "city_key", "is_active")
        incoming_df = (
            with_city_key(batch_df, self._cities)
            .groupBy("id")
            .agg(F.max(version).alias("new"))
        )
        if not self._current.loads():
            return incoming_df.withColumn(
                "old", lit(None).cast(incoming_df.schema["new"].dataType)
            )
        incoming_df = materialize(incoming_df)
        current_df = self._current.read_matching(incoming_df.select("id")).toDF(
            "id", "old"
        )
        is_newer = isnull("old") | (col("new.order") > col("old.order"))
        return incoming_df.join(current_df, "id", "left").filter(is_newer)


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.max("version").alias("version"))


def _totals_table(spark: SparkSession, path: str, *keys: str) -> MergedTable:
    def sum_by_key(rows: DataFrame) -> DataFrame:
        count_cols = rows.drop(*keys).columns
        return rows.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )

    return MergedTable(spark, path, keys, sum_by_key)
