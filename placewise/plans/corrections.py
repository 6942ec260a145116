"""Apply reviewer verdicts to a stored result, overriding the estimates.

Verdicts are stored in a sidecar merged table, so they persist when the result is overwritten.
Upserting verdicts touches only the affected buckets of that table and never reruns name matching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from placewise.config import ESTIMATE_COLUMNS, LISTING_RULES
from placewise.functions.columns import quoted, require_columns
from placewise.operators.lookup import fits_a_broadcast
from placewise.operators.sizes import materialize_with_size
from placewise.storage import files
from placewise.storage.merged import MergedTable
from placewise.storage.outputs import (
    read_result,
    replacing,
    resolve_result_folder,
    get_sidecar_folder,
)
from placewise.storage.scratch import materialize

# The columns that corrections add to a result.
CORRECTION_COLUMNS = ("review_id", "cidade_final", "bairro_final")

# Review fields in sort order: struct comparison relies on this order to pick the latest review.
_REVIEW_COLUMNS = ("reviewed_at", "review_id", "city_name", "neighbourhood_name")


class StoredResult:
    """The normalised listings stored at `path` and the reviews recorded for them.

    Reviews contain the listing's `row_column`, `reviewed_at`, `review_id`, `city_name` and
    `neighbourhood_name`. Once any review is recorded, every row also has the `CORRECTION_COLUMNS`.
    Reviewed rows get the id and both labels of their latest review verbatim, including nulls.
    Unreviewed rows get a null id and the two estimates.
    """

    def __init__(
        self, spark: SparkSession, path: str, row_column: str = LISTING_RULES.row_column
    ) -> None:
        self.spark = spark
        self.path = path
        self._row_column = row_column
        folder = f"{get_sidecar_folder(spark, path)}/verdicts"
        self._verdicts = MergedTable(spark, folder, ["row"], _latest)

    def read(self) -> DataFrame:
        """Return the result with all corrections, including those not yet written to it."""
        stored_df = read_result(self.spark, self.path)
        return stored_df if self._is_current() else self._corrected(stored_df)

    def replace(self, listings: DataFrame) -> DataFrame:
        """Overwrite the result with `listings`, applying recorded corrections, and return it."""
        load_ids = self._verdicts.loads()
        output_df = self._corrected(listings) if load_ids else listings
        with replacing(self.spark, self.path) as staging_path:
            files.save_table(output_df, staging_path)
            if load_ids:
                files.write_bytes(
                    self.spark, _marker_path(staging_path, load_ids[-1]), b""
                )
        return self.spark.read.schema(output_df.schema).parquet(self.path)

    def record(self, reviews: DataFrame) -> None:
        """Upsert each listing's latest review, skipping any that is no newer than the stored one.

        The outcome is independent of order and batching, and replaying reviews writes nothing.
        """
        require_columns(reviews, [self._row_column, *_REVIEW_COLUMNS])
        incoming = reviews.select(
            quoted(self._row_column), struct(*_REVIEW_COLUMNS)
        ).toDF("row", "verdict")
        updates = _latest(incoming.dropna(subset="row"))
        load_ids = self._verdicts.loads()
        if load_ids:
            updates = materialize(updates)
            existing = self._verdicts.read_matching(updates.select("row")).toDF(
                "row", "known"
            )
            is_newer = isnull("known") | (col("verdict") > col("known"))
            updates = materialize(
                updates.join(existing, "row", "left").filter(is_newer).drop("known")
            )
            if updates.isEmpty():
                return
        self._verdicts.merge(len(load_ids), updates)

    def apply(self, reviews: DataFrame) -> DataFrame:
        """Record reviews, write the corrections into the result, and return it as stored.

        For frequent small batches, `record` is sufficient as long as consumers use `read`.
        """
        stored_df = read_result(self.spark, self.path)
        self.record(reviews)
        return stored_df if self._is_current() else self.replace(stored_df)

    def _is_current(self) -> bool:
        load_ids = self._verdicts.loads()
        folder = resolve_result_folder(self.spark, self.path)
        return not load_ids or files.exists(
            self.spark, _marker_path(folder, load_ids[-1])
        )

    def _corrected(self, listings: DataFrame) -> DataFrame:
        """Add the correction columns. The join key is unique on both sides, so there is no skew."""
        verdicts = materialize_with_size(
            self._verdicts.read().toDF(self._row_column, "_verdict")
        )
        verdicts = verdicts.hint("broadcast" if fits_a_broadcast(verdicts) else "merge")
        base_df = listings.drop(*CORRECTION_COLUMNS)
        verdict = col("_verdict")

        def resolve_label(label_field: str, estimate_column: str) -> Column:
            return when(verdict.isNotNull(), verdict[label_field]).otherwise(
                col(estimate_column)
            )

        correction_exprs = [
            verdict["review_id"],
            *map(resolve_label, _REVIEW_COLUMNS[2:], ESTIMATE_COLUMNS),
        ]
        joined_df = base_df.join(verdicts, self._row_column, "left")
        return joined_df.select(*map(quoted, base_df.columns), *correction_exprs).toDF(
            *base_df.columns, *CORRECTION_COLUMNS
        )


def _latest(verdicts: DataFrame) -> DataFrame:
    return verdicts.groupBy("row").agg(F.max("verdict").alias("verdict"))


def _marker_path(folder: str, load_id: int) -> str:
    """Return the path of the empty file marking a result as including verdicts up to `load_id`."""
    return f"{folder}/_verdicts-{load_id}"
