"""Incrementally update directory names from late, duplicate and out-of-order page fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from placewise.config import DIRECTORY_CONFIG, Directory
from placewise.operators.sizes import materialize_with_size
from placewise.sources import directory as pages
from placewise.sources.directory import PAGE_KEY_COLUMNS, PLACE_KEY_COLUMNS
from placewise.storage.merged import MergedTable, latest_by
from placewise.streaming.base import StreamJob


class DirectoryHarvest(StreamJob):
    """Upserts the latest parsed fetch of each page and maintains a table of the listed names.

    Pages after a gap or an empty page are retained, so their names reappear once the gap is
    filled. Each micro-batch recomputes and writes names only for the places it has pages for.
    """

    def __init__(
        self, spark: SparkSession, folder: str, directory: Directory = DIRECTORY_CONFIG
    ) -> None:
        super().__init__(spark, folder)
        self._directory = directory
        self._pages = MergedTable(
            spark,
            f"{folder}/pages",
            PAGE_KEY_COLUMNS,
            pages.latest_fetches,
            PLACE_KEY_COLUMNS,
        )
        self._names = MergedTable(
            spark,
            f"{folder}/names",
            PAGE_KEY_COLUMNS,
            latest_by(*PAGE_KEY_COLUMNS),
            PLACE_KEY_COLUMNS,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return pages.filter_place_fetches(stream_df, self._directory).drop(
            *PAGE_KEY_COLUMNS
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = pages.latest_pages(batch_df, self._directory)
        self._pages.merge(
            batch_id, pages.read_pages(batch_df, latest_df, self._directory)
        )
        affected_df = materialize_with_size(
            self._pages.read_matching(latest_df.select(*PLACE_KEY_COLUMNS).distinct())
        )
        contiguous_df = pages.filter_contiguous_pages(affected_df).select(
            "url", "items"
        )
        # Pages outside the contiguous range are written with null items to retract their names.
        updates_df = affected_df.select("url", *PAGE_KEY_COLUMNS).join(
            contiguous_df, "url", "left"
        )
        self._names.merge(
            batch_id,
            updates_df.select(*PAGE_KEY_COLUMNS, "items", lit(batch_id).alias("load")),
        )

    def result(self) -> DataFrame:
        return pages.explode_items(self._names.read(), *PAGE_KEY_COLUMNS).filter(
            isnotnull("name")
        )
