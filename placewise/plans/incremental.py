"""Update stored results incrementally, one load at a time, instead of recomputing them in full."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, max_by, struct

from placewise.encoders.base import Encoder
from placewise.functions.columns import truncate_to_month, quoted
from placewise.functions.text import fold_key
from placewise.operators.dictionaries import CITIES
from placewise.operators.matching import NameMatcher, match_cities
from placewise.operators.sizes import materialize_with_size, inherit_size_estimate
from placewise.sources.deliveries import new_deliveries
from placewise.sources.gazetteer import parse_municipalities
from placewise.storage.files import write_table
from placewise.storage.merged import MergedTable
from placewise.storage.scratch import materialize, resolve_work_folder
from placewise.storage.store import Store
from placewise.storage.versions import AppendTable, SnapshotTable

_DEFAULT_MONTH = date(1900, 1, 1)


class Load(NamedTuple):
    number: int
    month: date
    rows: DataFrame


def iter_new_loads(
    spark: SparkSession,
    path: str,
    prepare: Callable[[DataFrame], DataFrame],
    folder: str,
    completed_loads: Collection[int],
) -> Iterator[Load]:
    """Read only a table's new files, apply `prepare`, and yield loads via `iter_monthly_loads`.

    The files are marked as ingested once the last load has been yielded and processed.
    """
    with new_deliveries(spark, path, f"{folder}/files") as df:
        yield from iter_monthly_loads(prepare(df), folder, completed_loads)


def iter_monthly_loads(
    df: DataFrame, folder: str, completed_loads: Collection[int]
) -> Iterator[Load]:
    """Yield previously unseen rows as one load per `delivered_at` month, oldest first.

    A ledger in `folder` records each load's `row_idx` values before it is yielded. Late-arriving
    rows for an already merged month therefore form a new load, and recorded loads missing from
    `completed_loads` are replayed. If the first call has no rows, it yields one empty load so that
    the target table is created.
    """
    ledger = AppendTable(df.sparkSession, f"{folder}/ledger")
    df = df.withColumn("month", truncate_to_month("delivered_at"))
    recorded_loads = ledger.loads()
    for load_id in sorted(set(recorded_loads) - set(completed_loads)):
        entries = df.sparkSession.read.parquet(ledger.folder(load_id))
        month = entries.agg(F.max("month")).first()[0] or _DEFAULT_MONTH
        yield Load(
            load_id, month, df.join(entries, "row_idx", "left_semi").drop("month")
        )

    if recorded_loads:
        # New files mostly have higher row numbers, so the range filter prunes nearly all of the ledger.
        row_idx_bounds = df.agg(F.min("row_idx"), F.max("row_idx")).first()
        df = df.join(
            ledger.read().filter(col("row_idx").between(*row_idx_bounds)),
            "row_idx",
            "anti",
        )
    # Partition by month so that the new rows are scanned only once across all loads.
    staged = write_table(df, resolve_work_folder(df.sparkSession), "month")
    months = sorted(month for (month,) in staged.select("month").distinct().collect())
    for load_id, month in enumerate(
        months if recorded_loads or months else [_DEFAULT_MONTH], len(recorded_loads)
    ):
        month_df = staged.filter(col("month") == month)
        ledger.append(load_id, month_df.select("row_idx", "month"))
        yield Load(load_id, month, month_df.drop("month"))


def version_order() -> Column:
    """Return the sort key for listing versions: update time (nulls first), then `row_idx`."""
    return struct("atualizado_em", "row_idx")


def current_versions(listings: DataFrame) -> DataFrame:
    """Return the latest row per `id`, with `n_versions` summed if present, or else set to the row count."""
    version_count = (
        F.sum("n_versions") if "n_versions" in listings.columns else count("*")
    )
    attributes = struct(*map(quoted, listings.drop("id", "n_versions").columns))
    return (
        listings.filter(isnotnull("id"))
        .groupBy("id")
        .agg(
            max_by(attributes, version_order()).alias("current"),
            version_count.alias("n_versions"),
        )
        .select("id", "current.*", "n_versions")
    )


def open_listings_table(spark: SparkSession, path: str) -> MergedTable:
    """Open the table of current listing versions at `path`."""
    return MergedTable(spark, path, ["id"], current_versions)


def upsert_listings(table: MergedTable, load_id: int, listings: DataFrame) -> None:
    """Upsert a load into the current listings table. An older version never replaces a newer one."""
    table.merge(load_id, listings.withColumn("n_versions", lit(1)))


def open_match_cache(spark: SparkSession, path: str) -> MergedTable:
    """Open the match cache for input city names at `path`. Only a name's first load stores its match."""

    def merge_entries(entries: DataFrame) -> DataFrame:
        return entries.groupBy("cidade").agg(
            F.max("city_key").alias("city_key"),
            F.max("distance").alias("distance"),
            F.min("first_month").alias("first_month"),
            F.max("last_month").alias("last_month"),
            F.sum("n_listings").alias("n_listings"),
        )

    return MergedTable(spark, path, ["cidade"], merge_entries)


def update_match_cache(cache: MergedTable, load: Load, matcher: NameMatcher) -> None:
    """Merge a load of listings into the match cache, matching only uncached names."""
    if load.number in cache.loads():
        return
    name_stats = load.rows.groupBy("cidade").agg(
        lit(load.month).alias("first_month"),
        lit(load.month).alias("last_month"),
        count("*").alias("n_listings"),
    )
    name_stats = materialize_with_size(name_stats)
    uncached_names = inherit_size_estimate(name_stats.select("cidade"), name_stats)
    if cache.loads():
        uncached_names = uncached_names.join(
            cache.read_matching(uncached_names), "cidade", "left_anti"
        )
    matches = match_cities(uncached_names, matcher).select(
        "cidade", "city_key", "distance"
    )
    cache.merge(load.number, name_stats.join(matches, "cidade", "left"))


def refresh_city_vectors(
    store: Store, payloads: DataFrame, encoder: Encoder
) -> DataFrame:
    """Refresh the stored vectors once for each parseable payload, in order, and return them."""
    city_keys = parse_municipalities(payloads).select(
        "payload_id", fold_key("nome").alias("key")
    )
    distinct_keys = materialize(city_keys.distinct())
    for (payload_id,) in sorted(
        distinct_keys.select("payload_id").distinct().collect()
    ) or [(None,)]:
        payload_keys = distinct_keys.filter(col("payload_id") == payload_id)
        vectors = store.refresh_vectors(
            CITIES, payload_keys, encoder, added_by=payload_id
        )
    return vectors


def rematch(matches: SnapshotTable, new_keys_matcher: NameMatcher) -> DataFrame:
    """Update stored city matches after keys are appended to the dictionary, and return the changes.

    Existing keys take precedence on ties, so it is enough to compare inexact matches against the
    new keys alone and update those for which a new key is strictly nearer.
    """
    stored = matches.read()
    inexact = stored.filter(~col("distance").eqNullSafe(0.0)).select(
        "cidade",
        "n_listings",
        col("city_key").alias("old_key"),
        col("distance").alias("old_distance"),
    )
    is_nearer = coalesce(col("distance") < col("old_distance"), isnotnull("distance"))
    updates = materialize(match_cities(inexact, new_keys_matcher).filter(is_nearer))

    update_columns = ["city_key", "city_name", "distance"]
    joined = stored.join(
        updates.select("cidade", struct(*update_columns).alias("new")), "cidade", "left"
    )
    matches.replace(
        joined.withColumns(
            {name: coalesce(f"new.{name}", name) for name in update_columns}
        ).drop("new")
    )
    return updates.select(
        "cidade",
        "old_key",
        col("city_key").alias("new_key"),
        "old_distance",
        col("distance").alias("new_distance"),
        "n_listings",
    )
