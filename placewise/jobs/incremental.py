"""Jobs that update stored tables incrementally, one load at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from placewise.config import ESTIMATE_COLUMNS
from placewise.encoders.base import Encoder, explode_nonzero_weights
from placewise.encoders.spelling import TRIGRAM_ENCODER
from placewise.jobs.common import RESULT_COLUMNS, open_run, open_store
from placewise.operators.cleaning import clean_rows
from placewise.operators.dictionaries import CITIES, apply_edits
from placewise.operators.matching import NameMatcher
from placewise.plans import incremental
from placewise.plans.growth import IncrementalDictionary
from placewise.plans.normalization import Normalization
from placewise.sources.dictionary_files import extract_dictionary_entries
from placewise.sources.tables import Tables
from placewise.storage.outputs import publish_table
from placewise.storage.scratch import materialize, resolve_work_folder
from placewise.storage.versions import SnapshotTable


def refresh_embedding_store(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    encoder: Encoder = TRIGRAM_ENCODER,
) -> DataFrame:
    """Add each download's new keys to the stored city vectors, embedding each key only once."""
    payloads_df = Tables(spark, data_dir).read("municipality_payloads")
    vectors_df = incremental.refresh_city_vectors(
        open_store(spark, work_dir), payloads_df, encoder
    )
    weights_df = explode_nonzero_weights(
        vectors_df, col("key").alias("city_key"), "added_by"
    )
    return weights_df.select("city_key", "bucket", "weight", "added_by")


def upsert_normalized_listings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert each monthly load into a table holding the latest version of every listing."""
    work_path = resolve_work_folder(spark, work_dir)
    run = open_run(spark, data_dir)
    missing_id_df = run.listings.filter(isnull("id"))
    publish_table(missing_id_df, f"{work_path}/quarantine/listings_without_id")

    def normalize(listings_df: DataFrame) -> DataFrame:
        return run.with_estimates(listings_df).select(
            *RESULT_COLUMNS, "delivered_at", "atualizado_em"
        )

    table = incremental.open_listings_table(spark, f"{work_path}/current_listings")
    for load in _iter_pending_loads(
        run, normalize, f"{work_path}/loads/listings", table.loads()
    ):
        incremental.upsert_listings(table, load.number, load.rows)
    return table.read().select(
        "id", "row_idx", "id_modalidade", "status", *ESTIMATE_COLUMNS, "n_versions"
    )


def extend_match_cache(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the city match cache with each monthly load, matching only uncached names."""
    work_path = resolve_work_folder(spark, work_dir)
    run = open_run(spark, data_dir)
    cache = incremental.open_match_cache(spark, f"{work_path}/match_cache")
    select_columns = methodcaller("select", "row_idx", "cidade", "delivered_at")
    for load in _iter_pending_loads(
        run, select_columns, f"{work_path}/loads/typed_cities", cache.loads()
    ):
        incremental.update_match_cache(cache, load, run.city_matcher)
    return cache.read()


def grow_neighbourhood_dictionary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Extend the neighbourhood dictionary for each month's new cities and update the matches.

    This job uses a separate store because its dictionary entries are in delivery order.
    """
    work_path = f"{resolve_work_folder(spark, work_dir)}/growing"
    run = open_run(spark, data_dir, open_store(spark, work_path))
    dictionary = IncrementalDictionary(run, work_path)
    select_columns = methodcaller(
        "select", "row_idx", "cidade", "bairro", "delivered_at"
    )
    for load in _iter_pending_loads(
        run, select_columns, f"{work_path}/loads", dictionary.listings.loads()
    ):
        dictionary.add(*load)
    return dictionary.result()


def rematch_after_dictionary_change(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the stored city matches for manually added keys and return the changed matches."""
    run = open_run(spark, data_dir)
    matches_table = SnapshotTable(
        spark, f"{resolve_work_folder(spark, work_dir)}/city_matches"
    )
    if not matches_table.loads():
        matches_table.replace(run.city_matches)
    edits_df = extract_dictionary_entries(
        run.source("dictionary_files").filter(col("kind") == CITIES)
    )
    added_df = apply_edits(run.city_dictionary, edits_df).filter(
        col("origin") == "added"
    )
    return incremental.rematch(
        matches_table, NameMatcher(materialize(added_df.drop("origin")))
    )


def _iter_pending_loads(
    run: Normalization,
    prepare: Callable[[DataFrame], DataFrame],
    folder: str,
    done: list[int],
) -> Iterator[incremental.Load]:
    """Iterate over monthly loads of cleaned and prepared listings that are not yet merged."""
    path = run.sources.path("listings")
    return incremental.iter_new_loads(
        run.spark, path, lambda raw_df: prepare(clean_rows(raw_df)), folder, done
    )
