"""Match raw city and neighbourhood names to their canonical names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from placewise.concurrency import run_in_parallel
from placewise.encoders.pieces import WordPieceEncoder
from placewise.jobs.common import open_run, open_store
from placewise.operators import matching
from placewise.operators.dictionaries import format_city_key, restore_spelling
from placewise.plans import context_matching, repairs
from placewise.reports.matches import (
    compare_edit_distance_matches,
    compare_encoder_matches,
)
from placewise.sources.directory import harvest
from placewise.sources.gazetteer import parse_municipalities
from placewise.sources.tables import Tables


def match_cities(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Match each listing's raw city name to the nearest city key, with no distance threshold."""
    run = open_run(spark, data_dir, open_store(spark, work_dir))
    listings = run.listings.select("row_idx", "cidade")
    formatted_city = format_city_key("city_key").alias("interim_city")
    return run.with_city(listings, "city_key", formatted_city, "distance")


def match_neighbourhoods(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Match each listing's raw neighbourhood to the nearest dictionary name across all cities."""
    run = open_run(spark, data_dir, open_store(spark, work_dir))
    listings = run.listings.select("row_idx", "bairro")
    return run.with_neighbourhood(listings, "bairro_estimado", "distance")


def restore_city_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up raw city names by exact match, to show how many resolve without fuzzy matching."""
    run = open_run(spark, data_dir)
    restored = restore_spelling(run.listings, run.city_dictionary, "cidade")
    return restored.select("row_idx", "lookup_text", "city", "found")


def rank_city_candidates(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the `k` nearest official cities per raw city name, for review and re-ranking."""
    candidates = open_run(spark, data_dir).nearest_cities(k).filter(isnotnull("rank"))
    return candidates.select("cidade", "rank", "city_key", "city_name", "distance")


def match_neighbourhoods_within_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each neighbourhood only against those of the listing's own city."""
    matched = context_matching.neighbourhoods_within_city(open_run(spark, data_dir))
    return matched.select("row_idx", "city_key", "bairro_estimado", "distance")


def match_cities_within_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listing to a municipality code, disambiguating same-name cities by state."""
    run = open_run(spark, data_dir)
    candidates = parse_municipalities(run.source("municipality_payloads"))
    matched = context_matching.cities_within_state(run.listings, candidates)
    return matched.select("row_idx", "code", "nome", "uf", "in_state", "distance")


def match_place_jointly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve ambiguous city matches by preferring the city with a similar neighbourhood name."""
    return context_matching.match_places_jointly(open_run(spark, data_dir))


def match_cities_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match raw city names with the stored model and compare with the spelling-based matches."""
    run = open_run(spark, data_dir)
    spelling_matches, model_matcher = run_in_parallel(
        spark,
        lambda: run.city_matches,
        lambda: matching.NameMatcher(
            run.city_dictionary, WordPieceEncoder(run.source("model_pieces"))
        ),
    )
    return compare_encoder_matches(spelling_matches, model_matcher)


def match_cities_by_edit_distance(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Cross-check the vector matches against edit-distance matches within `max_edits` edits."""
    return compare_edit_distance_matches(open_run(spark, data_dir), max_edits)


def approximate_neighbourhood_match(
    spark: SparkSession, data_dir: str, recall: float = 0.9
) -> DataFrame:
    """Match raw neighbourhood names against the full national directory at a target `recall`."""
    run = open_run(spark, data_dir)
    raw_names = matching.typed_neighbourhoods(run.listings).select("bairro")
    directory_names = harvest(run.source("directory_pages"))
    return matching.match_approximately(raw_names, "bairro", directory_names, recall)


def detect_swapped_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose city and neighbourhood fields are swapped."""
    swapped = repairs.find_swapped_places(open_run(spark, data_dir))
    return swapped.select("row_idx", "city_key", "neighbourhood")


def recover_missing_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a listing's missing city when its neighbourhood appears in exactly one place."""
    tables = Tables(spark, data_dir)
    directory_names = harvest(tables.read("directory_pages"))
    inferred_cities = repairs.infer_missing_cities(
        tables.read("listings"), directory_names
    )
    return inferred_cities.select("row_idx", "n_places", "state", "slug")
