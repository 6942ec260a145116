"""Match quality metrics and candidates for manual review.

Most reports read the table of distinct names, which includes a listing count per name, so they
avoid joining back to the listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    md5,
    min_by,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
)

from placewise.functions.columns import truncate_to_month, explode_place_fields
from placewise.functions.text import fold_key, spelling
from placewise.operators.cleaning import is_valid_row
from placewise.operators.edit_distance import match_by_edit_distance
from placewise.operators.lookup import lookup_join
from placewise.operators.matching import (
    FAR_DISTANCE,
    NEAR_DISTANCE,
    NameMatcher,
    match_cities,
)
from placewise.operators.matrices import DECIMALS
from placewise.plans.normalization import Normalization
from placewise.session import repartition_across_cores
from placewise.storage.scratch import materialize

# Quantile sketch accuracy, giving a rank error of 0.1%.
_QUANTILE_ACCURACY = 1000


def find_low_confidence_matches(
    run: Normalization, max_distance: float, min_margin: float
) -> DataFrame:
    """Return input cities whose best match is `far` or `ambiguous` (close to the second best)."""
    best_distance = F.min("distance")
    margin = F.round(
        F.max(when(col("rank") == 2, col("distance"))) - best_distance, DECIMALS
    )
    reason = when(best_distance > max_distance, "far").when(
        margin < min_margin, "ambiguous"
    )
    return (
        run.nearest_cities(2)
        .groupBy("cidade")
        .agg(
            min_by("city_key", "rank").alias("city_key"),
            best_distance.alias("distance"),
            margin.alias("margin"),
            reason.alias("reason"),
            F.max("n_listings").alias("n_listings"),
            F.max("first_row").alias("first_row_idx"),
        )
        .filter(isnotnull("reason"))
    )


def compare_encoder_matches(city_matches: DataFrame, matcher: NameMatcher) -> DataFrame:
    """Compare each input city's existing `spelling_key` with the `model_key` from `matcher`."""
    names = city_matches.select(
        "cidade", "n_listings", col("city_key").alias("spelling_key")
    )
    keys_match = coalesce(col("city_key") == col("spelling_key"), lit(False))
    return match_cities(names, matcher).select(
        "cidade",
        "n_listings",
        col("city_key").alias("model_key"),
        "distance",
        "spelling_key",
        keys_match.alias("agree"),
    )


def compare_edit_distance_matches(run: Normalization, max_edits: int = 2) -> DataFrame:
    """Compare each input city's edit-distance match within `max_edits` with its vector match."""
    names = materialize(run.city_matches.withColumn("spelling", spelling("cidade")))
    spellings = repartition_across_cores(names.select("spelling").distinct())
    edit_matches = match_by_edit_distance(
        spellings, "spelling", run.city_dictionary, max_edits
    )
    return lookup_join(names, materialize(edit_matches), "spelling").select(
        "cidade",
        "edit_key",
        "edits",
        (col("edit_key") == col("city_key")).alias("agree"),
    )


def summarize_spelling_variants(city_matches: DataFrame) -> DataFrame:
    """Summarise the spelling variants and match distances for each matched city."""
    n_listings = col("n_listings")
    n_official = when(col("cidade") == col("city_name"), n_listings).otherwise(0)
    return (
        city_matches.filter(isnotnull("city_key"))
        .groupBy("city_key", "city_name")
        .agg(
            F.sum(n_listings).alias("n_listings"),
            count("*").alias("n_spellings"),
            F.sum(n_official).alias("n_official"),
            min_by("cidade", struct(-n_listings, "first_row")).alias("top_spelling"),
            (F.sum(n_listings * col("distance")) / F.sum(n_listings)).alias(
                "mean_distance"
            ),
            F.max("distance").alias("max_distance"),
        )
    )


def count_cross_city_matches(run: Normalization) -> DataFrame:
    """Count each city's listings that matched a neighbourhood not in that city's directory."""
    directory_names = materialize(
        run.listed_names.select("city_key", "name").distinct()
    )
    name_keys = directory_names.select(
        "city_key", fold_key("name").alias("folded")
    ).distinct()
    estimates = (
        run.with_matches(run.listings)
        .filter(isnotnull("bairro_estimado"))
        .groupBy("city_key", "bairro_estimado")
        .count()
        .withColumn("folded", fold_key("bairro_estimado"))
    )
    match_counts = (
        estimates.join(
            name_keys.withColumn("is_own", lit(True)), ["city_key", "folded"], "left"
        )
        .groupBy("city_key")
        .agg(
            F.sum("count").alias("n_matched"),
            F.sum(when(isnull("is_own"), col("count"))).alias("n_foreign"),
        )
    )
    return (
        run.cities.select("city_key")
        .join(
            directory_names.groupBy("city_key").agg(count("*").alias("n_listed")),
            "city_key",
            "left",
        )
        .join(match_counts, "city_key", "left")
        .fillna(0)
        .withColumn("foreign_share", try_divide("n_foreign", "n_matched"))
    )


def summarize_advertiser_quality(
    run: Normalization, advertisers: DataFrame
) -> DataFrame:
    """Summarise valid listing counts and city match quality for each advertiser."""
    listings = run.raw.filter(isnotnull("id_anunciante")).select(
        col("id_anunciante").alias("advertiser_id"),
        when(is_valid_row(run.raw, run.rules), col("cidade")).alias("cidade"),
        (isnull("bairro") | (col("bairro") == "")).alias("no_neighbourhood"),
    )
    is_valid = isnotnull("cidade")
    distance = col("distance")
    metrics = (
        run.with_city(listings, "distance")
        .groupBy("advertiser_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_valid).alias("n_kept"),
            count_if(is_valid & col("no_neighbourhood")).alias("n_no_neighbourhood"),
            count_if(distance == 0).alias("n_exact"),
            count_if(distance > FAR_DISTANCE).alias("n_far"),
            avg(distance).alias("mean_distance"),
        )
    )
    report = advertisers.select("advertiser_id", "nome").join(
        metrics, "advertiser_id", "left"
    )
    return report.fillna(0, metrics.drop("mean_distance").columns)


def sample_for_review(
    run: Normalization, reviews: DataFrame, per_band: int = 50
) -> DataFrame:
    """Sample up to `per_band` unreviewed input cities per distance band, by lowest MD5 hash."""
    reviewed = run.listings.join(
        reviews.select("row_idx").distinct(), "row_idx", "left_semi"
    )
    distance = col("distance")
    band = (
        when(distance == 0, "exact")
        .when(distance <= NEAR_DISTANCE, "near")
        .when(distance <= FAR_DISTANCE, "middle")
        .otherwise("far")
    )
    candidates = materialize(
        run.city_matches.filter(distance.isNotNull())
        .join(reviewed.select("cidade").distinct(), "cidade", "left_anti")
        .select("cidade", band.alias("band"), "city_key", "distance")
    )
    # Spark applies the window limit before the shuffle, so no task has to collect an entire band.
    rank = row_number().over(
        Window.partitionBy("band").orderBy(md5("cidade"), "cidade")
    )
    sample = (
        candidates.withColumn("place", rank)
        .filter(col("place") <= per_band)
        .drop("place")
    )
    return lookup_join(
        sample, candidates.groupBy("band").agg(count("*").alias("band_size")), "band"
    )


def estimate_monthly_distance_quantiles(run: Normalization) -> DataFrame:
    """Estimate the `p50`, `p90` and `p99` distances of inexact matches by field and month."""
    matched_listings = run.with_matches(run.listings)
    field_distances = explode_place_fields(col("city_distance"), col("distance")).alias(
        "field", "distance"
    )
    quantiles = percentile_approx("distance", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        matched_listings.select(
            field_distances, truncate_to_month("delivered_at").alias("month")
        )
        .filter(col("distance") > 0)
        .groupBy("field", "month")
        .agg(
            count("*").alias("n_inexact"),
            *(quantiles[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])),
        )
    )
