"""Jobs that report on match quality and the property market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placewise.jobs.common import open_run
from placewise.operators.matching import FAR_DISTANCE
from placewise.reports import market, matches
from placewise.storage.outputs import publish_table
from placewise.storage.scratch import resolve_work_folder


def queue_doubtful_matches(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_distance: float = FAR_DISTANCE,
    min_margin: float = 0.1,
) -> DataFrame:
    """Write a review queue of city matches with a high distance or a low runner-up margin."""
    queue = matches.find_low_confidence_matches(
        open_run(spark, data_dir), max_distance, min_margin
    )
    return publish_table(queue, f"{resolve_work_folder(spark, work_dir)}/review_queue")


def sample_matches_for_review(
    spark: SparkSession, data_dir: str, per_band: int = 50
) -> DataFrame:
    """Draw a deterministic sample of unreviewed city matches, stratified by distance band."""
    run = open_run(spark, data_dir)
    return matches.sample_for_review(run, run.source("match_reviews"), per_band)


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the number of spelling variants and their match distances per matched city."""
    return matches.summarize_spelling_variants(open_run(spark, data_dir).city_matches)


def audit_cross_city_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a city's listings match a neighbourhood not listed for that city."""
    return matches.count_cross_city_matches(open_run(spark, data_dir))


def advertiser_match_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score advertisers on missing and poorly matched places, to fix bad data at its source."""
    run = open_run(spark, data_dir)
    return matches.summarize_advertiser_quality(run, run.source("advertisers"))


def approximate_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distance quantiles of inexact matches, to detect input drift."""
    return matches.estimate_monthly_distance_quantiles(open_run(spark, data_dir))


def find_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find properties listed under multiple IDs, including those with different place spellings."""
    return market.duplicate_listings(open_run(spark, data_dir).normalized)


def market_summary_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active listing count and median price per square metre by normalised place."""
    return market.summarize_prices(open_run(spark, data_dir).normalized)
