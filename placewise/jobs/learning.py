"""Jobs that evaluate and improve matching, using manual reviews as ground truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placewise.jobs.common import open_run
from placewise.learning import confidence, reviews
from placewise.learning.city_matcher import LearntCityMatcher
from placewise.storage.outputs import publish_table
from placewise.storage.scratch import resolve_work_folder


def match_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly accuracy of city and neighbourhood matches against the reviews."""
    return reviews.monthly_accuracy(_load_match_examples(spark, data_dir))


def tune_distance_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall per distance threshold, to pick one that rejects junk input."""
    return reviews.precision_recall_by_threshold(_load_match_examples(spark, data_dir))


def learn_place_aliases(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write new aliases: raw names that most reviews resolve to one differently spelled name."""
    run = open_run(spark, data_dir)
    aliases_df = reviews.find_majority_aliases(
        run.listings, run.source("match_reviews")
    )
    return publish_table(aliases_df, f"{resolve_work_folder(spark, work_dir)}/aliases")


def learn_city_matcher(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train, save and apply a city matcher that also handles nicknames and junk input."""
    run = open_run(spark, data_dir)
    is_held_out = reviews.is_held_out()
    matcher = LearntCityMatcher(
        run, f"{resolve_work_folder(spark, work_dir)}/models/city_matcher"
    )
    matcher.train(run.source("match_reviews").filter(~is_held_out))
    return matcher.predict().select(
        "row_idx", is_held_out.alias("held_out"), "predicted_key"
    )


def learn_match_confidence(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train and save a confidence model for neighbourhood matches, then score each match."""
    run = open_run(spark, data_dir)
    is_held_out = reviews.is_held_out()
    model_path = f"{resolve_work_folder(spark, work_dir)}/models/match_confidence"
    features_df = confidence.build_match_evidence(run)
    confidence.train_confidence_model(
        features_df, run.source("match_reviews").filter(~is_held_out), model_path
    )
    scored_df = confidence.with_confidence(features_df, model_path)
    return scored_df.select(
        "row_idx", "bairro_estimado", is_held_out.alias("held_out"), "confidence"
    )


def _load_match_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    run = open_run(spark, data_dir)
    return reviews.build_match_examples(run, run.source("match_reviews"))
