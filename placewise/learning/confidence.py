"""Train a model on reviews to predict the probability that a neighbourhood match is correct."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when, zeroifnull

from placewise.concurrency import run_in_parallel
from placewise.functions.text import spelling
from placewise.learning import logistic
from placewise.learning.reviews import is_correct_match, join_latest_reviews
from placewise.operators.lookup import lookup_flag, lookup_join
from placewise.plans.normalization import Normalization
from placewise.storage.scratch import materialize


def build_match_evidence(run: Normalization) -> DataFrame:
    """Return the listings that have a `bairro_estimado`, with the confidence model's inputs.

    The inputs are both match distances, whether the estimate is listed for the listing's city, and
    whether that city has any listed neighbourhoods. They depend only on the two raw names.
    """

    def build_city_neighbourhoods() -> DataFrame:
        names = run.listed_names.select("city_key", spelling("name").alias("estimate"))
        return materialize(names.distinct())

    def build_estimate_spellings() -> DataFrame:
        keys = run.neighbourhood_dictionary.select(col("key").alias("bairro_estimado"))
        return materialize(keys.withColumn("estimate", spelling("bairro_estimado")))

    listings = run.listings.select("row_idx", "cidade", "bairro")
    matched, city_neighbourhoods, estimate_spellings = run_in_parallel(
        run.spark,
        lambda: run.with_matches(listings),
        build_city_neighbourhoods,
        build_estimate_spellings,
    )
    covered_cities = materialize(city_neighbourhoods.select("city_key").distinct())
    return (
        lookup_join(
            matched.filter(isnotnull("bairro_estimado")),
            estimate_spellings,
            "bairro_estimado",
        )
        .transform(lookup_flag, city_neighbourhoods, "city_lists_it")
        .transform(lookup_flag, covered_cities, "city_is_covered")
    )


def train_confidence_model(evidence: DataFrame, reviews: DataFrame, path: str) -> None:
    """Fit a model on all given reviews and save it to `path`."""
    examples = join_latest_reviews(evidence, reviews).withColumns(
        {
            "label": is_correct_match("bairro_estimado", "neighbourhood_name"),
            "weight": lit(1),
        }
    )
    logistic.train(examples, _build_features(), path)


def with_confidence(evidence: DataFrame, path: str) -> DataFrame:
    """Add a `confidence` column with the stored model's predicted probability, from 0 to 1."""
    return evidence.withColumn(
        "confidence", logistic.predict_probability(_build_features(), path)
    )


def _build_features() -> list[Column]:
    distance = col("distance")
    is_listed = col("city_lists_it")
    return [
        distance == 0,
        distance,
        is_listed,
        when(is_listed, distance).otherwise(0),
        col("city_is_covered") & ~is_listed,
        when(~is_listed, zeroifnull("city_distance")).otherwise(0),
    ]
