"""Evaluate matches against ground-truth labels from manual reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    try_divide,
)

from placewise.functions.columns import truncate_to_month, explode_place_fields
from placewise.functions.text import spelling
from placewise.operators.lookup import lookup_join
from placewise.operators.matching import match_neighbourhoods, typed_neighbourhoods
from placewise.plans.normalization import Normalization
from placewise.storage.scratch import materialize

_MAX_THRESHOLD_TENTHS = 20


def join_latest_reviews(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Inner join listings to the `city_name` and `neighbourhood_name` of their latest review."""
    labels = struct("city_name", "neighbourhood_name")
    latest_reviews = reviews.groupBy("row_idx").agg(
        max_by(labels, struct("reviewed_at", "review_id")).alias("verdict")
    )
    return listings.join(latest_reviews.select("row_idx", "verdict.*"), "row_idx")


def is_correct_match(match_col: str, label_col: str) -> Column:
    """Check that a match equals a non-null label, ignoring case, accents and surrounding spaces."""
    return coalesce(spelling(match_col) == spelling(label_col), lit(False))


def is_held_out() -> Column:
    """Flag every fifth listing as part of the holdout set used for model evaluation."""
    return col("row_idx") % 5 == 0


def build_match_examples(run: Normalization, reviews: DataFrame) -> DataFrame:
    """Return one `(field, month, distance, is_right)` row per match of a reviewed listing."""
    listings = run.listings.select("row_idx", "delivered_at", "cidade", "bairro")
    reviewed = materialize(join_latest_reviews(listings, reviews))
    raw_names = typed_neighbourhoods(reviewed).select("bairro")
    neighbourhood_matches = match_neighbourhoods(raw_names, run.neighbourhood_matcher)
    matched = lookup_join(
        run.with_city(reviewed, "city_key", col("distance").alias("city_distance")),
        materialize(neighbourhood_matches),
        "bairro",
    )

    def build_outcome(distance_col: str, match_col: str, label_col: str) -> Column:
        return struct(
            col(distance_col).alias("distance"),
            is_correct_match(match_col, label_col).alias("is_right"),
        )

    outcomes = explode_place_fields(
        build_outcome("city_distance", "city_key", "city_name"),
        build_outcome("distance", "bairro_estimado", "neighbourhood_name"),
    )
    return (
        matched.select(
            outcomes.alias("field", "outcome"),
            truncate_to_month("delivered_at").alias("month"),
        )
        .select("field", "month", "outcome.*")
        .filter(isnotnull("distance"))
    )


def monthly_accuracy(examples: DataFrame) -> DataFrame:
    """Compute match accuracy by field and month."""
    return (
        examples.groupBy("field", "month")
        .agg(count("*").alias("n_examples"), count_if("is_right").alias("n_right"))
        .withColumn("accuracy", col("n_right") / col("n_examples"))
    )


def precision_recall_by_threshold(examples: DataFrame) -> DataFrame:
    """Compute precision and recall at each distance threshold from 0 to 2, in steps of 0.1."""
    counts_by_distance = examples.groupBy("field", "distance").agg(
        count("*").alias("n"), count_if("is_right").alias("right")
    )
    # Zero-count rows ensure that fields with no examples still appear in the result.
    placeholders = examples.sparkSession.range(1, numPartitions=1).select(
        explode_place_fields(lit(0.0), lit(0.0)), lit(0), lit(0)
    )
    accepted = (col("distance") <= col("tenths") / 10).cast("int")
    n_accepted = F.sum(accepted * col("n"))
    n_correct = F.sum(accepted * col("right"))
    return (
        counts_by_distance.union(placeholders)
        .withColumn("tenths", explode(sequence(lit(0), lit(_MAX_THRESHOLD_TENTHS))))
        .groupBy("field", "tenths")
        .agg(
            n_accepted.alias("n_accepted"),
            n_correct.alias("n_right"),
            try_divide(n_correct, n_accepted).alias("precision_rate"),
            try_divide(n_correct, F.sum("right")).alias("recall_rate"),
        )
    )


def find_majority_aliases(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Find spellings that a strict majority of their reviews map to a single different name."""

    def build_vote(raw_name_col: str, label_col: str) -> Column:
        return struct(
            spelling(raw_name_col).alias("alias"), spelling(label_col).alias("target")
        )

    votes = explode_place_fields(
        build_vote("cidade", "city_name"), build_vote("bairro", "neighbourhood_name")
    )
    return (
        join_latest_reviews(listings, reviews)
        .select(votes.alias("field", "vote"))
        .groupBy("field", "vote.alias", "vote.target")
        .count()
        .groupBy("field", "alias")
        .agg(
            max_by("target", "count").alias("target"),
            F.max("count").alias("n_votes"),
            F.sum("count").alias("n_total"),
        )
        .filter((col("alias") != "") & (col("target") != col("alias")))
        .filter(2 * col("n_votes") > col("n_total"))
    )


def get_majority_cities(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the most frequent `city_name` label per raw `cidade`, breaking ties lexicographically.

    Only each listing's latest review is counted, and it is ignored if its `city_name` is null.
    """
    sort_key = struct(-col("count"), "city_name")
    return (
        join_latest_reviews(listings.select("row_idx", "cidade"), reviews)
        .dropna(subset=["cidade", "city_name"])
        .groupBy("cidade", "city_name")
        .count()
        .groupBy("cidade")
        .agg(min_by("city_name", sort_key).alias("city_name"))
    )
