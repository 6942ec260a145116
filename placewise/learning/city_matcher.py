"""A city matcher trained on reviews to handle cases where spelling similarity fails.

The candidates for each spelling are its nearest dictionary keys, the most popular city it could
abbreviate, the city with the most review votes, and no city. Logistic regression scores them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    left,
    lit,
    log1p,
    min_by,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)

from placewise.concurrency import run_in_parallel, stage
from placewise.functions.text import spelling
from placewise.learning import logistic
from placewise.learning.reviews import join_latest_reviews
from placewise.operators.lookup import lookup_join
from placewise.operators.matching import NEAR_DISTANCE, UNRELATED_DISTANCE
from placewise.plans.normalization import Normalization
from placewise.storage.files import write_table
from placewise.storage.scratch import materialize

_NUM_NEAREST_KEYS = 5
_MIN_PREFIX_LENGTH = 3

# The first letter of every word except the Portuguese connectives de, da, do, das and dos.
_INITIAL_PATTERN = r"(?<![^ ])(?!d(?:e|[ao]s?) )(\S)"


class LearntCityMatcher:
    """Train and apply a city matcher on one run's listings. The model is stored at `path`."""

    def __init__(self, run: Normalization, path: str) -> None:
        self._run = run
        self._votes_path = f"{path}/votes"
        self._weights_path = f"{path}/weights"

    def train(self, reviews: DataFrame) -> None:
        """Fit the model on all given reviews."""
        votes, _ = run_in_parallel(
            self._run.spark,
            lambda: write_table(self._votes(reviews), self._votes_path),
            lambda: self._offers,
        )
        # Exclude each example's own vote from its features to prevent target leakage.
        votes_for = col("votes_for")
        votes_against = col("votes_against")
        example_structs = array(
            _build_example(True, votes_for, votes_for - 1, votes_against),
            _build_example(False, votes_against, votes_for, votes_against - 1),
        )
        candidates = self._options(votes)
        examples = (
            candidates.select(
                *candidates.drop("votes_for", "votes_against").columns,
                inline(example_structs),
            )
            .filter(col("weight") > 0)
            .filter(col("is_offered") | (votes_for > 0))
        )
        logistic.train(examples, _build_features(), self._weights_path)

    def predict(self) -> DataFrame:
        """Add the stored model's `predicted_key` to the cleaned listings; null means no city."""
        votes = self._run.spark.read.parquet(self._votes_path)
        score = logistic.predict_probability(_build_features(), self._weights_path)
        sort_key = struct(score.alias("score"), -col("rank"), "city_key")
        predictions = (
            self._options(votes)
            .groupBy("spelling")
            .agg(F.max(sort_key)["city_key"].alias("predicted_key"))
        )
        name_predictions = lookup_join(
            self._names, materialize(predictions), "spelling"
        ).drop("spelling")
        return lookup_join(self._run.listings, materialize(name_predictions), "cidade")

    @stage
    def _nearest(self) -> DataFrame:
        nearest = self._run.nearest_cities(_NUM_NEAREST_KEYS)
        return materialize(nearest.withColumn("spelling", spelling("cidade")))

    @property
    def _names(self) -> DataFrame:
        return self._nearest.filter(zeroifnull("rank") <= 1).select(
            "cidade", "spelling"
        )

    @stage
    def _popularity(self) -> DataFrame:
        """Count listings per city, using only top-ranked matches within `NEAR_DISTANCE`."""
        close_matches = self._nearest.filter(
            (col("rank") == 1) & (col("distance") <= NEAR_DISTANCE)
        )
        return materialize(
            close_matches.groupBy("city_key").agg(
                F.sum("n_listings").alias("popularity")
            )
        )

    @stage
    def _offers(self) -> DataFrame:
        """Generate the base candidates for every spelling, independent of reviews."""
        key = col("city_key")
        prefix_lengths = sequence(
            least(F.length(key), lit(_MIN_PREFIX_LENGTH)), F.length(key)
        )
        abbreviations = array_append(
            transform(prefix_lengths, lambda length: trim(left(key, length))),
            array_join(regexp_extract_all(key, lit(_INITIAL_PATTERN)), ""),
        )
        most_popular_city = F.max(struct("popularity", key))["city_key"]
        spellings = self._names.select("spelling")
        expansions = (
            self._popularity.withColumn("spelling", explode(abbreviations))
            .groupBy("spelling")
            .agg(most_popular_city.alias("city_key"), lit(True).alias("is_short_form"))
            .join(spellings, "spelling", "left_semi")
        )
        return materialize(
            self._nearest.select("spelling", "city_key", "distance", "rank")
            .unionByName(expansions, allowMissingColumns=True)
            .unionByName(spellings, allowMissingColumns=True)
            .withColumn("is_offered", lit(True))
        )

    def _votes(self, reviews: DataFrame) -> DataFrame:
        """Return `(spelling, city_key, votes)`, dropping non-null labels not in the dictionary."""
        keys = self._run.city_dictionary.groupBy(trim("key").alias("label")).agg(
            min_by("key", "ord").alias("city_key")
        )
        label_counts = (
            join_latest_reviews(self._run.listings.select("row_idx", "cidade"), reviews)
            .groupBy(
                spelling("cidade").alias("spelling"),
                spelling("city_name").alias("label"),
            )
            .agg(count("*").alias("votes"))
        )
        votes = lookup_join(label_counts, materialize(keys), "label")
        return votes.filter(isnull("label") | isnotnull("city_key")).drop("label")

    def _options(self, votes: DataFrame) -> DataFrame:
        """Merge base candidates with review votes into one row per `(spelling, city_key)`."""
        spelling_window = Window.partitionBy("spelling")
        candidates = (
            self._offers.unionByName(votes, allowMissingColumns=True)
            .groupBy("spelling", "city_key")
            .agg(
                coalesce(F.min("distance"), lit(UNRELATED_DISTANCE)).alias("distance"),
                F.min("rank").alias("rank"),
                (count("is_short_form") > 0).alias("is_short_form"),
                (count("is_offered") > 0).alias("is_offered"),
                zeroifnull(F.sum("votes")).alias("votes_for"),
            )
            .withColumns(
                {
                    "least_distance": F.min("distance").over(spelling_window),
                    "votes_against": F.sum("votes_for").over(spelling_window)
                    - col("votes_for"),
                    "is_favourite": F.max("votes_for").over(spelling_window)
                    == col("votes_for"),
                }
            )
            # Noisy minority votes on a very common spelling would dominate the training set.
            .filter(col("is_offered") | col("is_favourite"))
        )
        return lookup_join(candidates, self._popularity, "city_key")


def _build_example(
    label: bool, weight: Column, votes_for: Column, votes_against: Column
) -> Column:
    return struct(
        lit(label).alias("label"),
        weight.alias("weight"),
        votes_for.alias("votes_for"),
        votes_against.alias("votes_against"),
    )


def _build_features() -> list[Column]:
    no_city = isnull("city_key")
    min_distance = col("least_distance")
    is_nearest = col("rank").eqNullSafe(1)
    is_short_form = col("is_short_form")
    votes_for = col("votes_for")
    return [
        is_nearest,
        when(is_nearest, min_distance).otherwise(0),
        when(~no_city, least(col("distance") - min_distance, lit(0.5))).otherwise(0),
        log1p(zeroifnull("popularity")),
        is_short_form,
        when(is_short_form, min_distance).otherwise(0),
        votes_for / (votes_for + col("votes_against") + 0.5),
        when(votes_for > 0, min_distance).otherwise(0),
        no_city,
        when(no_city, min_distance).otherwise(0),
        no_city & ~col("spelling").rlike("[a-z]"),
    ]
