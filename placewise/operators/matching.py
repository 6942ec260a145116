"""Match free-text names to the keys of a dictionary.

Names are heavily duplicated across listings, so only distinct names are matched. `lookup_join`
joins the results back to the listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnotnull, posexplode

from placewise.concurrency import run_in_parallel
from placewise.config import ESTIMATE_COLUMNS, LISTING_RULES, ListingRules
from placewise.encoders.base import Encoder
from placewise.encoders.spelling import TRIGRAM_ENCODER
from placewise.functions.columns import quoted
from placewise.functions.text import spelling, transliterate
from placewise.operators.approximate import approximate_nearest_join
from placewise.operators.dictionaries import restore_spelling
from placewise.operators.lookup import Lookup, lookup_join
from placewise.operators.nearest import VECTOR_COL, CandidateIndex, SearchConfig
from placewise.operators.sizes import materialize_with_size, inherit_size_estimate
from placewise.operators.skew import KEY_COUNT_COL, skew_joins
from placewise.session import repartition_across_cores
from placewise.storage.scratch import materialize

# Distance thresholds: up to NEAR_DISTANCE a name has one or two typos, beyond FAR_DISTANCE a match
# is usually wrong, and at UNRELATED_DISTANCE two unit vectors have no similarity.
NEAR_DISTANCE = 0.4
FAR_DISTANCE = 0.8
UNRELATED_DISTANCE = 2.0


class NameMatcher:
    """Reusable nearest-neighbour matcher over the keys of a stored or materialized dictionary.

    Keys and names are embedded unless they already have a `vector` column. If `group` is set, names
    are compared only with the entries that have the same value in that column.
    """

    def __init__(
        self,
        dictionary: DataFrame,
        encoder: Encoder = TRIGRAM_ENCODER,
        group: str | None = None,
    ) -> None:
        self._encoder = encoder
        if VECTOR_COL not in dictionary.columns:
            dictionary = inherit_size_estimate(
                encoder.embed(dictionary, "key"), dictionary
            )
        self._candidates = CandidateIndex(
            dictionary, SearchConfig(encoder.width, ["ord"], group)
        )

    def embedded(self, names: DataFrame, column: str) -> DataFrame:
        """Embed the names and repartition them so that `match` runs in a later stage.

        A task that both embeds and searches needs two Python workers at once. With separate stages,
        each task needs only one.
        """
        return repartition_across_cores(
            self._encoder.embed(repartition_across_cores(names), column)
        )

    def match(self, names: DataFrame, column: str, k: int = 1) -> DataFrame:
        """Join distinct rows to their `k` nearest entries, adding `distance` and `rank`.

        No distance threshold is applied. Only names with no vector or no candidates get nulls.
        """
        if VECTOR_COL not in names.columns:
            names = self._encoder.embed(repartition_across_cores(names), column)
        return self._candidates.nearest(names, k).drop("ord")


def get_distinct_place_names(
    listings: DataFrame, rules: ListingRules = LISTING_RULES
) -> DataFrame:
    """Return each distinct non-empty `name` from the city and neighbourhood columns."""
    place_names = array(quoted(rules.city_column), quoted(rules.neighbourhood_column))
    return (
        listings.select(explode(place_names).alias("name"))
        .filter(col("name") != "")
        .distinct()
    )


def typed_cities(listings: DataFrame, rules: ListingRules = LISTING_RULES) -> DataFrame:
    """Aggregate cleaned listings by `cidade`, returning `n_listings` and `first_row`."""
    return listings.groupBy(col(quoted(rules.city_column)).alias("cidade")).agg(
        count("*").alias("n_listings"),
        F.min(quoted(rules.row_column)).alias("first_row"),
    )


def typed_neighbourhoods(
    listings: DataFrame, rules: ListingRules = LISTING_RULES
) -> DataFrame:
    """Count cleaned listings per non-null `bairro` as `n_listings`."""
    name = col(quoted(rules.neighbourhood_column))
    grouped = listings.filter(name.isNotNull()).groupBy(name.alias("bairro"))
    return grouped.agg(count("*").alias("n_listings"))


def aggregate_place_names(
    listings: DataFrame, rules: ListingRules = LISTING_RULES
) -> DataFrame:
    """Return `(is_city, name, n_listings, first_row)` for cities and neighbourhoods in one scan."""
    place_names = array(quoted(rules.city_column), quoted(rules.neighbourhood_column))
    return (
        listings.select(
            col(quoted(rules.row_column)).alias("row"), posexplode(place_names)
        )
        .filter(isnotnull("col"))
        .groupBy((col("pos") == 0).alias("is_city"), col("col").alias("name"))
        .agg(count("*").alias("n_listings"), F.min("row").alias("first_row"))
    )


def match_cities(names: DataFrame, matcher: NameMatcher, k: int = 1) -> DataFrame:
    """Add `city_key`, `city_name`, `distance` and `rank` to rows with distinct `cidade`."""
    matches = matcher.match(names, "cidade", k)
    return matches.withColumnsRenamed({"key": "city_key", "value": "city_name"})


def match_neighbourhoods(names: DataFrame, matcher: NameMatcher) -> DataFrame:
    """Add `bairro_estimado` and `distance` to distinct rows that have a `bairro`."""
    matches = matcher.match(names, "bairro").drop("value", "rank")
    return matches.withColumnRenamed("key", "bairro_estimado")


def match_approximately(
    df: DataFrame,
    column: str,
    names: DataFrame,
    recall: float,
    near: float = FAR_DISTANCE,
) -> DataFrame:
    """Add the approximate nearest `name` and its `distance` to distinct texts.

    Use this when there are too many names for an exhaustive search. Of the texts with a name within
    distance `near`, a fraction of at least `recall` get their true nearest neighbour. Both sides
    are deduplicated by normalized spelling first, so texts that differ only in case or accents get
    the same match.
    """

    def deduplicate_and_embed(input_df: DataFrame, text_column: str) -> DataFrame:
        deduplicated = input_df.groupBy("spelling").agg(
            F.min(text_column).alias(text_column)
        )
        return materialize(
            TRIGRAM_ENCODER.embed(repartition_across_cores(deduplicated), text_column)
        )

    texts = materialize(df.withColumn("spelling", spelling(column)))
    names = names.select("name").distinct().withColumn("spelling", spelling("name"))
    queries, candidates = run_in_parallel(
        df.sparkSession,
        lambda: deduplicate_and_embed(texts, column).drop(column),
        lambda: deduplicate_and_embed(names, "name").drop("spelling"),
    )
    search_config = SearchConfig(TRIGRAM_ENCODER.width, ["name"])
    matches = approximate_nearest_join(
        queries, candidates, search_config, recall=recall, near=near
    )
    return lookup_join(texts, materialize(matches.drop("rank")), "spelling").drop(
        "spelling"
    )


def with_city_key(df: DataFrame, matcher: NameMatcher) -> DataFrame:
    """Append the nearest `city_key` to rows that have a `cidade`, matching each name once."""
    matches = match_cities(
        matcher.embedded(df.select("cidade").distinct(), "cidade"), matcher
    )
    return lookup_join(
        df, materialize_with_size(matches.select("cidade", "city_key")), "cidade"
    )


def aggregate_matched_cities(city_matches: DataFrame) -> DataFrame:
    """Return the total `n_listings` and earliest `first_row` for each matched `city_key`."""
    return (
        city_matches.filter(isnotnull("city_key"))
        .groupBy("city_key")
        .agg(
            F.sum("n_listings").alias("n_listings"),
            F.min("first_row").alias("first_row"),
        )
    )


def match_official_cities(
    city_matches: DataFrame, city_dictionary: DataFrame
) -> DataFrame:
    """Return each raw `cidade` with `n_listings` and its official name as `cidade_estimada`."""
    official_matches = restore_spelling(
        city_matches, city_dictionary, transliterate("city_key")
    )
    return official_matches.select(
        "cidade", "n_listings", col("city").alias("cidade_estimada")
    )


def add_estimates(
    listings: DataFrame,
    cities: DataFrame,
    neighbourhoods: DataFrame,
    rules: ListingRules = LISTING_RULES,
) -> DataFrame:
    """Append `cidade_estimada` and `bairro_estimado` from stored match tables keyed by raw name.

    The listings are read once. If a join needs a shuffle, the tables' `n_listings` counts are used
    to spread hot keys across partitions.
    """

    def build_lookup(
        matches: DataFrame, name_column: str, join_key: str, estimate_column: str
    ) -> Lookup:
        lookup_df = matches.select(name_column, "n_listings", estimate_column).toDF(
            join_key, KEY_COUNT_COL, estimate_column
        )
        return inherit_size_estimate(lookup_df, matches), [join_key]

    lookups = [
        build_lookup(cities, "cidade", rules.city_column, "cidade_estimada"),
        build_lookup(
            neighbourhoods, "bairro", rules.neighbourhood_column, "bairro_estimado"
        ),
    ]
    return skew_joins(listings.drop(*ESTIMATE_COLUMNS), lookups, rules.row_column)
