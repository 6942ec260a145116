"""Suggested repairs for listings with swapped or missing place fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from placewise.config import TEST_IDS
from placewise.functions.text import spelling
from placewise.operators.cleaning import exclude_ids, require_values
from placewise.operators.lookup import lookup_flag, lookup_join
from placewise.plans.normalization import Normalization
from placewise.storage.scratch import materialize


def find_swapped_places(run: Normalization) -> DataFrame:
    """Find listings whose city and neighbourhood fields are swapped.

    A listing qualifies if `bairro` names a city and `cidade` names one of its neighbourhoods but
    no known city. Adds `city_key` and `neighbourhood`, as spelled in that city's directory.
    """
    city_keys = run.city_dictionary.select("key")
    neighbourhoods = (
        run.names_listed_by(city_keys.toDF("city_key"))
        .groupBy("city_key", spelling("name").alias("typed_city"))
        .agg(min_by("name", struct("page", "pos")).alias("neighbourhood"))
    )
    candidates = lookup_flag(
        neighbourhoods, city_keys.toDF("typed_city"), "is_city"
    ).filter(~col("is_city"))
    # Make the join keys non-nullable so Spark does not normalise each name again for a null check.
    keyed_listings = require_values(run.listings, ["bairro"]).withColumns(
        {
            "city_key": coalesce(spelling("bairro"), lit("")),
            "typed_city": coalesce(spelling("cidade"), lit("")),
        }
    )
    joined = lookup_join(
        keyed_listings,
        materialize(candidates.drop("is_city")),
        "city_key",
        "typed_city",
    )
    return joined.filter(isnotnull("neighbourhood")).drop("typed_city")


def infer_missing_cities(raw: DataFrame, directory_names: DataFrame) -> DataFrame:
    """Look up candidate cities for non-test listings that have a neighbourhood but no city.

    Adds `n_places`, the number of places that list the neighbourhood, and the place's `state` and
    `slug` when the match is unique.
    """
    is_unique = count("*") == 1
    places = (
        directory_names.select(spelling("name").alias("spelling"), "state", "slug")
        .distinct()
        .groupBy("spelling")
        .agg(
            count("*").alias("n_places"),
            when(is_unique, F.min("state")).alias("state"),
            when(is_unique, F.min("slug")).alias("slug"),
        )
    )
    listings_without_city = (
        exclude_ids(raw, "id", TEST_IDS)
        .filter(isnull("cidade") | (col("cidade") == ""))
        .transform(require_values, ["bairro"])
        .withColumn("spelling", spelling("bairro"))
    )
    joined = lookup_join(
        listings_without_city,
        materialize(places).filter(col("spelling") != ""),
        "spelling",
    )
    return joined.withColumn("n_places", zeroifnull("n_places")).drop("spelling")
