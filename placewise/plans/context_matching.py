"""Match names using a listing's context: its city, its state, or city and neighbourhood jointly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    struct,
    trim,
    upper,
    when,
)

from placewise.concurrency import run_in_parallel
from placewise.encoders.base import Encoder
from placewise.encoders.spelling import TRIGRAM_ENCODER
from placewise.operators.lookup import lookup_semi_join, lookup_flag, lookup_join
from placewise.operators.matching import (
    UNRELATED_DISTANCE,
    NameMatcher,
    match_neighbourhoods,
)
from placewise.operators.matrices import DECIMALS
from placewise.plans.normalization import Normalization
from placewise.session import repartition_across_cores
from placewise.storage.scratch import materialize


def neighbourhoods_within_city(run: Normalization) -> DataFrame:
    """Add `city_key`, `bairro_estimado` and `distance`, searching only the listing's own city."""
    listed_names, listings = run_in_parallel(
        run.spark,
        lambda: run.listed_names,
        lambda: run.with_city(run.listings, "city_key"),
    )
    matches = _match_within_cities(listings, listed_names, run.encoder)
    return lookup_join(listings, matches, "city_key", "bairro")


def match_places_jointly(
    run: Normalization, num_candidates: int = 5, city_weight: float = 10.0
) -> DataFrame:
    """Select the lowest-cost city and neighbourhood match for each distinct pair of input names.

    Returns `(cidade, bairro, city_key, bairro_estimado, cost)`. The cost is `city_weight` times
    the city's distance plus that of its nearest neighbourhood, so the latter breaks near-ties.
    """
    ranked_cities, name_pairs, _ = run_in_parallel(
        run.spark,
        lambda: materialize(run.nearest_cities(num_candidates)),
        lambda: materialize(
            repartition_across_cores(
                run.listings.select("cidade", "bairro").dropna().distinct()
            )
        ),
        lambda: run.latest_pages,
    )
    ranked_cities = ranked_cities.select(
        "cidade", "city_key", "rank", col("distance").alias("city_distance")
    )
    candidates = lookup_join(name_pairs, ranked_cities, "cidade")
    listed_names = run.names_listed_by(ranked_cities.select("city_key").distinct())
    matches = _match_within_cities(candidates, listed_names, run.encoder)

    cost = city_weight * col("city_distance") + coalesce(
        "distance", lit(UNRELATED_DISTANCE)
    )
    candidate = struct(
        F.round(cost, DECIMALS).alias("cost"), "rank", "city_key", "bairro_estimado"
    )
    return (
        lookup_join(candidates, matches, "city_key", "bairro")
        .groupBy("cidade", "bairro")
        .agg(F.min(candidate).alias("best"))
        .select(
            "cidade", "bairro", "best.city_key", "best.bairro_estimado", "best.cost"
        )
    )


def cities_within_state(
    listings: DataFrame, municipalities: DataFrame, encoder: Encoder = TRIGRAM_ENCODER
) -> DataFrame:
    """Match each cleaned listing to a municipality from the latest download.

    Listings with a known `uf` are flagged `in_state` and matched within that state; the rest are
    matched nationwide. `uf` is overwritten from the match, and `code`, `nome` and `distance` are added.
    """
    municipalities = materialize(municipalities)
    latest_id = municipalities.agg(F.max("payload_id")).first()[0]
    latest = municipalities.filter(col("payload_id") == lit(latest_id))

    # Each municipality is a candidate in two scopes: its state and the whole country.
    state_scope = concat(lit("state "), "uf")
    country_scope = lit("country")
    entries = latest.select(
        col("nome").alias("key"),
        col("pos").alias("ord"),
        "code",
        "uf",
        explode(array(state_scope, country_scope)).alias("scope"),
    )

    def assign_scopes() -> DataFrame:
        normalized = listings.withColumn("uf", upper(trim("uf")))
        flagged = lookup_flag(
            normalized, materialize(latest.select("uf").distinct()), "in_state"
        )
        return flagged.withColumn(
            "scope", when(col("in_state"), state_scope).otherwise(country_scope)
        )

    scoped_listings, matcher = run_in_parallel(
        listings.sparkSession,
        assign_scopes,
        lambda: NameMatcher(entries, encoder, group="scope"),
    )
    matches = matcher.match(
        scoped_listings.select("cidade", "scope").distinct(), "cidade"
    )
    matches = materialize(matches.drop("rank").withColumnRenamed("key", "nome"))
    return lookup_join(scoped_listings.drop("uf"), matches, "cidade", "scope").drop(
        "scope"
    )


def _match_within_cities(
    df: DataFrame, listed_names: DataFrame, encoder: Encoder
) -> DataFrame:
    """Return the nearest listed name per distinct `(city_key, bairro)`, skipping cities with none."""
    entries = materialize(
        listed_names.select(
            "city_key", col("name").alias("key"), struct("page", "pos").alias("ord")
        )
    )

    def embed_input_pairs() -> DataFrame:
        cities_with_entries = materialize(entries.select("city_key").distinct())
        pairs = lookup_semi_join(
            df.select("city_key", "bairro").dropna(), cities_with_entries
        )
        return materialize(
            encoder.embed(repartition_across_cores(pairs.distinct()), "bairro")
        )

    pairs, matcher = run_in_parallel(
        df.sparkSession,
        embed_input_pairs,
        lambda: NameMatcher(entries, encoder, group="city_key"),
    )
    return materialize(match_neighbourhoods(pairs, matcher))
