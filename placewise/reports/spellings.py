"""Profiling of input place names, independent of any dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    min_by,
    struct,
)

from placewise.functions.columns import truncate_to_month
from placewise.functions.text import spelling
from placewise.operators.lookup import lookup_join
from placewise.operators.similarity import cluster_similar_names
from placewise.storage.scratch import materialize

# Log2 of the HyperLogLog bucket count, giving a standard error of 0.4%.
_HLL_LOG_BUCKETS = 16


def cluster_spellings(input_cities: DataFrame, max_distance: float) -> DataFrame:
    """Return each normalised `spelling` with its cluster's size and most frequent member."""
    spellings = materialize(
        input_cities.groupBy(spelling("cidade").alias("spelling")).agg(
            F.sum("n_listings").alias("n_listings")
        )
    ).filter(col("spelling") != "")
    members = materialize(cluster_similar_names(spellings, "spelling", max_distance))
    clusters = members.groupBy("family").agg(
        min_by("spelling", struct(-col("n_listings"), "spelling")).alias(
            "representative"
        ),
        count("*").alias("family_size"),
    )
    return lookup_join(members, materialize(clusters), "family").drop("family")


def estimate_monthly_name_counts(listings: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct name counts in a single scan."""
    monthly = materialize(
        listings.groupBy(truncate_to_month("delivered_at").alias("month")).agg(
            count("*").alias("n_listings"),
            hll_sketch_agg("cidade", _HLL_LOG_BUCKETS).alias("cities"),
            hll_sketch_agg("bairro", _HLL_LOG_BUCKETS).alias("neighbourhoods"),
        )
    )
    months = lit([month for (month,) in monthly.select("month").collect()]).cast(
        "array<date>"
    )
    target_month = explode(F.filter(months, lambda month: month >= col("month"))).alias(
        "month"
    )
    cumulative = (
        monthly.select(
            target_month, hll_union("cities", "neighbourhoods").alias("names")
        )
        .groupBy("month")
        .agg(hll_sketch_estimate(hll_union_agg("names")).alias("n_names_so_far"))
    )
    return monthly.join(cumulative, "month").select(
        "month",
        "n_listings",
        hll_sketch_estimate("cities").alias("n_cities"),
        hll_sketch_estimate("neighbourhoods").alias("n_neighbourhoods"),
        "n_names_so_far",
    )
