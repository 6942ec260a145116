"""Market reports on normalised listings: duplicate detection and prices by place."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from placewise.config import ACTIVE
from placewise.operators.lookup import lookup_join
from placewise.operators.medians import exact_medians
from placewise.plans.incremental import current_versions
from placewise.storage.scratch import materialize

_DUPLICATE_KEY_COLUMNS = [
    "cidade_estimada",
    "bairro_estimado",
    "id_modalidade",
    "tipo",
    "area_m2",
    "preco",
]


def duplicate_listings(normalized: DataFrame) -> DataFrame:
    """Return listings whose place, deal type, property type, area and price match another id."""
    listings = (
        normalized.select("row_idx", "id", "cidade", "bairro", *_DUPLICATE_KEY_COLUMNS)
        .dropna()
        .filter((col("area_m2") > 0) & (col("preco") > 0))
    )
    # Most properties have one id, so filter them out with a cheap min/max before distinct counts.
    duplicate_keys = (
        listings.groupBy(*_DUPLICATE_KEY_COLUMNS)
        .agg(when(F.min("id") < F.max("id"), F.min("row_idx")).alias("group_id"))
        .filter(isnotnull("group_id"))
    )
    members = lookup_join(
        listings, materialize(duplicate_keys), *_DUPLICATE_KEY_COLUMNS
    ).drop(*_DUPLICATE_KEY_COLUMNS)
    members = materialize(members.filter(isnotnull("group_id")))
    group_counts = members.groupBy("group_id").agg(
        count_distinct("id").alias("n_ids"),
        count_distinct("cidade", "bairro").alias("n_spellings"),
    )
    return lookup_join(
        members.drop("cidade", "bairro"), materialize(group_counts), "group_id"
    )


def summarize_prices(normalized: DataFrame) -> DataFrame:
    """Compute listing counts and the median price per square metre.

    Only listings whose current version is active are included. Results are grouped by deal type
    at three place levels: `neighbourhood`, `city` and `all`.
    """
    city = col("cidade_estimada")
    neighbourhood = col("bairro_estimado")
    null_string = lit(None).cast("string")
    group_keys = array(
        _group("neighbourhood", city, neighbourhood),
        _group("city", city, null_string),
        _group("all", null_string, null_string),
    )
    price, area = col("preco"), col("area_m2")
    has_price_and_area = (
        (price > 0) & (price < math.inf) & (area > 0) & (area < math.inf)
    )
    unit_price = when(has_price_and_area, price / area).alias("rate")
    versions = normalized.select(
        "id",
        "row_idx",
        "atualizado_em",
        "status",
        "id_modalidade",
        city,
        neighbourhood,
        unit_price,
    )
    active = current_versions(versions).filter(col("status") == ACTIVE)
    exploded = materialize(active).select(
        "id", "rate", explode(group_keys).alias("group")
    )
    counts = exploded.groupBy("group").agg(
        count("*").alias("n_listings"), count("rate").alias("n_priced")
    )
    return counts.join(
        exact_medians(exploded, "group", "rate", "id"), "group", "left"
    ).select(
        "group.*", "n_listings", "n_priced", col("median").alias("median_price_m2")
    )


def _group(level: str, city: Column, neighbourhood: Column) -> Column:
    """Build the group key as a struct so that joins still match when a field is null."""
    return struct(
        lit(level).alias("place_level"),
        "id_modalidade",
        city.alias("cidade_estimada"),
        neighbourhood.alias("bairro_estimado"),
    )
