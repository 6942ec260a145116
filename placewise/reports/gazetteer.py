"""Audits of the city dictionary, its source municipality lists and its vector cache."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from placewise.functions.arrays import is_valid_vector, squared_norm
from placewise.functions.text import fold_key
from placewise.operators.lookup import lookup_join
from placewise.operators.ordinals import with_ordinal
from placewise.storage.scratch import materialize

_UNIT_SQUARED_NORM_RANGE = (0.98, 1.02)


def diff_downloads(municipalities: DataFrame) -> DataFrame:
    """Return the changes to each municipality `code` between consecutive readable downloads."""
    entry = struct("nome", "uf", fold_key("nome").alias("key"))
    entries = materialize(
        municipalities.filter(isnotnull("code"))
        .groupBy("payload_id", "code")
        .agg(max_by(entry, "pos").alias("entry"))
    )
    downloads = with_ordinal(
        entries.select("payload_id").distinct(), ["payload_id"], "download"
    )
    snapshots = lookup_join(entries, downloads, "payload_id").drop("payload_id")
    current = snapshots.withColumnRenamed("entry", "new")
    previous = snapshots.withColumnRenamed("entry", "old")
    previous = previous.withColumn("download", col("download") + 1)
    change = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(col("old.key") != col("new.key"), "renamed")
        .when(col("old.nome") != col("new.nome"), "respelled")
        .when(~equal_null("old.uf", "new.uf"), "moved")
    )
    joined = current.join(previous, ["download", "code"], "full").filter(
        col("download") > 0
    )
    return (
        lookup_join(joined, downloads, "download")
        .select(
            "payload_id",
            "code",
            change.alias("change"),
            col("old.nome").alias("old_name"),
            col("new.nome").alias("new_name"),
        )
        .dropna(subset=["payload_id", "change"])
    )


def find_name_collisions(municipalities: DataFrame) -> DataFrame:
    """Return dictionary keys shared by multiple municipalities, with each key's latest spelling."""
    return (
        municipalities.groupBy(fold_key("nome").alias("city_key"))
        .agg(
            max_by("nome", struct("payload_id", "pos")).alias("city_name"),
            count_distinct("code").alias("n_codes"),
            count_distinct("uf").alias("n_states"),
            count_distinct("nome").alias("n_spellings"),
        )
        .filter(col("n_codes") > 1)
    )


def validate_vector_cache(
    cache: DataFrame, dictionary: DataFrame, dim: int
) -> DataFrame:
    """Report whether the `(city_key, embedding)` cache has exactly one valid vector per key."""
    has_unit_length = squared_norm("embedding").between(*_UNIT_SQUARED_NORM_RANGE)
    cache_counts = cache.groupBy("city_key").agg(
        count("*").alias("n_entries"),
        count_if(is_valid_vector("embedding", dim) & has_unit_length).alias("n_sound"),
    )
    keys = dictionary.select(
        col("key").alias("city_key"), lit(True).alias("is_current")
    )
    verdict = (
        when(isnull("is_current"), "stale")
        .when(col("n_entries") == 0, "missing")
        .when(col("n_sound") == 0, "damaged")
        .when(col("n_entries") > 1, "repeated")
        .otherwise("ok")
    )
    return (
        cache_counts.join(keys, "city_key", "full")
        .fillna(0, ["n_entries", "n_sound"])
        .select("city_key", "n_entries", "n_sound", verdict.alias("verdict"))
    )
