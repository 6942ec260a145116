"""Ordered dictionaries of canonical names, represented as DataFrames.

A dictionary has one row per `key`, with its `value` and an `ord` that sorts in insertion order.
The order matters because it breaks ties between equidistant keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)

from placewise.functions.text import fold_key, lookup_key, title_case, transliterate
from placewise.operators.lookup import lookup_join
from placewise.operators.ordinals import with_ordinal
from placewise.operators.sizes import is_known_to_fit, inherit_size_estimate
from placewise.session import BROADCAST_BYTES, get_size_limit

CITIES = "cidades"
NEIGHBOURHOODS = "bairros"


def build_ordered_dictionary(
    entries: DataFrame, key: Column, value: Column | str, order: Column
) -> DataFrame:
    """Deduplicate entries by `key`, keeping the first position and last value in `order`."""
    return (
        entries.withColumns({"key": key, "ord": order})
        .groupBy("key")
        .agg(max_by(value, "ord").alias("value"), F.min("ord").alias("ord"))
    )


def city_dictionary(municipalities: DataFrame) -> DataFrame:
    """Map normalized city names to their official spellings, in download order."""
    return build_ordered_dictionary(
        municipalities, fold_key("nome"), "nome", struct("payload_id", "pos")
    )


def neighbourhood_dictionary(listed_names: DataFrame) -> DataFrame:
    """Map each raw neighbourhood name to the last city that lists it.

    Cities are ordered by `first_row`, their first occurrence in the listings.
    """
    order = struct("first_row", "page", "pos")
    dictionary = build_ordered_dictionary(listed_names, col("name"), "city_key", order)
    return dictionary.withColumn("value", format_city_key("value"))


def build_edits_dictionary(edits: DataFrame) -> DataFrame:
    """Build a dictionary from the entries of dictionary files, ordered by file save time."""
    order = struct("saved_at", "file_id", "pos")
    return build_ordered_dictionary(edits, col("entry_key"), "entry_value", order)


def format_city_key(city_key: Column | str) -> Column:
    """Format a city key as a display name, for use until its official spelling is restored."""
    return title_case(transliterate(city_key))


def renumber_entries(dictionary: DataFrame) -> DataFrame:
    """Replace `ord` with consecutive integers starting at 0.

    A dictionary small enough to broadcast is sorted in one partition to avoid range partitioning.
    """
    if is_known_to_fit(
        dictionary, get_size_limit(dictionary.sparkSession, BROADCAST_BYTES)
    ):
        sorted_df = dictionary.coalesce(1).sortWithinPartitions("ord")
        return sorted_df.withColumn("ord", monotonically_increasing_id())
    return with_ordinal(dictionary, ["ord"], "ord")


def restore_spelling(
    df: DataFrame, dictionary: DataFrame, text: Column | str
) -> DataFrame:
    """Exact-match `text` against a stored dictionary, adding `lookup_text`, `city` and `found`.

    `city` is the matched entry's value, or the lower-cased lookup text if there is no match.
    """
    entries = dictionary.select(
        col("key").alias("lookup_text"), col("value").alias("city")
    )
    keyed_df = df.withColumn("lookup_text", lookup_key(text))
    joined_df = lookup_join(
        keyed_df, inherit_size_estimate(entries, dictionary), "lookup_text"
    )
    return joined_df.withColumns(
        {"city": coalesce("city", "lookup_text"), "found": isnotnull("city")}
    )


def diff_dictionaries(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each key in either version with its old and new value, position and `change` type."""
    old_df = old_df.select(
        "key", col("value").alias("old_value"), col("ord").alias("old_ord")
    )
    new_df = new_df.select(
        "key", col("value").alias("new_value"), col("ord").alias("new_ord")
    )
    change = (
        when(isnull("old_ord"), "added")
        .when(isnull("new_ord"), "removed")
        .when(col("old_value").eqNullSafe(col("new_value")), "kept")
        .otherwise("changed")
    )
    joined_df = old_df.join(new_df, "key", "full").withColumn("change", change)
    return joined_df.select(
        "key", "old_value", "new_value", "old_ord", "new_ord", "change"
    )


def apply_edits(dictionary: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert manual edits into a dictionary, ordered by file save time.

    Existing keys are updated and keep their position; new keys are appended. `origin` marks each
    entry as `built`, `updated` or `added`. The operation is idempotent.
    """
    if "origin" not in dictionary.columns:
        dictionary = dictionary.withColumn("origin", lit("built"))
    changes = build_edits_dictionary(edits).toDF("key", "new_value", "edit_ord")
    is_new = isnull("ord")
    origin = (
        when(is_new, "added")
        .when(isnotnull("edit_ord") & (col("origin") == "built"), "updated")
        .otherwise(col("origin"))
    )
    return dictionary.join(changes, "key", "full").select(
        "key",
        coalesce("new_value", "value").alias("value"),
        struct(is_new.alias("is_new"), "ord", "edit_ord").alias("ord"),
        origin.alias("origin"),
    )
