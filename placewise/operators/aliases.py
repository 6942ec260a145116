"""Resolve alias chains: dictionary entries whose value is also a key, such as former city names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, when, zeroifnull

from placewise.functions.text import fold_key
from placewise.operators.lookup import lookup_flag, lookup_join
from placewise.storage.scratch import materialize, materialize_to_table


def resolve_chains(dictionary: DataFrame) -> DataFrame:
    """Resolve each `key` of a materialized dictionary to `final_name` and `hops`, or `circular`.

    Uses pointer jumping: each iteration extends a path by the entire path of the entry it points
    to, so the iteration count is logarithmic in the longest chain. While any unresolved path can
    terminate, the one closest to its end does so in the next iteration. Paths remaining after an
    iteration that resolves none are therefore circular.
    """
    edges = dictionary.select("key", "value", fold_key("value").alias("next"))
    edges = lookup_flag(edges, dictionary.select(col("key").alias("next")), "is_key")
    has_next = col("is_key") & (col("next") != col("key"))
    paths = materialize(
        edges.select(
            "key",
            "value",
            when(has_next, col("next")).alias("next"),
            has_next.cast("int").alias("hops"),
        )
    )

    is_unresolved = isnotnull("next")
    previous_count = None
    while (unresolved_count := paths.filter(is_unresolved).count()) not in (
        0,
        previous_count,
    ):
        successors = paths.toDF("next", "value_ahead", "next_ahead", "hops_ahead")
        paths = materialize_to_table(
            lookup_join(paths, successors, "next").select(
                "key",
                coalesce("value_ahead", "value").alias("value"),
                col("next_ahead").alias("next"),
                (col("hops") + zeroifnull("hops_ahead")).alias("hops"),
            )
        )
        previous_count = unresolved_count
    return paths.select(
        "key",
        when(~is_unresolved, col("value")).alias("final_name"),
        when(~is_unresolved, col("hops")).alias("hops"),
        is_unresolved.alias("circular"),
    )
