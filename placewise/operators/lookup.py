"""Left joins from a large, skewed table to smaller lookup tables.

A single raw name can account for a third of all listings, which skews a plain shuffle join. The
table of distinct names grows with the data, so it cannot always be broadcast either.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    isnull,
    lit,
    log2,
    struct,
    when,
    xxhash64,
)

from placewise.concurrency import run_in_parallel
from placewise.functions.columns import quoted
from placewise.operators.sizes import measure, estimate_row_bytes
from placewise.session import BROADCAST_BYTES, get_size_limit
from placewise.storage.scratch import materialize

Lookup = tuple[DataFrame, list[str]]


def lookup_join(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Left join `rows` to `table` on the columns `keys`. See `lookup_joins`."""
    return lookup_joins(rows, [(table, list(keys))])


def lookup_flag(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add a boolean column `name` marking the rows that match a table of distinct `keys`."""
    flagged = lookup_join(rows, keys.withColumn(name, lit(True)), *keys.columns)
    return flagged.withColumn(name, isnotnull(name))


def lookup_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows that match a table of distinct `keys`."""
    return lookup_flag(rows, keys, "_occurs").filter("_occurs").drop("_occurs")


def fits_a_broadcast(table: DataFrame) -> bool:
    """Return whether `table` is small enough for `lookup_joins` to broadcast it in full."""
    return measure(table).bytes <= get_size_limit(table.sparkSession, BROADCAST_BYTES)


def lookup_joins(rows: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Left join `rows` to each `(table, keys)`, appending the tables' non-key columns.

    Each table is measured first, so it should be stored or materialized. Tables that fit in
    `spark.placewise.broadcastBytes` are broadcast. For larger tables, only the most frequent keys
    in `rows` are broadcast, including those with no match. Only the few remaining rows are
    shuffled, and none of their keys is hot.
    """
    max_bytes = get_size_limit(rows.sparkSession, BROADCAST_BYTES)
    sizes = run_in_parallel(
        rows.sparkSession, *(partial(measure, table) for table, _ in lookups)
    )
    output_columns = list(rows.columns)
    large_lookups = []
    for (table, keys), size in zip(lookups, sizes):
        output_columns += [name for name in table.columns if name not in keys]
        if size.bytes <= max_bytes:
            rows = rows.join(broadcast(table), keys, "left")
        else:
            large_lookups.append((table, keys))
    if large_lookups:
        rows = _hybrid_joins(rows, large_lookups, max_bytes)
    return rows.select(*map(quoted, output_columns))


def _hybrid_joins(
    rows: DataFrame, lookups: Sequence[Lookup], max_bytes: int
) -> DataFrame:
    """Broadcast join on hot keys and shuffle only the rows that have a cold key."""
    lookups_by_col = {f"_found_{i}": lookup for i, lookup in enumerate(lookups)}
    probed, broadcast_misses = rows, {}
    for result_col, (table, keys) in lookups_by_col.items():
        hot_keys = _find_hot_keys(table, rows, keys, max_bytes).withColumn(
            f"{result_col}_seen", lit(True)
        )
        hot_lookup = materialize(
            hot_keys.join(
                _pack_values(table, keys, result_col).hint("merge"), keys, "left"
            )
        )
        probed = probed.join(broadcast(hot_lookup), keys, "left")
        broadcast_misses[result_col] = isnull(f"{result_col}_seen") & _all_not_null(
            keys
        )
    needs_shuffle = reduce(operator.or_, broadcast_misses.values())

    # A row may be shuffled for one cold key while another of its keys is hot. The hot key is
    # already resolved, so salt that join with a hash of all the row's keys to avoid skew.
    row_salt = xxhash64(*(quoted(key) for _, keys in lookups for key in keys))
    cold_rows = probed.filter(needs_shuffle)
    for result_col, (table, keys) in lookups_by_col.items():
        full_lookup = _pack_values(table, keys, "_rare").withColumn(
            "_salt", _key_hash(keys)
        )
        cold_rows = (
            cold_rows.withColumn(
                "_salt",
                when(broadcast_misses[result_col], _key_hash(keys)).otherwise(row_salt),
            )
            .join(full_lookup.hint("merge"), [*keys, "_salt"], "left")
            .withColumn(result_col, coalesce(result_col, "_rare"))
            .drop("_salt", "_rare")
        )
    joined = probed.filter(~needs_shuffle).unionByName(cold_rows)
    return joined.select(
        *map(quoted, rows.columns),
        *(f"{result_col}.*" for result_col in lookups_by_col),
    )


def _find_hot_keys(
    table: DataFrame, rows: DataFrame, keys: list[str], max_bytes: int
) -> DataFrame:
    """Return the keys in `rows` with the most occurrences per lookup byte, up to `max_bytes`.

    Keys are selected in power-of-two buckets. An excluded key's share of the rows is less than
    twice its share of `max_bytes`, so it cannot be hot.
    """
    key_columns = [quoted(key) for key in keys]
    key_counts = rows.groupBy(*key_columns).agg(count("*").alias("_uses"))
    key_sizes = table.groupBy(*key_columns).agg(
        F.sum(estimate_row_bytes(table.schema)).alias("_bytes")
    )
    bucket = floor(log2(col("_uses") / col("_bytes")))
    key_stats = key_counts.filter(_all_not_null(keys)).join(
        key_sizes.hint("merge"), keys, "left"
    )
    key_stats = key_stats.withColumn(
        "_bytes", coalesce("_bytes", estimate_row_bytes(key_counts.schema))
    )
    bucketed_keys = materialize(key_stats.withColumn("_band", bucket))

    bucket_sizes = sorted(
        bucketed_keys.groupBy("_band").sum("_bytes").collect(), reverse=True
    )
    cumulative_bytes = accumulate(size for _, size in bucket_sizes)
    hot_buckets = [
        bucket_id
        for (bucket_id, _), total in zip(bucket_sizes, cumulative_bytes)
        if total <= max_bytes
    ]
    return bucketed_keys.filter(col("_band").isin(hot_buckets)).select(*key_columns)


def _pack_values(table: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Pack the non-key columns into a struct, which is null only for unmatched rows of a join."""
    value_columns = [quoted(column) for column in table.columns if column not in keys]
    return table.select(*map(quoted, keys), struct(*value_columns).alias(name))


def _all_not_null(keys: list[str]) -> Column:
    return reduce(operator.and_, (isnotnull(quoted(key)) for key in keys))


def _key_hash(keys: list[str]) -> Column:
    return xxhash64(*map(quoted, keys))
