"""Left join a wide, skewed table, read once, to lookup tables that hold its row count per key.

Lookup tables within `spark.placewise.broadcastBytes` are broadcast. The rest, however many, share a
single shuffle of the wide rows. The counts determine the number of salts for each hot key, which
keeps tasks balanced while replicating only the few lookup rows with hot keys.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    isnotnull,
    lit,
    nvl,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from placewise.concurrency import run_in_parallel
from placewise.functions.columns import quoted
from placewise.operators.lookup import Lookup, fits_a_broadcast
from placewise.operators.sizes import measure, materialize_with_size
from placewise.session import BROADCAST_BYTES, get_size_limit
from placewise.storage.scratch import materialize

# Lookup table column holding the number of left-side rows with each key.
KEY_COUNT_COL = "_uses"

# Rows per salt are capped at the average rows per partition divided by this value.
_SALTS_PER_PARTITION = 16


def skew_joins(df: DataFrame, lookups: Sequence[Lookup], id_column: str) -> DataFrame:
    """Left join `df` to each materialized `(table, keys)`, appending its columns except `KEY_COUNT_COL`.

    Each lookup table must have one row per key. Salts are derived from the unique `id_column`, so
    partitioning is deterministic across task retries. Inaccurate counts affect only load balancing,
    never correctness.
    """
    broadcast_flags = run_in_parallel(
        df.sparkSession, *(partial(fits_a_broadcast, t) for t, _ in lookups)
    )
    columns, large_lookups = list(df.columns), []
    keys_df = df.select(*(quoted(key) for _, keys in lookups for key in keys))
    for (table, keys), can_broadcast in zip(lookups, broadcast_flags):
        columns += table.drop(KEY_COUNT_COL, *keys).columns
        if can_broadcast:
            df = df.join(broadcast(table.drop(KEY_COUNT_COL)), keys, "left")
        else:
            large_lookups.append((table, keys))
    if large_lookups:
        table, keys = (
            large_lookups[0]
            if len(large_lookups) == 1
            else _combine_lookups(keys_df, large_lookups)
        )
        df = _salted_join(df, table, keys, xxhash64(quoted(id_column)))
    return df.select(*map(quoted, columns))


def _combine_lookups(keys_df: DataFrame, lookups: Sequence[Lookup]) -> Lookup:
    """Combine several lookups into one, with a row for each distinct key combination in `keys_df`.

    This costs an extra scan of the key columns, but the wide rows are shuffled only once.
    """
    all_keys = [key for _, keys in lookups for key in keys]
    key_columns = [quoted(key) for key in all_keys]
    combinations = keys_df.groupBy(*key_columns).agg(count("*").alias(KEY_COUNT_COL))
    for table, keys in lookups:
        combinations = _salted_join(combinations, table, keys, xxhash64(*key_columns))
    return materialize_with_size(combinations), all_keys


def _salted_join(
    df: DataFrame, table: DataFrame, keys: list[str], row_hash: Column
) -> DataFrame:
    """Run a null-safe salted left join. Rows with all-null keys never match and are spread over all salts."""
    spark = df.sparkSession
    key_columns = [quoted(key) for key in keys]
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_salts = _SALTS_PER_PARTITION * num_partitions
    rows_per_salt = max(
        (table.agg(F.sum(KEY_COUNT_COL)).first()[0] or 0) / max_salts, 1
    )
    # Fewer than `max_salts` keys can exceed `rows_per_salt`, which bounds the size of this broadcast.
    key_hash = xxhash64(*key_columns)
    num_salts = ceil(F.max(KEY_COUNT_COL) / rows_per_salt).alias("_salts")
    hot_keys = materialize(
        table.filter(col(KEY_COUNT_COL) > rows_per_salt)
        .groupBy(key_hash.alias("_hash"))
        .agg(num_salts)
    )

    def with_salt_counts(side: DataFrame) -> DataFrame:
        joined = side.withColumn("_hash", key_hash).join(
            broadcast(hot_keys), "_hash", "left"
        )
        return joined.withColumns(
            {"_salts": nvl("_salts", lit(1)), "_key": struct(*key_columns)}
        )

    has_key = reduce(operator.or_, map(isnotnull, key_columns))
    row_salt = pmod(row_hash, when(has_key, col("_salts")).otherwise(max_salts))
    all_salts = explode(sequence(lit(0).cast("bigint"), col("_salts") - 1))
    left = with_salt_counts(df).withColumn("_salt", row_salt).drop("_hash", "_salts")
    right = with_salt_counts(table.filter(has_key)).withColumn("_salt", all_salts)
    # A shuffle hash join avoids sorting the wide rows, but each lookup partition must fit in memory.
    can_hash_join = measure(table).bytes / num_partitions <= get_size_limit(
        spark, BROADCAST_BYTES
    )
    right = right.drop("_hash", "_salts", KEY_COUNT_COL, *keys).hint(
        "shuffle_hash" if can_hash_join else "merge"
    )
    return left.join(right, ["_key", "_salt"], "left").drop("_key", "_salt")
