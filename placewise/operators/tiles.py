"""Cogroup two tables into tiles of bounded size for pairwise row comparisons.

Each side is hash-partitioned into blocks, and a tile pairs one block from each side. With a `group`
column, rows are compared only within their group. Each group's block count scales with its size, so
a hot group is split into many tiles. Row pairs are never materialized; tasks emit only their results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from placewise.functions.columns import quoted
from placewise.operators.lookup import lookup_join
from placewise.session import TILE_ROWS, get_size_limit, task_count
from placewise.storage.scratch import materialize

MIN_BLOCK_ROWS = 1024

_MAX_TASKS = 200_000
_TILES_PER_CORE = 4


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    *,
    left_key: Sequence[str],
    right_key: Sequence[str],
    group: str | None = None,
    symmetric: Column | bool = False,
    least_block_rows: int = MIN_BLOCK_ROWS,
) -> DataFrame:
    """Apply `work` to every tile, covering each left-right row pair within a group exactly once.

    The keys identify a row and determine its block. Either side of a tile may be empty. Both inputs
    are counted first, so they should be stored or materialized. `symmetric` marks the groups that
    have the same rows on both sides; in those, cross-block pairs appear in only one order. Small
    ungrouped tables use smaller blocks, down to `least_block_rows`, to keep all cores busy.
    """
    spark = left.sparkSession
    if group is None:
        block_counts, num_full_tiles = _count_table_blocks(
            left, right, least_block_rows
        )
        sides = [side.withColumns(block_counts) for side in (left, right)]
    else:
        block_counts, num_full_tiles = _count_group_blocks(left, right, group)
        sides = [lookup_join(side, block_counts, group) for side in (left, right)]

    tile_keys = [*([group] if group else []), "_left", "_right"]
    # Tiles are hash-partitioned, so over-partition to make sure few tasks get multiple large tiles.
    num_tasks = min(max(task_count(spark), 4 * num_full_tiles), _MAX_TASKS)

    def partition_by_tile(
        df: DataFrame, key: Sequence[str], this_side: str, other_side: str
    ) -> DataFrame:
        block_id = pmod(xxhash64(*map(quoted, key)), col(f"{this_side}_blocks"))
        other_block_ids = explode(
            sequence(lit(0).cast("bigint"), col(f"{other_side}_blocks") - 1)
        )
        df = df.withColumn(this_side, block_id).withColumn(other_side, other_block_ids)
        df = df.filter(~lit(symmetric) | (col("_left") <= col("_right")))
        df = df.drop("_left_blocks", "_right_blocks")
        # Re-alias the columns to avoid ambiguous references when both cogroup sides share a lineage.
        return df.toDF(*df.columns).repartition(num_tasks, *tile_keys)

    left_columns = left.columns
    right_columns = right.columns

    def process_tile(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return work(left_rows.select(left_columns), right_rows.select(right_columns))

    left_tiles = partition_by_tile(sides[0], left_key, "_left", "_right").groupBy(
        *tile_keys
    )
    right_tiles = partition_by_tile(sides[1], right_key, "_right", "_left").groupBy(
        *tile_keys
    )
    return left_tiles.cogroup(right_tiles).applyInArrow(process_tile, schema)


def choose_block_rows(
    spark: SparkSession, row_counts: Sequence[int], min_rows: int = MIN_BLOCK_ROWS
) -> int:
    """Return the rows per block for two tables: the tile row limit, or fewer to keep all cores busy."""
    target_rows = math.isqrt(
        math.prod(row_counts) // (_TILES_PER_CORE * task_count(spark))
    )
    return min(get_size_limit(spark, TILE_ROWS), max(target_rows, min_rows))


def _count_table_blocks(
    left: DataFrame, right: DataFrame, min_rows: int
) -> tuple[dict[str, Column], int]:
    """Return the block counts for both sides and the number of tiles."""
    row_counts = left.count(), right.count()
    block_rows = choose_block_rows(left.sparkSession, row_counts, min_rows)
    block_counts = [
        max(1, math.ceil(row_count / block_rows)) for row_count in row_counts
    ]
    return {
        "_left_blocks": lit(block_counts[0]),
        "_right_blocks": lit(block_counts[1]),
    }, math.prod(block_counts)


def _count_group_blocks(
    left: DataFrame, right: DataFrame, group: str
) -> tuple[DataFrame, int]:
    """Return the block counts per group and the equivalent total number of full tiles."""
    block_rows = get_size_limit(left.sparkSession, TILE_ROWS)
    group_sizes = materialize(
        left.select(group, lit(True).alias("_is_left"))
        .union(right.select(group, lit(False)))
        .groupBy(group)
        .agg(
            (count_if("_is_left") / block_rows).alias("_left_size"),
            (count_if(~col("_is_left")) / block_rows).alias("_right_size"),
        )
    )
    left_blocks = greatest(ceil("_left_size"), lit(1))
    right_blocks = greatest(ceil("_right_size"), lit(1))
    replicated_blocks = (
        col("_left_size") * right_blocks + col("_right_size") * left_blocks
    )
    num_full_tiles = math.ceil(
        (group_sizes.agg(F.sum(replicated_blocks)).first()[0] or 0) / 2
    )
    block_counts = group_sizes.select(
        group, left_blocks.alias("_left_blocks"), right_blocks.alias("_right_blocks")
    )
    return block_counts, num_full_tiles
