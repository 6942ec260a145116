"""Assign consecutive row numbers without the single-task bottleneck of a global window.

Rows are numbered within their partition or source file, then offset by the total row count of the
preceding partitions or files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from placewise.functions.columns import collection_literal
from placewise.operators.lookup import lookup_join
from placewise.storage.scratch import materialize


def with_ordinal(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 0-based row number in `order_by` order. The sort key should be unique."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_part": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
    # The lower 33 bits of `monotonically_increasing_id` hold the row index within the partition.
    local_index = col("_position") % (1 << 33)
    ordinal = _partition_offset(sorted_df, count("*")) + local_index
    return sorted_df.withColumn(output_col, ordinal).drop("_part", "_position")


def with_row_index(
    df: DataFrame,
    source_cols: Sequence[str],
    position_col: str,
    output_col: str = "row_idx",
) -> DataFrame:
    """Add a 0-based row index by source, then position, without sorting or shuffling the rows.

    Within a source, such as a file, `position_col` must be consecutive but may start at any value.
    """
    source_stats = df.groupBy(*source_cols).agg(
        F.min(position_col).alias("_first"), count("*").alias("_rows")
    )
    sorted_df = materialize(
        source_stats.orderBy(*source_cols).withColumn("_part", spark_partition_id())
    )
    local_offset = F.sum("_rows").over(
        Window.partitionBy("_part").orderBy(*source_cols)
    ) - col("_rows")
    offset = _partition_offset(sorted_df, F.sum("_rows")) + local_offset - col("_first")
    offsets_df = materialize(sorted_df.select(*source_cols, offset.alias("_shift")))
    indexed_df = lookup_join(df, offsets_df, *source_cols).withColumn(
        output_col, col(position_col) + col("_shift")
    )
    return indexed_df.drop("_shift")


def _partition_offset(sorted_df: DataFrame, row_count_expr: Column) -> Column:
    """Return the total row count of all preceding partitions. Collects one count per partition."""
    counts = dict(sorted_df.groupBy("_part").agg(row_count_expr).collect())
    offsets = [0]
    for partition_id in range(max(counts, default=0)):
        offsets.append(offsets[-1] + counts.get(partition_id, 0))
    return get(collection_literal(offsets, "array<bigint>"), "_part")
