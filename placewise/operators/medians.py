"""Exact per-group medians for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, explode, isnotnull, sequence, shiftright

from placewise.operators.lookup import lookup_semi_join
from placewise.operators.ordinals import with_ordinal
from placewise.storage.scratch import materialize


def exact_medians(
    df: DataFrame, group_col: str, value_col: str, unique_col: str
) -> DataFrame:
    """Return one `(group_col, median)` row per group with at least one non-null value.

    Spark's `median` holds all of a group's values in one task's memory. This instead numbers the
    rows with a distributed sort and selects each group's middle one or two by row number.
    `unique_col` breaks ties, so that repeated values do not skew the partitions.
    """
    values_df = df.filter(isnotnull(value_col)).select(group_col, value_col, unique_col)
    ranked_df = with_ordinal(values_df, [group_col, value_col, unique_col], "place")
    bounds_sum = F.min("place") + F.max("place")
    middle_ordinals = sequence(shiftright(bounds_sum, 1), shiftright(bounds_sum + 1, 1))
    ordinals_df = ranked_df.groupBy(group_col).agg(middle_ordinals.alias("places"))
    middle_df = lookup_semi_join(
        ranked_df, materialize(ordinals_df.select(explode("places").alias("place")))
    )
    return middle_df.groupBy(group_col).agg(avg(value_col).alias("median"))
