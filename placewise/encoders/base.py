"""The encoder interface used by the matching code."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode_outer, posexplode_outer
from pyspark.sql.types import MapType

from placewise.operators.nearest import VECTOR_COL


class Encoder(Protocol):
    """Embeds text as unit vectors of dimension `width`.

    Stored vectors are keyed by `encoder_id`, so it must change whenever the embeddings would.
    """

    encoder_id: str
    width: int

    def embed(self, df: DataFrame, column: str) -> DataFrame:
        """Add `vector`: a dense array, a sparse index-to-weight map, or null if no embedding."""
        ...


def explode_nonzero_weights(
    embedded_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return `columns` with one (`bucket`, `weight`) row per non-zero vector element."""
    is_sparse = isinstance(embedded_df.schema[VECTOR_COL].dataType, MapType)
    # An inner explode would make Spark compute each vector twice, once just to check for emptiness.
    entries = explode_outer(VECTOR_COL) if is_sparse else posexplode_outer(VECTOR_COL)
    return embedded_df.select(*columns, entries.alias("bucket", "weight")).filter(
        col("weight") != 0
    )
