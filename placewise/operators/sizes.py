"""Measure table sizes before choosing an execution plan.

Spark's size estimates can be far off after an explode, a UDF or a checkpoint, so the library never
relies on them to request a broadcast.
"""

from __future__ import annotations

from threading import Thread
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from placewise.functions.columns import quoted
from placewise.storage.scratch import materialize

_FIELD_BYTES = 16
_METRICS_TIMEOUT_SECONDS = 5


class TableSize(NamedTuple):
    rows: int
    bytes: int


_size_cache: WeakKeyDictionary[DataFrame, TableSize] = WeakKeyDictionary()


def measure(df: DataFrame, *ignored: str) -> TableSize:
    """Return the row count and uncompressed bytes. This evaluates `df`, so it should be materialized.

    A size cached by `materialize_with_size` or `inherit_size_estimate` is returned without a job.
    """
    if df in _size_cache:
        return _size_cache[df]
    return TableSize(*df.agg(*_size_aggregates(df.drop(*ignored).schema)).first())


def materialize_with_size(df: DataFrame, *ignored: str) -> DataFrame:
    """Materialize `df` and cache its size, measured while the checkpoint is written."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, *_size_aggregates(df.drop(*ignored).schema))
    )

    def cache_size() -> None:
        _size_cache[materialized] = TableSize(**observation.get)

    # A busy application may drop the metrics event. `measure` then falls back to scanning the table.
    metrics_thread = Thread(target=cache_size, daemon=True)
    metrics_thread.start()
    metrics_thread.join(_METRICS_TIMEOUT_SECONDS)
    return materialized


def inherit_size_estimate(df: DataFrame, source: DataFrame) -> DataFrame:
    """Return `df`, a subset of `source`, reusing any cached size of `source` as its upper bound."""
    if source in _size_cache:
        _size_cache[df] = _size_cache[source]
    return df


def is_known_to_fit(df: DataFrame, max_bytes: int) -> bool:
    """Return whether `df` has a cached size of at most `max_bytes`. Does not trigger a job."""
    return df in _size_cache and _size_cache[df].bytes <= max_bytes


def _size_aggregates(schema: StructType) -> list[Column]:
    total_bytes = coalesce(F.sum(estimate_row_bytes(schema)), lit(0))
    return [count("*").alias("rows"), total_bytes.alias("bytes")]


def estimate_row_bytes(schema: StructType) -> Column:
    """Return a conservative (high) estimate of the in-memory size of a row with this schema."""
    terms = [f"{_FIELD_BYTES * len(schema)}L"]
    for field in schema:
        name = quoted(field.name)
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            terms.append(f"4L * coalesce(octet_length(string({name})), 0)")
    return expr(" + ".join(terms))
