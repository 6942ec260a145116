"""Shared helpers for conversation operators: input normalization and aggregation over sorted rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from hashlib import sha256
from itertools import batched, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, nvl, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema

from placewise.functions.columns import quoted
from placewise.llm.arrays import find_runs
from placewise.llm.texts import flat_bytes

# Sort order within a conversation. Null turns sort first, with role and text as tiebreakers.
TURN_ORDER = ("turn", "role", "text")

_BATCH_CONVERSATIONS = 4096


class TurnColumns(NamedTuple):
    """Input column names for the ID (any atomic type), turn (integer), role and text (strings)."""

    conv_id: str = "conv_id"
    turn: str = "turn"
    role: str = "role"
    text: str = "text"


DEFAULT_TURN_COLUMNS = TurnColumns()


def select_turn_columns(
    turns_df: DataFrame, columns: TurnColumns = DEFAULT_TURN_COLUMNS
) -> DataFrame:
    """Select only `conv_id`, `turn`, `role` and `text` to avoid column name collisions.

    A null role or text becomes an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    conv_id, turn, *string_cols = (F.col(quoted(name)) for name in columns)
    string_cols = [
        coalesce(make_valid_utf8(col.cast("string")), lit("")) for col in string_cols
    ]
    return turns_df.select(conv_id, turn.cast("long"), *string_cols).toDF(
        *DEFAULT_TURN_COLUMNS
    )


def aggregate_conversations(
    df: DataFrame,
    sum_cols: Mapping[str, Column],
    concat_cols: Mapping[str, Column],
    digest_cols: Mapping[str, Column],
) -> DataFrame:
    """Aggregate by `conv_id`. Each conversation must be contiguous and sorted within one partition.

    `sum_cols` are summed, `concat_cols` are concatenated, and `digest_cols` produce the SHA-256 hex
    digest of their concatenated values. Nulls are ignored. Rows are streamed without a shuffle, so
    only a conversation's `concat_cols` are ever fully held in memory.
    """
    numeric_cols = [
        zeroifnull(col.cast("long")).alias(name) for name, col in sum_cols.items()
    ]
    string_cols = [
        nvl(col, lit("")).alias(name)
        for name, col in {**concat_cols, **digest_cols}.items()
    ]
    projected_df = df.select("conv_id", *numeric_cols, *string_cols)
    schema = to_arrow_schema(projected_df.schema)
    col_counts = (len(sum_cols), len(concat_cols), len(digest_cols))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            partial for batch in batches for partial in _parts(batch, col_counts[0])
        )
        aggregated = (
            (key, *_aggregate_parts(group, *col_counts))
            for key, group in groupby(partials, itemgetter(0))
        )
        for results in batched(aggregated, _BATCH_CONVERSATIONS):
            yield pa.record_batch(list(map(list, zip(*results))), schema=schema)

    return projected_df.mapInArrow(aggregate_partition, projected_df.schema)


def _parts(batch: pa.RecordBatch, n_sums: int) -> Iterator[tuple]:
    """Return a partial aggregate per conversation in the batch: its ID, sums and string bytes."""
    starts, _ = find_runs(
        batch["conv_id"].dictionary_encode("encode").indices.to_numpy()
    )
    columns = [batch["conv_id"].take(starts).to_pylist()]
    for numeric_col in batch.columns[1 : 1 + n_sums]:
        columns.append(np.add.reduceat(numeric_col.to_numpy(), starts).tolist())
    for data, offsets in map(flat_bytes, batch.columns[1 + n_sums :]):
        boundaries = offsets[np.append(starts, len(batch))].tolist()
        columns.append([data.data[start:end] for start, end in pairwise(boundaries)])
    return zip(*columns)


def _aggregate_parts(
    partials: Iterable[tuple], n_sums: int, n_texts: int, n_digests: int
) -> tuple:
    sums = [0] * n_sums
    texts = [bytearray() for _ in range(n_texts)]
    digests = [sha256() for _ in range(n_digests)]
    update_fns = [text.extend for text in texts] + [digest.update for digest in digests]
    for _, *values in partials:
        sums = [total + value for total, value in zip(sums, values)]
        for update_fn, value in zip(update_fns, values[n_sums:]):
            update_fn(value)
    return (
        *sums,
        *(text.decode() for text in texts),
        *(digest.hexdigest() for digest in digests),
    )
