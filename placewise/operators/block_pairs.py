"""Block nested-loop join that pairs all blocks of two tables while storing each block only once.

`tiles` shuffles each row once per block on the other side, so for two large tables the shuffle
grows with the product of their sizes. Here each block is serialized into one row of a scratch
table, and a shuffle-free Cartesian product of the two tables distributes block pairs to tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from placewise.functions.memory import with_memory_release
from placewise.operators.tiles import choose_block_rows
from placewise.storage.files import write_table
from placewise.storage.scratch import resolve_work_folder

# A block of wide rows is flushed early, once it reaches about this size.
_BLOCK_BYTES = 32 << 20

# Partition sizes vary. Targeting this fraction of a block means few overflow into a second one.
_TARGET_FILL_RATIO = 0.8


def map_block_pairs(
    left: DataFrame,
    right: DataFrame,
    prepare: Callable[[pa.Table], Callable[[pa.Table], pa.Table]],
    schema: StructType | str,
    *,
    together: str | None = None,
) -> DataFrame:
    """Apply `prepare(right_block)(left_block)`, covering each left-right row pair exactly once.

    A task prepares a right block once and reuses it for all its left blocks. Right rows with the
    same `together` value are co-located in few blocks. Blocks are never empty, so an empty input
    yields an empty result. Both inputs are counted first, so they should be stored or materialized.
    """
    row_counts = left.count(), right.count()
    block_rows = choose_block_rows(left.sparkSession, row_counts)
    left_partitions, right_partitions = (
        max(1, math.ceil(n / (_TARGET_FILL_RATIO * block_rows))) for n in row_counts
    )
    right = (
        right.repartition(right_partitions, together)
        if together
        else right.coalesce(right_partitions)
    )
    right_blocks = _write_blocks(right, block_rows).toDF("right")
    left_blocks = _write_blocks(left.coalesce(left_partitions), block_rows).toDF("left")

    def process_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_right = process_left = None
        for batch in batches:
            for right_block, left_block in zip(*batch.columns):
                if cached_right is None or not right_block.as_buffer().equals(
                    cached_right
                ):
                    # Free the previous block first. Copy, since a view would retain the whole batch.
                    cached_right = pa.py_buffer(right_block.as_py())
                    process_left = None
                    process_left = prepare(_unpacked(right_block))
                yield from process_left(_unpacked(left_block)).to_batches()

    pairs = right_blocks.hint("shuffle_replicate_nl").crossJoin(left_blocks)
    return pairs.mapInArrow(with_memory_release(process_pairs), schema)


def _write_blocks(df: DataFrame, max_rows: int) -> DataFrame:
    """Write each block as one row in its own file, so a scan never loads many blocks at once."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, num_rows, num_bytes = [], 0, 0
        for batch in batches:
            while len(batch):
                chunk = batch[: max_rows - num_rows]
                batch = batch[max_rows - num_rows :]
                chunks.append(chunk)
                num_rows = num_rows + len(chunk)
                num_bytes = num_bytes + chunk.nbytes
                if num_rows == max_rows or num_bytes >= _BLOCK_BYTES:
                    yield _serialize_block(chunks)
                    chunks, num_rows, num_bytes = [], 0, 0
        if chunks:
            yield _serialize_block(chunks)

    blocks = df.mapInArrow(with_memory_release(pack_blocks), "block binary")
    return write_table(
        blocks, resolve_work_folder(df.sparkSession), maxRecordsPerFile=1
    )


def _serialize_block(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, chunks[0].schema, options=options) as stream:
        stream.write_table(pa.Table.from_batches(chunks).combine_chunks())
    return pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def _unpacked(block: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(block.as_buffer()).read_all()
