"""Read text files in parallel when parsing a byte depends on all the text before it.

Spark's text source splits a file into byte ranges. A range may start anywhere, even inside a quoted
string that looks like records, so it cannot be parsed in isolation. It is therefore read twice:

1. Each task summarizes its range once for every possible starting state (`summaries`).
2. A prefix scan over those few rows determines each range's actual starting state and the number
   of pieces before it. This step is format-specific.
3. Each task splits its range into numbered pieces (`pieces`). A small shuffle merges the two
   boundary fragments with those of the adjacent ranges (`merge_boundary_fragments`).

No task holds more than one batch of pieces, and only boundary fragments are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    min_by,
    regexp_replace,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placewise.functions.cuts import BlockSplits, iter_segment_batches
from placewise.storage.files import list_input_paths, with_fixed_ranges


class ByteRanges:
    """Files, or folders of them, in ranges of at most `spark.sql.files.maxPartitionBytes`.

    A range comes as blocks that begin with the `delimiter`, a byte that the format has often. The
    first block of a file begins with `before_file` instead. `options` go to the scan. A compressed
    file that cannot be split streams through one task.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: str | list[str],
        delimiter: bytes,
        options: Mapping[str, str],
        before_file: bytes = b"",
    ) -> None:
        self._scan = spark.read.options(**options).text(
            paths, lineSep=delimiter.decode()
        )
        fragments = self._scan.select(
            col("value").cast("binary"),
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("start"),
            col("_metadata.file_size").alias("file_bytes"),
        )
        self._fragments = with_fixed_ranges(fragments)
        self._ranges = partial(_ranges, delimiter, before_file)

    def files(self) -> DataFrame:
        """List every input `file`, including empty files, which have no range."""
        # Match the scan's path format, which omits an empty host name.
        return list_input_paths(self._scan).select(
            regexp_replace("path", ":///", ":/").alias("file")
        )

    def summaries(
        self, summarize_fn: Callable[[Iterator[bytes]], tuple], columns: str
    ) -> DataFrame:
        """Return each range's `file`, `start`, `file_bytes` and `columns` computed from its blocks."""
        ddl = f"file string, start long, file_bytes long, {columns}"
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        iter_ranges = self._ranges

        def summarize_ranges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                (*metadata, *summarize_fn(blocks))
                for metadata, blocks in iter_ranges(batches)
            )
            yield pa.RecordBatch.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            )

        return self._fragments.mapInArrow(summarize_ranges, ddl)

    def pieces(
        self,
        split_fn: Callable[..., Iterator[BlockSplits]],
        states: DataFrame,
        initial: Mapping[str, int | bool],
        labels: Sequence[str] = ("piece",),
    ) -> DataFrame:
        """Split each range into pieces with `split_fn(blocks, **state)`.

        Returns `file`, `start`, the `labels` columns, `is_cut` and `bytes`. A file's first range
        uses the `initial` state. Later ranges use their row in `states` and are skipped if they
        have none. A range's first piece takes its labels from that state, defaulting to 0.
        """
        label_ddl = "".join(f"{name} long, " for name in labels)
        ddl = f"file string, start long, {label_ddl}is_cut boolean, bytes binary"
        names = StructType.fromDDL(ddl).names
        iter_ranges = self._ranges

        def split_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for (file, start, *values), blocks in iter_ranges(batches):
                state = dict(zip(initial, values))
                for segments in iter_segment_batches(
                    split_fn(blocks, **state), [state.get(n, 0) for n in labels]
                ):
                    metadata = (
                        pa.repeat(value, len(segments.texts)) for value in (file, start)
                    )
                    columns = [
                        *metadata,
                        *segments.labels,
                        segments.is_cut,
                        segments.texts.cast(pa.binary()),
                    ]
                    yield pa.record_batch(columns, names=names)

        # A broadcast join preserves fragment order. A file's first range needs no state, so the
        # broadcast holds at most a few numbers per task, far less than Spark's own task metadata.
        file_hash = xxhash64("file").alias("file_hash")
        later_states = states.where("start > 0").select(file_hash, "start", *initial)
        return (
            self._fragments.select("*", file_hash)
            .join(broadcast(later_states), ["file_hash", "start"], "left")
            .where("start = 0 OR piece IS NOT NULL")
            .fillna(dict(initial))
            .select("value", "file", "start", *initial)
            .mapInArrow(split_ranges, ddl)
        )


def merge_boundary_fragments(pieces: DataFrame) -> DataFrame:
    """Reassemble pieces split at range boundaries, keeping the labels of each first fragment."""
    fragments = array_sort(collect_list(struct("start", "bytes")))
    merged_bytes = aggregate(
        fragments, lit(b""), lambda acc, fragment: concat(acc, fragment.bytes)
    )
    labels = pieces.drop("file", "piece", "is_cut", "bytes").columns
    merged = (
        pieces.where("is_cut")
        .groupBy("file", "piece")
        .agg(
            merged_bytes.alias("bytes"),
            *(min_by(name, "start").alias(name) for name in labels),
        )
    )
    return merged.withColumn("is_cut", lit(False)).select(*pieces.columns)


def _ranges(
    delimiter: bytes, before_file: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[tuple, Iterator[bytes]]]:
    """Yield the metadata (columns after `value`) and byte blocks of each range in a partition."""

    def restore_delimiters(
        start: int, range_blocks: Iterator[tuple]
    ) -> Iterator[bytes]:
        for index, (_, block) in enumerate(range_blocks):
            yield (delimiter if start or index else before_file) + block

    labeled_blocks = chain.from_iterable(
        _iter_labeled_blocks(batch, delimiter) for batch in batches
    )
    for labels, range_blocks in groupby(labeled_blocks, itemgetter(0)):
        yield labels, restore_delimiters(labels[1], range_blocks)


def _iter_labeled_blocks(
    batch: pa.RecordBatch, delimiter: bytes
) -> Iterator[tuple[tuple, bytes]]:
    file_indices = batch["file"].dictionary_encode().indices.to_numpy()
    starts = batch["start"].to_numpy()
    range_offsets = np.flatnonzero(
        np.diff(file_indices, prepend=-1) | np.diff(starts, prepend=-1)
    )
    values_by_range = pa.ListArray.from_arrays(
        np.append(range_offsets, len(batch)), batch["value"]
    )
    blocks = pc.binary_join(values_by_range, pa.scalar(delimiter, batch["value"].type))
    labels = zip(*batch.drop_columns("value").take(range_offsets).to_pydict().values())
    return zip(labels, blocks.to_pylist())
