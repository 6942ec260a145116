"""Merge-on-read tables with one row per key, where each load appends only its own rows.

Rows are bucketed by ranges of their key hash. Each bucket consists of a few folders, called runs,
that are merged on read. A load appends one run to each bucket it affects. Only those buckets have
their small runs compacted, or are split if they exceed `spark.placewise.bucketBytes`. The cost of
a load or lookup therefore scales with its keys, not with the table's size or history.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from itertools import chain, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from placewise.functions.columns import collection_literal, quoted
from placewise.operators.lookup import lookup_semi_join
from placewise.session import BUCKET_BYTES, get_size_limit
from placewise.storage import files
from placewise.storage.manifests import Manifests

_HASH_SPACE_SIZE = 1 << 16
_BUCKET_COLUMN = "_bucket"

# A run is compacted only once newer runs total this many times its size. This keeps both the
# number of runs per bucket and write amplification logarithmic in the bucket size.
_COMPACTION_RATIO = 3


class _Run(NamedTuple):
    folder: str
    bytes: int


# Maps the start of each bucket's hash range to its runs, oldest first.
_Buckets = dict[int, list[_Run]]


class _Version(NamedTuple):
    loads: list[int]
    schema: StructType
    buckets: _Buckets


class MergedTable:
    """A merge-on-read table at `path` with atomic, idempotent loads.

    `combine` reduces its input to one row per `key` and must be commutative and associative.
    `bucket_by` is the subset of key columns used for lookups and defaults to the full key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        bucket_by: Sequence[str] | None = None,
    ) -> None:
        self.spark, self.path = spark, path
        self._key = key
        self._combine = combine
        self._bucket_by = bucket_by or key
        self._manifests = Manifests(spark, path)

    def loads(self) -> list[int]:
        """Return the committed load IDs in ascending order."""
        return list(self._version.loads)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._combine(self._rows_in(self._version.buckets))

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching a materialized table of distinct `bucket_by` values.

        Only the buckets for those values are listed and read.
        """
        bucket_starts = buckets = self._version.buckets
        if len(buckets) > 1:
            bucket_starts = [
                row[0]
                for row in keys_df.select(self._bucket(buckets)).distinct().collect()
            ]
        return self._combine(lookup_semi_join(self._rows_in(bucket_starts), keys_df))

    def merge(self, load_id: int, df: DataFrame) -> None:
        """Merge a load unless already committed. IDs must increase. New columns are kept."""
        load_ids, schema, buckets = self._version
        if load_id in load_ids:
            return
        if load_ids and load_id < load_ids[-1]:
            raise ValueError(
                f"Load {load_id} is older than load {load_ids[-1]} of {self.path}."
            )
        folder = f"load-{load_id}-{files.generate_unique_name()}"
        load_df = self._combine(df)
        schema = StructType(
            [*{f.name: f for f in [*schema, *load_df.schema]}.values()]
        ).toNullable()
        new_runs = self._write(load_df, buckets, f"{folder}/own")

        buckets = _append_runs(buckets, new_runs)
        runs_to_compact = []
        for start, end in _ranges(buckets):
            if start in new_runs:
                runs = buckets[start]
                num_splits = self._parts(buckets[start], end - start)
                num_kept = _count_runs_to_keep(runs) if num_splits == 1 else 0
                buckets |= dict.fromkeys(
                    range(start, end, (end - start) // num_splits), runs[:num_kept]
                )
                runs_to_compact += runs[num_kept:]
        if runs_to_compact:
            compacted_df = self._combine(self._scan(runs_to_compact, schema))
            buckets = _append_runs(
                buckets, self._write(compacted_df, buckets, f"{folder}/folded")
            )

        self._manifests.commit(
            load_id, {"schema": schema.jsonValue(), "buckets": buckets}
        )
        self._version = _Version([*load_ids, load_id], schema, buckets)

    @cached_property
    def _version(self) -> _Version:
        if not (load_ids := self._manifests.numbers()):
            return _Version([], StructType(), {0: []})
        manifest = self._manifests.read(load_ids[-1])
        buckets = {
            int(start): [*map(_Run._make, runs)]
            for start, runs in manifest["buckets"].items()
        }
        return _Version(load_ids, StructType.fromJson(manifest["schema"]), buckets)

    def _parts(self, runs: list[_Run], hash_range_size: int) -> int:
        """Return how many buckets to split a bucket into: a power of two up to its range size."""
        size_ratio = sum(run.bytes for run in runs) / max(
            get_size_limit(self.spark, BUCKET_BYTES), 1
        )
        return min(2 ** math.ceil(math.log2(max(size_ratio, 1))), hash_range_size)

    def _bucket(self, buckets: _Buckets) -> Column:
        """Compute each row's bucket. Keys are hashed as strings so `int` and `bigint` match."""
        ranges = _ranges(buckets)
        min_width = min(end - start for start, end in ranges)
        starts = [start for start, end in ranges for _ in range(start, end, min_width)]
        key_hash = xxhash64(
            *(col(quoted(name)).cast("string") for name in self._bucket_by)
        )
        return get(
            collection_literal(starts, "array<int>"),
            (pmod(key_hash, _HASH_SPACE_SIZE) / min_width).cast("int"),
        )

    def _write(self, df: DataFrame, buckets: _Buckets, folder: str) -> dict[int, _Run]:
        """Write one run for each bucket that has rows in `df`."""
        df = df.withColumn(_BUCKET_COLUMN, self._bucket(buckets))
        if len(buckets) > 1:
            # Unlike a plain repartition, rebalancing spreads a skewed bucket across many tasks.
            df = df.hint("rebalance", _BUCKET_COLUMN)
        path, sizes = f"{self.path}/{folder}", Counter()
        files.save_table(
            df.sortWithinPartitions(_BUCKET_COLUMN, *map(quoted, self._key)),
            path,
            _BUCKET_COLUMN,
        )
        for file_path, size, _ in files.list_file_statuses(
            self.spark, f"{files.escape_glob(path)}/*/*.parquet"
        ):
            sizes[
                int(file_path.split("/")[-2].removeprefix(f"{_BUCKET_COLUMN}="))
            ] += size
        return {
            start: _Run(f"{folder}/{_BUCKET_COLUMN}={start}", size)
            for start, size in sizes.items()
        }

    def _rows_in(self, bucket_starts: Iterable[int]) -> DataFrame:
        load_ids, schema, buckets = self._version
        if not load_ids:
            raise FileNotFoundError(f"No complete table is stored at {self.path}.")
        return self._scan(
            chain.from_iterable(buckets[start] for start in bucket_starts), schema
        )

    def _scan(self, runs: Iterable[_Run], schema: StructType) -> DataFrame:
        folders = (f"{self.path}/{run.folder}" for run in runs)
        return self.spark.read.schema(schema).parquet(*folders)


def latest_by(*key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a `combine` function that keeps the row with the highest `load` for each key."""

    def combine(df: DataFrame) -> DataFrame:
        latest = max_by(struct(*df.drop(*key).columns), "load").alias("latest")
        return df.groupBy(*key).agg(latest).select(*key, "latest.*")

    return combine


def _ranges(buckets: _Buckets) -> list[tuple[int, int]]:
    return list(pairwise([*sorted(buckets), _HASH_SPACE_SIZE]))


def _append_runs(buckets: _Buckets, new_runs: dict[int, _Run]) -> _Buckets:
    return buckets | {start: [*buckets[start], run] for start, run in new_runs.items()}


def _count_runs_to_keep(runs: list[_Run]) -> int:
    newer_bytes = sum(run.bytes for run in runs)
    for index, run in enumerate(runs):
        newer_bytes -= run.bytes
        if newer_bytes >= _COMPACTION_RATIO * run.bytes:
            return index
    return len(runs)
