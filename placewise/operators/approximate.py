"""An approximate nearest-neighbour join that trades recall for speed, down to a given target.

Candidates are partitioned into cells around k-means centres, and each query probes only its nearest
cells (an inverted-file index; Sivic and Zisserman, 2003). The number of cells is the square root of
the number of candidates. Centres are fitted on a bounded sample, then every candidate is assigned
to a cell. The number of probes required depends on the data, so it is calibrated against the exact
join. Results do not depend on size limits or Spark partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from placewise.concurrency import run_in_parallel
from placewise.functions.columns import quoted
from placewise.operators.kmeans import refine_centres
from placewise.operators.matrices import (
    VECTOR_COL,
    first_duplicates_mask,
    nearest_centres,
    to_list_array,
    to_matrix,
)
from placewise.operators.nearest import SearchConfig, nearest_join
from placewise.operators.neighbours import build_self_join_candidates, drop_self_matches
from placewise.operators.sizes import materialize_with_size
from placewise.storage.files import is_committed, write_table
from placewise.storage.scratch import materialize, materialize_to_table

SAMPLE_ROWS = 32_768

# Lower and upper bounds on the number of training samples per centre.
_MIN_SAMPLES_PER_CENTRE = 8
_MAX_SAMPLES_PER_CENTRE = 64
_TRAINING_STEPS = 5
_HASH_BUCKETS = 2**40
_STANDARD_ERRORS = 4

# Recall is calibrated on a sample of about this factor times the square root of the query count.
_CALIBRATION_FACTOR = 24


@dataclass(frozen=True)
class CellIndex:
    """An inverted-file index: candidates with their `cell`, cell centres, and probes per query."""

    placed: DataFrame
    centres: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls,
        queries: DataFrame,
        candidates: DataFrame,
        config: SearchConfig,
        k: int,
        recall: float,
        near: float,
        sample_rows: int = SAMPLE_ROWS,
    ) -> CellIndex:
        """Build the index for `approximate_nearest_join`, calibrating it on `queries`."""
        candidate_count, query_count = run_in_parallel(
            queries.sparkSession, candidates.count, queries.count
        )
        centres = _fit_centres(candidates, candidate_count, config.width, sample_rows)
        if candidate_count and k > 1:
            # Drop the centres of undersized cells so that any single cell can supply all k matches.
            cell_sizes = dict(
                candidates.groupBy(_nearest_cells(centres, 1)[0]).count().collect()
            )
            min_size = min(k, max(cell_sizes.values()))
            centres = centres[
                sorted(cell for cell in cell_sizes if cell_sizes[cell] >= min_size)
            ]
        assigned = materialize_with_size(
            candidates.withColumn("cell", _nearest_cells(centres, 1)[0]), VECTOR_COL
        )
        exhaustive_index = cls(assigned, centres, len(centres))

        fraction = _CALIBRATION_FACTOR / math.sqrt(max(query_count, 1))
        sample = queries.filter(_hash_fraction(queries) < fraction)
        return replace(
            exhaustive_index,
            probes=exhaustive_index._probes_for(sample, config, k, recall, near),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, width: int) -> CellIndex | None:
        """Load an index written by `save`, or return None if `path` has no committed index."""
        if not is_committed(spark, f"{path}/cells"):
            return None
        cells = spark.read.parquet(f"{path}/cells").toArrow().sort_by("cell")
        assigned = spark.read.parquet(f"{path}/candidates")
        return cls(
            assigned, to_matrix(cells[VECTOR_COL], width), cells["probes"][0].as_py()
        )

    def save(self, path: str) -> None:
        """Write the candidates table, then the cells table, which commits the index."""
        cell_ids = np.arange(len(self.centres))
        cells = pa.table({"cell": cell_ids, VECTOR_COL: to_list_array(self.centres)})
        cells = self.placed.sparkSession.createDataFrame(cells)
        write_table(self.placed, f"{path}/candidates")
        write_table(cells.withColumn("probes", lit(self.probes)), f"{path}/cells")

    def nearest(
        self, queries: DataFrame, config: SearchConfig, k: int = 1
    ) -> DataFrame:
        """Return the `k` nearest candidates for each query within the cells it probes."""
        routed_config = replace(
            config, group="cell", route=_make_cell_router(self.centres, self.probes)
        )
        return nearest_join(queries, self.placed, routed_config, k)

    def _probes_for(
        self,
        queries: DataFrame,
        config: SearchConfig,
        k: int,
        recall: float,
        near: float,
    ) -> int:
        """Return the number of probes these queries need to reach `recall`, with a safety margin."""
        # A ranking lists every cell, so join it to the final matches only, not to per-tile matches.
        query_id = monotonically_increasing_id().alias("_query")
        ranking = _nearest_cells(self.centres, self.probes).alias("_ranking")
        ranked = materialize_to_table(queries.select(query_id, VECTOR_COL, ranking))
        ground_truth = nearest_join(ranked.drop("_ranking"), self.placed, config, k)
        near_matches = ground_truth.filter(
            (col("distance") > 0) & (col("distance") <= near)
        )
        matches = near_matches.join(ranked.drop(VECTOR_COL).hint("merge"), "_query")
        cell_rank = array_position("_ranking", col("cell"))
        counts_by_rank = sorted(matches.groupBy(cell_rank).count().collect())
        total = sum(count for _, count in counts_by_rank)
        recalled = 0
        required = recall * total + _STANDARD_ERRORS * math.sqrt(
            recall * (1 - recall) * k * total
        )
        for probes, count in counts_by_rank:
            if (recalled := recalled + count) >= required:
                return probes
        return self.probes


def approximate_nearest_join(
    queries: DataFrame,
    candidates: DataFrame,
    config: SearchConfig,
    k: int = 1,
    recall: float = 0.9,
    near: float = math.inf,
    index_path: str | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Approximate `nearest_join`, finding at least `recall` of the true matches within `near`.

    Distances are always exact, and a candidate identical to the query is always found. Candidate
    vectors must be non-null. Both inputs are read more than once, so they should be materialized.

    Centres are fitted on at most `sample_rows` candidates, and their number is capped at an eighth
    of that. This bounds driver memory and the amount of data sent to tasks.

    An existing index at `index_path` is reused without validation; otherwise the new index is saved
    there. Callers must use a different path when the candidates or settings change.
    """
    index = (
        CellIndex.load(queries.sparkSession, index_path, config.width)
        if index_path
        else None
    )
    if index is None:
        index = CellIndex.fit(queries, candidates, config, k, recall, near, sample_rows)
        if index_path:
            index.save(index_path)
    return index.nearest(queries, config, k)


def approximate_nearest_self_join(
    items: DataFrame, id_column: str, width: int, k: int, recall: float = 0.9
) -> DataFrame:
    """Approximate `nearest_self_join`, finding at least `recall` of each row's `k` neighbours."""
    items = materialize(items.select(id_column, VECTOR_COL))
    candidates = build_self_join_candidates(items, id_column, k)
    config = SearchConfig(width, ["neighbour_id"])
    matches = approximate_nearest_join(items, candidates, config, k + 1, recall)
    return drop_self_matches(matches, id_column, k)


def _hash_fraction(df: DataFrame) -> Column:
    """Hash the non-vector columns that identify a row to a deterministic value in [0, 1)."""
    return (
        pmod(xxhash64(*map(quoted, df.drop(VECTOR_COL).columns)), lit(_HASH_BUCKETS))
        / _HASH_BUCKETS
    )


def _fit_centres(
    candidates: DataFrame, candidate_count: int, width: int, sample_rows: int
) -> np.ndarray:
    """Fit k-means centres on a sample of candidates, seeded with its first distinct vectors."""
    num_centres = max(
        1, min(math.isqrt(candidate_count), sample_rows // _MIN_SAMPLES_PER_CENTRE)
    )
    sample_size = min(sample_rows, _MAX_SAMPLES_PER_CENTRE * num_centres)
    hashed = candidates.select(_hash_fraction(candidates).alias("draw"), VECTOR_COL)
    sample_df = (
        hashed.filter(col("draw") * candidate_count < sample_size)
        .orderBy("draw")
        .limit(sample_size)
    )
    sample = to_matrix(sample_df.toArrow()[VECTOR_COL], width)
    if not len(sample):
        return np.zeros((1, width))
    return refine_centres(
        sample, sample[first_duplicates_mask(sample, 1)][:num_centres], _TRAINING_STEPS
    )


def _make_cell_router(
    centres: np.ndarray, num_probes: int
) -> Callable[[pa.Array], pa.Array]:
    def nearest_cells(vectors: pa.Array) -> pa.Array:
        is_null = vectors.is_null().to_numpy(zero_copy_only=False)
        ranking = np.zeros((len(vectors), min(num_probes, len(centres))), np.int32)
        matrix = to_matrix(vectors.drop_null(), centres.shape[1])
        ranking[~is_null] = nearest_centres(matrix, centres, num_probes)
        return to_list_array(ranking, is_null)

    return nearest_cells


def _nearest_cells(centres: np.ndarray, num_probes: int) -> Column:
    return arrow_udf(_make_cell_router(centres, num_probes), "array<int>")(VECTOR_COL)
