"""Exact BM25 top-k search over a `search_index`: search each shard independently, then merge.

Every shard is scored with corpus-wide statistics, so merging the per-shard top k gives the exact
global top k, regardless of how the documents were sharded. Queries are staged in blocks in shared
storage, and each shard's task reads one block at a time. The index is therefore read once and never
shuffled, and neither driver load nor the number of jobs grows with the number of queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sha2,
    size,
    sort_array,
    to_json,
    unhex,
    xxhash64,
)

from placewise.llm.search_index import NUM_SHARD_BUCKETS, count_terms
from placewise.llm.texts import select_id_and_text, text_batches
from placewise.llm.wand import SCORE_UNIT, Bm25, QueryBlock, TopKResults, ShardSearcher
from placewise.operators.lookup import lookup_join
from placewise.operators.sizes import materialize_with_size
from placewise.storage.files import to_arrow_uri, is_committed, save_table
from placewise.storage.scratch import materialize_to_table, resolve_work_folder

# Shard buckets are searched in rounds. The first round sets the score thresholds for the rest.
_ROUND_BOUNDARIES = (0, NUM_SHARD_BUCKETS // 8, NUM_SHARD_BUCKETS)
_QUERIES_PER_BLOCK = 4096
_HITS_SCHEMA = "query_id long, doc_id long, score double"


def search(
    queries: DataFrame,
    index_path: str,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    id_col: str = "query_id",
    text_col: str = "text",
    block_terms: int = 1 << 22,
) -> DataFrame:
    """Return `query_id`, `rank` (1-based), `doc_id` and `score` for each query's top `k` documents.

    Each distinct term in a query's full text counts once, and ties go to the lowest `doc_id`.
    Queries with the same terms are searched only once. `block_terms` is the approximate maximum
    number of terms per query block.

    Only documents that share a term with a query are returned, so a null or blank query, or an
    empty index, produces no rows. Queries with a null id are dropped, and duplicate ids are
    resolved by keeping the maximum text. Other columns are ignored.
    """
    spark = queries.sparkSession
    if k < 1:
        raise ValueError("k must be at least 1.")
    if not is_committed(spark, f"{index_path}/terms"):
        raise FileNotFoundError(f"There is no complete index at {index_path}.")
    shards, terms = (
        spark.read.parquet(f"{index_path}/{name}") for name in ("shards", "terms")
    )
    n_docs, n_words = shards.agg(F.sum("n_docs"), F.sum("n_words")).first()
    bm25 = Bm25(n_docs or 0, n_words or 0, k1, b)

    parsed = _extract_query_terms(select_id_and_text(queries, id_col, text_col))
    min_exprs = (F.min(name).alias(name) for name in ("query_id", "terms"))
    deduped = materialize_to_table(
        parsed.groupBy("digest").agg(*min_exprs, F.count("*").alias("copies"))
    )
    top_hits = _search_in_rounds(
        shards, _QueryBlocks.write(deduped, terms, bm25, block_terms), k
    )
    hits = top_hits.unionByName(_hits_of_copies(top_hits, deduped, parsed))
    return hits.select(
        "query_id", "rank", "doc_id", (col("score") * SCORE_UNIT).alias("score")
    )


def _extract_query_terms(texts: DataFrame) -> DataFrame:
    """Return each `query_id` with its distinct `terms` and an order-independent `digest` of them."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            postings = count_terms(batch["text"])
            offsets = postings.row.searchsorted(np.arange(len(batch) + 1))
            terms = pa.ListArray.from_arrays(offsets, postings.terms[postings.code])
            yield pa.record_batch({"query_id": batch["doc_id"], "terms": terms})

    deduped = (
        texts.filter(isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    parsed = deduped.mapInArrow(tokenize_batches, "query_id long, terms array<long>")
    digest = unhex(sha2(to_json(sort_array("terms")), 256))
    return materialize_to_table(parsed.withColumn("digest", digest))


def _hits_of_copies(
    found: DataFrame, searched: DataFrame, queries: DataFrame
) -> DataFrame:
    """Copy the hits in `found` from each `searched` query to other queries with the same terms."""
    duplicated = searched.filter("copies > 1").select("query_id", "digest")
    shared_hits = materialize_with_size(
        found.join(duplicated, "query_id").withColumnRenamed("query_id", "searched_id")
    )
    joined = lookup_join(queries.select("query_id", "digest"), shared_hits, "digest")
    return joined.filter("query_id != searched_id").select(*found.columns)


def _search_in_rounds(shards: DataFrame, blocks: _QueryBlocks, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    )
    top_hits = thresholds_uri = None
    for start_bucket, end_bucket in pairwise(_ROUND_BOUNDARIES):
        if top_hits:
            kth_hits = top_hits.filter(col("rank") == k)
            thresholds_uri = _write_blocks(
                kth_hits.select("query_id", "score", _block_id(blocks.count))
            )
        round_shards = shards.filter(col("lot").between(start_bucket, end_bucket - 1))
        hits = round_shards.mapInArrow(
            partial(blocks.search, k, thresholds_uri), _HITS_SCHEMA
        )
        hits = hits.unionByName(top_hits.drop("rank")) if top_hits else hits
        top_hits = materialize_to_table(
            hits.withColumn("rank", rank).filter(col("rank") <= k)
        )
    return top_hits


@dataclass(frozen=True)
class _QueryBlocks:
    """Query blocks stored as `count` partition directories under `uri`.

    Each block has one row per `term`, with the ids of the queries that contain it (`users`) and its
    document frequency (`n_docs`).
    """

    uri: str
    count: int
    bm25: Bm25

    @classmethod
    def write(
        cls, queries: DataFrame, corpus_terms: DataFrame, bm25: Bm25, block_terms: int
    ) -> _QueryBlocks:
        blocks_needed = greatest(
            F.count("*") / _QUERIES_PER_BLOCK, F.sum(size("terms")) / block_terms
        )
        num_blocks = queries.agg(ceil(blocks_needed)).first()[0] or 1
        query_terms = queries.select(
            "query_id", _block_id(num_blocks), explode("terms").alias("term")
        )
        queries_by_term = query_terms.groupBy("term", "block").agg(
            collect_list("query_id").alias("users")
        )
        return cls(
            _write_blocks(queries_by_term.join(corpus_terms, "term")), num_blocks, bm25
        )

    def search(
        self, k: int, thresholds_uri: str | None, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """For each shard in a task, yield each query's top hits that meet its score threshold."""
        for shard in (shard for batch in batches for shard in batch.to_struct_array()):
            searcher = ShardSearcher(shard, self.bm25)
            for queries, thresholds in self._read(thresholds_uri):
                searcher.search(queries, top_k := TopKResults(thresholds, k))
                hit_indices = np.nonzero(top_k.scores)
                hits = [
                    queries.ids[hit_indices[0]],
                    top_k.doc_ids[hit_indices],
                    top_k.scores[hit_indices],
                ]
                yield pa.record_batch(hits, names=["query_id", "doc_id", "score"])

    def _read(
        self, thresholds_uri: str | None
    ) -> Iterator[tuple[QueryBlock, np.ndarray]]:
        for block_id in range(self.count):
            if not (table := _read_block(self.uri, block_id)):
                continue
            query_ids = table["users"].combine_chunks()
            weights = self.bm25.weight(table["n_docs"].to_numpy())
            query_lists = (
                query_ids.value_lengths().to_numpy(),
                query_ids.flatten().to_numpy(),
            )
            queries = QueryBlock(table["term"].to_numpy(), weights, *query_lists)
            thresholds = np.zeros(len(queries.ids))
            if thresholds_uri and (kth_hits := _read_block(thresholds_uri, block_id)):
                thresholds[queries.ids.searchsorted(kth_hits["query_id"])] = kth_hits[
                    "score"
                ]
            yield queries, thresholds


def _block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("query_id"), lit(num_blocks)).alias("block")


def _write_blocks(df: DataFrame) -> str:
    """Write `df` partitioned by `block` and return the URI that tasks read it from."""
    save_table(
        df.repartition("block"), path := resolve_work_folder(df.sparkSession), "block"
    )
    return to_arrow_uri(df.sparkSession, path)


def _read_block(uri: str, block_id: int) -> pa.Table | None:
    file_system, root = FileSystem.from_uri(uri)
    file_infos = file_system.get_file_info(
        FileSelector(f"{root}/block={block_id}", allow_not_found=True)
    )
    files = (
        file_system.open_input_file(info.path)
        for info in file_infos
        if info.extension == "parquet"
    )
    tables = [pq.ParquetFile(file).read(use_threads=False) for file in files]
    return pa.concat_tables(tables) if tables else None
