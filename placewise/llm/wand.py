"""Block-max WAND (Ding and Suel, 2011) over one index shard, vectorized across queries.

All posting lists are split into blocks at the same document boundaries, and blocks are processed in
order. A query's pivot is the next block where the sum of its lists' maximum scores reaches its
threshold. The query skips all other blocks in all of its lists, and each block it scores may raise
its threshold for later blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from placewise.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_runs,
    iter_weighted_slices,
    spans,
)

# Posting scores are integer multiples of this unit, so sums and ties are exact in any order.
SCORE_UNIT = 2.0**-30

BLOCK_DOCS = 64

# Adding one posting to one query's score costs as much as this many matrix multiplication steps,
# so terms that occur in many queries and many documents are scored by matrix multiplication.
_MATMUL_SPEEDUP = 400
_MAX_MATRIX_TERMS = 1024
_MAX_PAIRS_PER_CHUNK = 1 << 19


@dataclass(frozen=True)
class Bm25:
    """The BM25 scoring function, with corpus-wide statistics."""

    n_docs: int
    n_words: int
    k1: float
    b: float

    def weight(self, doc_frequency: np.ndarray) -> np.ndarray:
        """Return a term's limiting score as its term frequency grows, in units of `SCORE_UNIT`."""
        idf = np.log1p((self.n_docs - doc_frequency + 0.5) / (doc_frequency + 0.5))
        return idf * (self.k1 + 1) / SCORE_UNIT

    def damping(self, doc_length: np.ndarray) -> np.ndarray:
        return self.k1 * (
            1 - self.b + self.b * doc_length * self.n_docs / max(self.n_words, 1)
        )


class QueryBlock:
    """Inverted index of a query block: term `i` occurs in the next `n_queries[i]` `query_ids`."""

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        n_queries: np.ndarray,
        query_ids: np.ndarray,
    ) -> None:
        self.terms = terms
        self.weights = weights
        self.n_users = n_queries
        self.ids, self._users = np.unique(query_ids, return_inverse=True)
        self._offsets = lengths_to_offsets(n_queries)

    def users_of(
        self, terms: np.ndarray, *values: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield chunks of query indices for each term, with its `values` repeated per query."""
        counts = self.n_users[terms]
        for chunk in iter_weighted_slices(counts, _MAX_PAIRS_PER_CHUNK):
            query_idx = self._users[spans(self._offsets[terms[chunk]], counts[chunk])]
            yield query_idx, *(
                np.repeat(array[chunk], counts[chunk]) for array in values
            )


class TopKResults:
    """The current top `k` documents for each query, and the minimum score needed to qualify.

    `blocks_scored` is the number of blocks that were not skipped, summed over all queries.
    """

    def __init__(self, min_scores: np.ndarray, k: int) -> None:
        self.thresholds = np.maximum(min_scores, 1)
        self.blocks_scored = 0
        self.scores = np.zeros((len(min_scores), k))
        self.doc_ids = np.zeros((len(min_scores), k), np.int64)

    def offer(
        self, query_idx: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge a block's scores, one row per query, into the top `k`. The smaller id wins ties."""
        self.blocks_scored += len(query_idx)
        meets_threshold = scores >= self.thresholds[query_idx, None]
        has_candidates = meets_threshold.any(axis=1)
        query_idx = query_idx[has_candidates]
        new_scores = scores[has_candidates] * meets_threshold[has_candidates]
        scores = np.hstack([self.scores[query_idx], new_scores])
        doc_ids = np.hstack(
            [self.doc_ids[query_idx], np.broadcast_to(doc_ids, new_scores.shape)]
        )
        top_k = np.lexsort((doc_ids, -scores))[:, : self.scores.shape[1]]
        self.scores[query_idx] = np.take_along_axis(scores, top_k, axis=1)
        self.doc_ids[query_idx] = np.take_along_axis(doc_ids, top_k, axis=1)
        self.thresholds[query_idx] = np.maximum(
            self.thresholds[query_idx], self.scores[query_idx, -1]
        )


class ShardSearcher:
    """Searches one shard's postings, which are sorted by block, then term, then document."""

    def __init__(self, shard: pa.StructScalar, bm25: Bm25) -> None:
        fields = "doc_ids", "doc_lengths", "terms", "list_lengths"
        self._doc_ids, doc_lengths, self._terms, list_lengths = (
            shard[f].values.to_numpy() for f in fields
        )
        docs = np.frombuffer(shard["posted_docs"].as_buffer(), "<i4")
        term_freqs = np.frombuffer(shard["posted_counts"].as_buffer(), "<i4")
        blocks = (docs // BLOCK_DOCS).astype(
            np.min_scalar_type(len(doc_lengths) // BLOCK_DOCS)
        )
        order = np.argsort(blocks, kind="stable")
        self._lists = lengths_to_parent_indices(list_lengths).astype(np.int32)[order]
        self._docs = docs[order]
        self._shares = (term_freqs / (term_freqs + bm25.damping(doc_lengths)[docs]))[
            order
        ]
        self._list_lengths = list_lengths
        self._borders = lengths_to_offsets(np.bincount(blocks)).tolist()

    def search(self, queries: QueryBlock, results: TopKResults) -> None:
        """Score this shard against `queries` and update `results` in place."""
        _, list_idx, term_idx = np.intersect1d(
            self._terms, queries.terms, True, return_indices=True
        )
        list_to_term = np.full(len(self._terms), -1)
        list_to_term[list_idx] = term_idx
        term_to_column, query_matrix = self._matrix_terms(queries, list_idx, term_idx)

        for block, (start, end) in enumerate(pairwise(self._borders)):
            postings = start + np.flatnonzero(list_to_term[self._lists[start:end]] >= 0)
            terms = list_to_term[self._lists[postings]]
            docs = self._docs[postings] % BLOCK_DOCS
            scores = np.ceil(self._shares[postings] * queries.weights[terms])
            doc_ids = self._doc_ids[block * BLOCK_DOCS : (block + 1) * BLOCK_DOCS]
            score_matrix = np.zeros((query_matrix.shape[1], len(doc_ids)))
            is_rare = term_to_column[terms] < 0
            score_matrix[term_to_column[terms[~is_rare]], docs[~is_rare]] = scores[
                ~is_rare
            ]
            terms = terms[is_rare]
            docs = docs[is_rare]
            scores = scores[is_rare]

            upper_bounds, (term_starts, _) = query_matrix @ score_matrix.max(
                axis=1
            ), find_runs(terms)
            block_maxima = np.maximum.reduceat(scores, term_starts)
            for query_idx, max_score in queries.users_of(
                terms[term_starts], block_maxima
            ):
                upper_bounds += np.bincount(query_idx, max_score, len(upper_bounds))
            is_pivot = upper_bounds >= results.thresholds
            if not is_pivot.any():
                continue

            totals = (
                query_matrix if is_pivot.all() else query_matrix[is_pivot]
            ) @ score_matrix
            row_offsets = (np.cumsum(is_pivot) - 1) * len(doc_ids)
            for query_idx, doc, score in queries.users_of(terms, docs, scores):
                keep_mask = is_pivot[query_idx]
                flat_idx = (row_offsets[query_idx] + doc)[keep_mask]
                totals += np.bincount(flat_idx, score[keep_mask], totals.size).reshape(
                    totals.shape
                )
            results.offer(np.flatnonzero(is_pivot), doc_ids, totals)

    def _matrix_terms(
        self, queries: QueryBlock, list_idx: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's matrix column (-1 if none) and the query-term indicator matrix."""
        pair_counts = self._list_lengths[list_idx] * queries.n_users[terms]
        candidates = np.flatnonzero(
            pair_counts * _MATMUL_SPEEDUP > len(queries.ids) * len(self._doc_ids)
        )
        dense_terms = terms[
            candidates[np.argsort(-pair_counts[candidates])[:_MAX_MATRIX_TERMS]]
        ]
        term_to_column = np.full(len(queries.terms), -1)
        term_to_column[dense_terms] = np.arange(len(dense_terms))
        query_matrix = np.zeros((len(queries.ids), len(dense_terms)))
        for query_idx, columns in queries.users_of(
            dense_terms, term_to_column[dense_terms]
        ):
            query_matrix[query_idx, columns] = 1
        return term_to_column, query_matrix
