"""Tests that search with block pruning returns the same ranking as exhaustive BM25 scoring."""

import math
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

from placewise.llm.search import _hits_of_copies, search
from placewise.llm.search_index import build_index
from placewise.llm.wand import BLOCK_DOCS, Bm25, QueryBlock, TopKResults, ShardSearcher
from tests.helpers import stored_plans
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def terms(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def reference_search(docs, queries, k):
    term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if doc_id is not None
    ]
    doc_lengths = [tf.total() for _, tf in term_freqs]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    idf = {
        term: math.log(1 + (len(term_freqs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    length_norms = [
        1.2 * (0.25 + 0.75 * length / np.mean(doc_lengths)) for length in doc_lengths
    ]
    for query_id, text in sorted({row for row in queries if row[0] is not None}):
        query_terms, scores = set(terms(text)), []
        for (doc_id, tf), length_norm in zip(term_freqs, length_norms):
            term_scores = [
                idf[t] * 2.2 * tf[t] / (tf[t] + length_norm)
                for t in query_terms & tf.keys()
            ]
            scores += [(-math.fsum(term_scores), doc_id)] if term_scores else []
        for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, doc_id, pytest.approx(-score, abs=1e-5)


def run_search(spark, index_path, queries, k, **options):
    hits_df = search(
        documents(spark, queries), str(index_path), k, id_col="doc_id", **options
    )
    return sorted(map(tuple, hits_df.collect()))


@pytest.mark.parametrize(
    ("shard_postings", "block_terms"), [(1 << 22, 1 << 22), (1, 2000)]
)
def test_ranking_matches_reference_across_shard_and_block_sizes(
    spark, tmp_path, shard_postings, block_terms
):
    docs = EDGE_CASE_ROWS + [
        (100 + i, generate_text(5 + i % 150, i % 700)) for i in range(1500)
    ]
    docs += [(5000 + i, "w1 tied w2") for i in range(40)]
    queries = EDGE_CASE_ROWS + [
        (100 + i, generate_text(1 + i * i % 90, -i)) for i in range(30)
    ]
    queries += [(200, "TIED, w1!"), (201, "unheard-of"), (202, "w1")]
    partitions = 2 if shard_postings > 1 else 24
    build_index(
        documents(spark, docs, partitions), str(tmp_path), shard_postings=shard_postings
    )
    actual = run_search(spark, tmp_path, queries, 5, block_terms=block_terms)
    assert actual == list(reference_search(docs, queries, 5))


def test_deduplicates_queries_with_identical_terms(spark, tmp_path, either_plan):
    docs = [(i, "w1 w2 w3" if i % 3 == 0 else generate_text(20, i)) for i in range(300)]
    texts = ["w1 w2 w3", "W3, w1 w2 w2", "w1 w2", None]
    queries = [(i, texts[i % 4]) for i in range(120)]
    build_index(documents(spark, docs), str(tmp_path))
    with mock.patch(
        "placewise.llm.search._hits_of_copies", wraps=_hits_of_copies
    ) as fan_out_spy:
        assert run_search(spark, tmp_path, queries, 4) == list(
            reference_search(docs, queries, 4)
        )
    assert sorted(row.query_id for row in fan_out_spy.call_args.args[1].collect()) == [
        0,
        2,
        3,
    ]


def test_duplicate_query_ids_resolve_to_max_text(spark, tmp_path):
    docs = [(1, "apple"), (2, "pear"), (3, "apple pear")]
    build_index(documents(spark, docs), str(tmp_path))
    actual = run_search(spark, tmp_path, [(7, "apple"), (7, "pear"), (7, None)], 5)
    assert actual == list(reference_search(docs, [(7, "pear")], 5))


def test_extra_query_blocks_add_no_materializations_or_broadcasts(
    spark, tmp_path, monkeypatch
):
    docs = [(i, generate_text(20, i)) for i in range(200)]
    build_index(documents(spark, docs), str(tmp_path))
    monkeypatch.setattr(spark.sparkContext, "broadcast", pytest.fail)
    # Query ID 0 has two texts; the lexicographically greater one is used.
    queries = [(0, "a w1"), *docs[:40]]
    plan_counts = []
    for block_terms in (1 << 22, 20):
        with stored_plans() as plans:
            actual = run_search(spark, tmp_path, queries, 3, block_terms=block_terms)
        assert actual == list(reference_search(docs, docs[:40], 3))
        plan_counts.append(len(plans))
    assert plan_counts[0] == plan_counts[1]


def test_rising_score_threshold_prunes_blocks_within_shard(spark, tmp_path):
    docs = [
        (i, generate_text(30, i, vocabulary=100_000)) for i in range(200 * BLOCK_DOCS)
    ]
    build_index(documents(spark, docs, 1), str(tmp_path))
    shard = pq.read_table(tmp_path / "shards").to_struct_array()[0]
    doc_freqs = shard["list_lengths"].values.to_numpy()
    bm25 = Bm25(len(docs), 384_000, 1.2, 0.75)
    term_indices = np.argsort(-doc_freqs)[[0, 1, 2, 3, 400, 401]]
    query_terms = shard["terms"].values.to_numpy()[term_indices]
    ones = np.ones(len(term_indices), int)
    query = QueryBlock(query_terms, bm25.weight(doc_freqs[term_indices]), ones, ones)

    pruned = TopKResults(np.zeros(1), 3)
    exhaustive = TopKResults(np.zeros(1), len(docs))
    for results in (pruned, exhaustive):
        ShardSearcher(shard, bm25).search(query, results)
    assert np.array_equal(pruned.doc_ids, exhaustive.doc_ids[:, :3])
    assert pruned.thresholds[0] == exhaustive.scores[0, 2] > exhaustive.thresholds[0]
    assert exhaustive.blocks_scored == 200 and pruned.blocks_scored < 130


@pytest.mark.parametrize("docs", [[], [(1, None), (2, " ... ")]])
def test_index_without_terms_returns_no_hits(spark, tmp_path, docs):
    build_index(documents(spark, docs), str(tmp_path))
    assert run_search(spark, tmp_path, [(1, "word")], 3) == []


def test_raises_on_missing_index_and_handles_empty_queries(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_search(spark, tmp_path, [], 3)
    build_index(documents(spark, [(1, "word")]), str(tmp_path))
    assert run_search(spark, tmp_path, [], 3) == []
