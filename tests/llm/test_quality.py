"""Tests that k-NN scores match a reference and separate synthetic low-quality text from prose."""

import numpy as np
import pyarrow as pa
import pytest

from placewise.llm import quality
from placewise.llm.quality import fit_quality_model, score_quality, compute_term_counts
from tests.helpers import table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: f"{text.split()[0]} " * 80,
]


def generate_labelled_rows(doc_ids):
    """Return `(doc_id, text, quality)` rows, with corrupted text and quality 0 for odd IDs."""
    texts = {doc_id: generate_text(40 + doc_id % 90, doc_id) for doc_id in doc_ids}
    return [
        (k, TEXT_CORRUPTIONS[k % 3](text) if k % 2 else text, 1 - k % 2)
        for k, text in texts.items()
    ]


def fit_model(spark, rows, labels, **options):
    labels = with_conflicting_columns(table(spark, labels, "doc_id long, quality int"))
    return fit_quality_model(documents(spark, rows), labels, **options)


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_labelled_rows(range(100, 300))
    labels = [(doc_id, label) for doc_id, _, label in rows]
    labels += [(0, 1), (1, 0), (3, 1), (3, 0), (4, None), (5, 7), (None, 1), (999, 0)]
    return fit_model(spark, EDGE_CASE_ROWS + [row[:2] for row in rows], labels)


def test_trains_only_on_valid_labels(model):
    assert len(model.labels) == 203 and list(model.labels[:3]) == [1, 0, 0.5]


def test_classifies_held_out_texts(spark, model):
    rows = generate_labelled_rows(range(1000, 1100))
    scored_rows = score_quality(
        documents(spark, [row[:2] for row in rows]), model
    ).collect()
    assert {row.doc_id: int(row.score >= 0.5) for row in scored_rows} == {
        doc_id: label for doc_id, _, label in rows
    }


def test_scores_match_reference_weighted_knn(spark, model):
    def compute_reference_score(text):
        embedding = model.embed(compute_term_counts(pa.array([text or ""])))[0]
        similarities = [float(embedding @ example) for example in model.examples]
        kth_similarity = sorted(similarities)[-model.neighbours]
        neighbours = [
            (sim, label)
            for sim, label in zip(similarities, model.labels)
            if sim > max(kth_similarity - 1e-9, 1e-9)
        ]
        weights, labels = zip(*neighbours or [(1, model.labels.mean())])
        return np.average(labels, weights=weights)

    mixed_quality_rows = [
        (50 + i, generate_text(60, i) + " | x" * i) for i in range(20)
    ]
    docs_df = documents(spark, EDGE_CASE_ROWS + mixed_quality_rows)
    scored_df = score_quality(docs_df, model)
    assert scored_df.columns == docs_df.columns
    rows = scored_df.collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        EDGE_CASE_ROWS + mixed_quality_rows
    )
    assert [row.score for row in rows] == pytest.approx(
        [compute_reference_score(row.text) for row in rows]
    )


def test_score_includes_all_tied_neighbours(spark):
    rows = [(doc_id, "the same words") for doc_id in range(20)]
    model = fit_model(
        spark, rows, [(doc_id, int(doc_id < 5)) for doc_id in range(20)], neighbours=3
    )
    assert score_quality(
        documents(spark, rows[:1]), model
    ).first().score == pytest.approx(0.25)


def test_training_set_is_capped_and_independent_of_row_order(spark):
    rows = generate_labelled_rows(range(60))
    forward_model, reversed_model = (
        fit_model(
            spark,
            [row[:2] for row in ordered_rows],
            [row[::2] for row in ordered_rows],
            max_examples=10,
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert len(forward_model.labels) == 10 and np.array_equal(
        forward_model.examples, reversed_model.examples
    )


def test_handles_empty_tables(spark, model):
    assert score_quality(documents(spark, []), model).collect() == []
    scored_df = score_quality(
        documents(spark, EDGE_CASE_ROWS), fit_model(spark, [], [])
    )
    assert {row.score for row in scored_df.collect()} == {0.5}


def test_latent_space_matches_reference_svd():
    def l2_normalize(rows):
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    rng = np.random.default_rng(0)
    topics = rng.poisson(3, (6, 200)) * (rng.random((6, 200)) < 0.2)
    counts = rng.poisson(topics[rng.integers(6, size=300)] + 0.02)
    model = quality._fit_model(
        np.sqrt(counts).astype(np.float32), np.zeros(300), 6, neighbours=3
    )

    tfidf = l2_normalize(
        np.sqrt(counts) * (1 + np.log(301 / (1 + (counts > 0).sum(axis=0))))
    )
    expected = l2_normalize(tfidf @ np.linalg.svd(tfidf).Vh[:6].T)
    assert np.allclose(
        model.embed(counts) @ model.examples.T, expected @ expected.T, atol=1e-3
    )
