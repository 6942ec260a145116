"""Invariant and accuracy checks for the approximate and ML jobs, each named after its job."""

from collections import Counter
from operator import attrgetter
from statistics import fmean

import numpy as np
from pytest import approx

from tests.plain.dataset import group_by, month
from tests.plain.text import (
    EMBEDDING_DIM,
    BruteForceIndex,
    is_valid_vector,
    spelling,
    spelling_vector,
)


def _get_usable_rows(dataset, table_name):
    return [row for row in dataset.table(table_name) if is_valid_vector(row.embedding)]


def _index_by_key(rows, expected_keys):
    assert Counter(row[0] for row in rows) == Counter(expected_keys)
    return {row[0]: row for row in rows}


def _matrix(vectors):
    return np.array([vector.embedding for vector in vectors]).reshape(-1, EMBEDDING_DIM)


def _approx_squared_distance(a, b):
    return approx(float(np.sum((np.array(a) - np.array(b)) ** 2)), rel=1e-9, abs=2e-9)


def _assert_recall(found, min_distances, recall):
    """Assert that all exact matches are found and that near matches meet the recall target."""
    assert all(
        distance == 0 for distance, best in zip(found, min_distances) if best == 0
    )
    hits = [
        d == approx(best, abs=2e-9)
        for d, best in zip(found, min_distances)
        if best and best <= 0.8
    ]
    assert sum(hits) >= int(recall * len(hits))


def _assert_equal_within_groups(groups, value):
    assert all(len(set(map(value, group))) == 1 for group in groups.values())


def approximate_nearest_city_vector(dataset, rows):
    queries = dataset.table("name_vectors")
    rows = _index_by_key(rows, [query.vector_id for query in queries])
    cities = {
        city.entry_id: city.embedding
        for city in _get_usable_rows(dataset, "city_vectors")
    }
    exact_index = BruteForceIndex(cities, cities.get)
    actual_distances = []
    min_distances = []
    for query in queries:
        _, entry_id, distance = rows[query.vector_id]
        if not is_valid_vector(query.embedding):
            assert (entry_id, distance) == (None, None)
            continue
        assert entry_id is None or distance == _approx_squared_distance(
            query.embedding, cities[entry_id]
        )
        actual_distances.append(distance)
        min_distances.append(exact_index.nearest(query.embedding)[1])
    _assert_recall(actual_distances, min_distances, 0.9)


def approximate_neighbourhood_match(dataset, rows):
    _index_by_key(rows, {row.bairro for row in dataset.kept} - {None})
    candidates = {entry[4] for entry in dataset.harvest}
    for raw_name, matched_name, distance in rows:
        if matched_name is not None:
            assert matched_name in candidates
            assert distance == _approx_squared_distance(
                spelling_vector(raw_name), spelling_vector(matched_name)
            )
    exact_index = BruteForceIndex(candidates)
    _assert_recall(
        [row.distance for row in rows],
        [exact_index.match(row.bairro)[1] for row in rows],
        0.9,
    )
    _assert_equal_within_groups(
        group_by(rows, lambda row: spelling(row.bairro)), lambda row: row[1:]
    )


def approximate_similar_names(dataset, rows):
    vectors = {
        row.vector_id: row.embedding
        for row in _get_usable_rows(dataset, "name_vectors")
    }
    exact_index = BruteForceIndex(vectors, vectors.get)
    knn_graph = group_by(sorted(rows), attrgetter("vector_id"))
    k = max(0, min(5, len(vectors) - 1))
    assert len(rows) == k * len(vectors)
    hit_count = 0
    for vector_id, edges in knn_graph.items():
        assert [edge.rank for edge in edges] == list(range(1, k + 1))
        assert edges == sorted(edges, key=attrgetter("distance", "neighbour_id"))
        assert len({vector_id, *(edge.neighbour_id for edge in edges)}) == k + 1
        kth_distance = exact_index.top(vectors[vector_id], k + 1)[-1][1]
        for edge in edges:
            assert edge.distance == _approx_squared_distance(
                vectors[vector_id], vectors[edge.neighbour_id]
            )
            hit_count += edge.distance <= kth_distance * (1 + 1e-12) + 2e-9
    assert hit_count >= 0.9 * len(rows)


def cluster_name_vectors(dataset, rows):
    vectors = _get_usable_rows(dataset, "name_vectors")
    rows = _index_by_key(rows, [vector.vector_id for vector in vectors])
    if not vectors:
        return
    matrix = _matrix(vectors)
    clusters = np.array([rows[vector.vector_id].cluster for vector in vectors])
    assert set(clusters) <= set(range(16))
    by_embedding = group_by(vectors, lambda vector: tuple(vector.embedding))
    _assert_equal_within_groups(
        by_embedding, lambda vector: rows[vector.vector_id].cluster
    )

    def compute_distances(centroids):
        return np.array(
            [((matrix - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    def compute_centroids(labels):
        return {label: matrix[labels == label].mean(axis=0) for label in set(labels)}

    actual_centroids = compute_centroids(clusters)
    for vector, cluster in zip(vectors, clusters):
        assert rows[vector.vector_id].distance == _approx_squared_distance(
            vector.embedding, actual_centroids[cluster]
        )
    cost = sum(row.distance for row in rows.values())
    assert (
        compute_distances(actual_centroids.values()).min(axis=0).sum()
        >= 0.99 * cost - 1e-9
    )

    centroids = list(by_embedding)[:16]
    for _ in range(10):
        centroids = compute_centroids(
            compute_distances(centroids).argmin(axis=0)
        ).values()
    single_cluster_cost = compute_distances([matrix.mean(axis=0)]).sum()
    assert (
        single_cluster_cost - cost
        >= (single_cluster_cost - compute_distances(centroids).min(axis=0).sum())
        * 2
        / 3
        - 1e-9
    )


def compress_name_vectors(dataset, rows):
    vectors = _get_usable_rows(dataset, "name_vectors")
    rows = _index_by_key(rows, [vector.vector_id for vector in vectors])
    if not vectors:
        return
    centred = _matrix(vectors) - _matrix(vectors).mean(axis=0)
    reduced = np.array([rows[vector.vector_id].reduced for vector in vectors])
    residual = np.array([rows[vector.vector_id].residual for vector in vectors])
    assert reduced.shape[1] == 32 and residual.min() >= 0
    assert residual + (reduced**2).sum(axis=1) == approx(
        (centred**2).sum(axis=1), abs=1e-9
    )
    optimal_residual = (np.linalg.svd(centred, compute_uv=False)[32:] ** 2).sum()
    assert residual.sum() <= 1.01 * optimal_residual + 1e-6
    by_embedding = group_by(vectors, lambda vector: tuple(vector.embedding))
    _assert_equal_within_groups(
        by_embedding, lambda vector: tuple(rows[vector.vector_id].reduced)
    )


def approximate_spelling_counts(dataset, rows):
    by_month = group_by(dataset.kept, lambda row: month(row.delivered_at))
    rows = _index_by_key(rows, list(by_month))
    seen_names = set()
    for month_start, listings in sorted(by_month.items()):
        cities = {row.cidade for row in listings}
        neighbourhoods = {row.bairro for row in listings} - {None}
        seen_names |= cities | neighbourhoods
        assert rows[month_start].n_listings == len(listings)
        exact_counts = len(cities), len(neighbourhoods), len(seen_names)
        assert rows[month_start][2:] == approx(exact_counts, rel=0.05, abs=2)


def approximate_distance_quantiles(dataset, rows):
    values = [
        (field, month(row.delivered_at), distance)
        for row in dataset.normalized
        for field, distance in [("cidade", row.city_distance), ("bairro", row.distance)]
        if distance
    ]
    groups = group_by(values, lambda value: value[:2])
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(groups[key])) for key in groups
    )
    for row in rows:
        distances = np.array([value[2] for value in groups[row[:2]]])
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in zip([0.5, 0.9, 0.99], row[3:]):
            assert np.abs(distances - estimate).min() < 2e-9
            assert np.mean(distances <= estimate + 2e-9) >= quantile - 0.01
            assert np.mean(distances < estimate - 2e-9) <= quantile + 0.01


def learn_city_matcher(dataset, rows):
    rows = _index_by_key(rows, [listing.row_idx for listing in dataset.kept])
    assert all(row.held_out == (row.row_idx % 5 == 0) for row in rows.values())
    assert {row.predicted_key for row in rows.values()} <= {None, *dataset.cities}
    _assert_equal_within_groups(
        dataset.by_typed_city, lambda listing: rows[listing.row_idx].predicted_key
    )

    test_set = [
        row
        for row in dataset.kept
        if row.row_idx in dataset.reviews and row.row_idx % 5 == 0
    ]

    def count_errors(predict):
        labels = (dataset.reviews[example.row_idx].city_name for example in test_set)
        return sum(
            spelling(predict(example)) != spelling(label)
            for example, label in zip(test_set, labels)
        )

    model_errors = count_errors(lambda listing: rows[listing.row_idx].predicted_key)
    if len(test_set) >= 100:
        assert model_errors <= count_errors(attrgetter("city_key")) * (
            0.8 if len(test_set) >= 1000 else 1
        )


def learn_match_confidence(dataset, rows):
    matched = [
        listing for listing in dataset.normalized if listing.bairro_estimado is not None
    ]
    rows = _index_by_key(rows, [listing.row_idx for listing in matched])
    for listing in matched:
        _, estimate, held_out, confidence = rows[listing.row_idx]
        assert (estimate, held_out) == (
            listing.bairro_estimado,
            listing.row_idx % 5 == 0,
        )
        assert 0 <= confidence <= 1
    by_raw_location = group_by(matched, attrgetter("cidade", "bairro"))
    _assert_equal_within_groups(
        by_raw_location, lambda listing: rows[listing.row_idx].confidence
    )

    def is_correct_match(listing):
        label = dataset.reviews[listing.row_idx].neighbourhood_name
        return spelling(listing.bairro_estimado) == spelling(label)

    examples = [listing for listing in matched if listing.row_idx in dataset.reviews]
    test_set = [example for example in examples if example.row_idx % 5 == 0]
    if 30 <= sum(map(is_correct_match, test_set)) <= len(test_set) - 30:
        train_groups = group_by(
            (e for e in examples if e.row_idx % 5), lambda e: e.distance == 0
        )
        base_rates = {
            is_exact: fmean(map(is_correct_match, group))
            for is_exact, group in train_groups.items()
        }
        baseline_brier_score = fmean(
            (base_rates[e.distance == 0] - is_correct_match(e)) ** 2 for e in test_set
        )
        assert (
            fmean(
                (rows[e.row_idx].confidence - is_correct_match(e)) ** 2
                for e in test_set
            )
            < baseline_brier_score
        )
