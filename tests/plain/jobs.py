"""Expected rows for each deterministic job, computed from a `Dataset` and named after the job."""

import hashlib
import math
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from functools import cache
from itertools import pairwise
from operator import attrgetter
from statistics import fmean, median
from types import SimpleNamespace

import numpy as np

from tests.plain import files
from tests.plain.dataset import (
    PAGE_URL,
    get_current_versions,
    group_by,
    is_missing,
    is_test_record,
    month,
)
from tests.plain.text import (
    BruteForceIndex,
    fold,
    is_valid_vector,
    embed_subwords,
    slug,
    spelling,
    spelling_vector,
    transliterate,
)

_CORE_COLUMNS = "id id_modalidade status cidade bairro"
_ESTIMATE_COLUMNS = "cidade_estimada bairro_estimado"
_JSON_TYPES = {
    bool: "boolean",
    str: "string",
    list: "array",
    dict: "object",
    type(None): "null",
}


def _select_columns(rows, names):
    return list(map(attrgetter(*names.split()), rows))


def _value_if_type(value, *types):
    return value if type(value) in types else None


def _safe_divide(part, whole):
    return part / whole if whole else None


def _cells(row):
    return {k: v for k, v in vars(row).items() if k not in ("row_idx", "delivered_at")}


def _weights(text):
    return [(bucket, float(x)) for bucket, x in enumerate(spelling_vector(text)) if x]


def _names(data):
    return {
        name
        for row in data.table("listings")
        for name in (row.cidade, row.bairro)
        if name
    }


def _pieces(data):
    rows = data.table("model_pieces")
    return {
        r.piece: np.array(r.weights)
        for r in rows
        if r.piece and is_valid_vector(r.weights)
    }


def _build_url(city_key, page):
    return f"https://directory.example/mg/{slug(city_key)}/bairros/{page}/"


def normalize_listings(data):
    return _select_columns(
        data.normalized, f"row_idx {_CORE_COLUMNS} {_ESTIMATE_COLUMNS}"
    )


def normalize_files_with_all_fields(data):
    exports = data.table("listing_files")
    fields = {
        file.file_id: files.extract_extra_fields(file.layout, file.body)
        for file in exports
    }
    non_test_fields = [
        fields[row.file_id][row.pos]
        for row in data.file_listings
        if not is_test_record(row)
    ]
    names = sorted(
        {
            f"{n}_" if n.lower() in _CORE_COLUMNS.split() else n
            for extras in non_test_fields
            for n in extras
        }
    )
    for row in data.normalize(data.file_listings):
        extras = fields[row.file_id][row.pos]
        rooms = _value_if_type(
            (_value_if_type(extras.get("detalhes"), dict) or {}).get("quartos"),
            int,
            Decimal,
        )
        amenities = _value_if_type(extras.get("comodidades"), list)
        yield (
            *_select_columns([row], f"row_idx file_id pos {_CORE_COLUMNS} preco")[0],
            _value_if_type(extras.get("descricao"), str) or None,
            _value_if_type(extras.get("tipo"), str) or None,
            files.parse_whole_number(rooms),
            (
                amenities
                if all(isinstance(item, str | None) for item in amenities or ())
                else None
            ),
            _value_if_type(extras.get("destaque"), bool),
            row.cidade_estimada,
            row.bairro_estimado,
            names,
        )


def normalize_listing_files(data):
    return _select_columns(
        data.normalize(data.file_listings),
        f"row_idx file_id pos {_CORE_COLUMNS} {_ESTIMATE_COLUMNS}",
    )


def normalize_with_stored_dictionaries(data):
    rows = data.with_cities(
        data.table("listings"), data.cities | data.edits_of("cidades")
    )
    rows = data.with_neighbourhoods(
        rows, data.neighbourhoods | data.edits_of("bairros")
    )
    return _select_columns(rows, f"row_idx {_CORE_COLUMNS} {_ESTIMATE_COLUMNS}")


def normalize_advertiser_places(data):
    raw = [
        SimpleNamespace(
            row=a.advertiser_id, nome=a.nome, cidade=a.municipio, bairro=a.localidade
        )
        for a in data.table("advertisers")
    ]
    return _select_columns(
        data.normalize(raw), f"row nome cidade bairro {_ESTIMATE_COLUMNS}"
    )


def export_results_csv(data):
    get_values = attrgetter(*_CORE_COLUMNS.split(), "preco", "descricao")
    return [
        (
            r.row_idx,
            position,
            *get_values(r),
            r.cidade_estimada or None,
            r.bairro_estimado or None,
        )
        for position, r in enumerate(data.normalized)
    ]


def clean_listings(data):
    return _select_columns(
        data.kept,
        f"row_idx {_CORE_COLUMNS} uf id_anunciante tipo preco area_m2 descricao obs",
    )


def rejected_listings(data):
    def get_rejection_reason(row):
        if is_test_record(row):
            return "excluded_id"
        return "empty_row" if all(map(is_missing, _cells(row).values())) else "no_city"

    rejected = [
        row for row in data.table("listings") if is_test_record(row) or not row.cidade
    ]
    return [
        (row.row_idx, row.id, row.bairro, get_rejection_reason(row)) for row in rejected
    ]


def profile_listing_columns(data):
    rows = [_cells(row) for row in data.table("listings") if not is_test_record(row)]
    for name in data.column_names("listings")[2:]:
        n_missing = sum(is_missing(row[name]) for row in rows)
        n_empty = sum(row[name] == "" for row in rows)
        is_dropped = n_missing == len(rows) and name not in _CORE_COLUMNS.split()
        yield name, n_missing, n_empty, len(rows) - n_missing - n_empty, is_dropped


def read_json_records(data):
    return data.file_records("records")


def read_json_columns(data):
    return data.file_records("columns")


def read_json_lines(data):
    return data.file_records("lines")


def read_csv_listings(data):
    return data.file_records("csv")


def listing_field_types(data):
    occurrences = [
        (field, _JSON_TYPES.get(type(value), "number"), file.file_id)
        for file in data.table("listing_files")
        if file.layout in ("records", "lines")
        for _, record in files.parse_json_objects(file.layout, file.body)
        for field, value in record.items()
    ]
    return [
        (*key, len(g), len(set(g)))
        for key, g in group_by(occurrences, lambda row: row[:2]).items()
    ]


def validate_listing_files(data):
    first_id_by_content = {}
    for file in data.table("listing_files"):
        rows = files.records(file.layout, file.body)
        counts = len(rows), sum(bool(r[4]) for r in rows), sum(bool(r[5]) for r in rows)
        checks = zip(
            ["empty", "no_records", "no_city", "no_neighbourhood"], [file.body, *counts]
        )
        status = next((name for name, passed in checks if not passed), "ok")
        first_id = first_id_by_content.setdefault(
            (file.layout, file.body), file.file_id
        )
        is_duplicate = file.body and first_id != file.file_id
        yield file.file_id, status, *counts, first_id if is_duplicate else None


def read_gazetteer(data):
    return _select_columns(data.gazetteer, "payload_id pos code nome uf")


def read_dictionary_files(data):
    return data.edits


def build_city_dictionary(data):
    return [(*entry, position) for position, entry in enumerate(data.cities.items())]


def build_neighbourhood_dictionary(data):
    return [
        (*entry, position) for position, entry in enumerate(data.neighbourhoods.items())
    ]


def export_dictionaries_json(data):
    cities = [("cidades", *entry) for entry in build_city_dictionary(data)]
    return cities + [
        ("bairros", *entry) for entry in build_neighbourhood_dictionary(data)
    ]


def grow_neighbourhood_dictionary(data):
    names, history = {}, []
    for month_start, rows in sorted(
        group_by(data.kept, lambda row: month(row.delivered_at)).items()
    ):
        names |= {
            name: None for row in rows for name in data.listed(row.city_key).items
        }
        history.append((month_start, rows, cache(BruteForceIndex(names).match)))
    for i, (_, rows, _) in enumerate(history):
        for row in rows:
            estimates = [
                (month_start, match(row.bairro)[0])
                for month_start, _, match in history[i:]
            ]
            revision_dates = [
                day for (_, old), (day, new) in pairwise(estimates) if old != new
            ]
            first, last = estimates[0][1], estimates[-1][1]
            yield row.row_idx, row.city_key, row.bairro, first, last, max(
                revision_dates, default=None
            )


def merge_dictionary_edits(data):
    for kind, base_entries in [
        ("cidades", data.cities),
        ("bairros", data.neighbourhoods),
    ]:
        edits = data.edits_of(kind)
        for position, (key, value) in enumerate((base_entries | edits).items()):
            origin = (
                "added"
                if key not in base_entries
                else "updated" if key in edits else "built"
            )
            yield kind, key, value, position, origin


def resolve_alias_chains(data):
    entries = data.cities | data.edits_of("cidades")
    for start in entries:
        chain = [start]
        while (
            next_key := fold(entries[chain[-1]])
        ) in entries and next_key not in chain:
            chain.append(next_key)
        if next_key in chain[:-1]:
            yield start, None, None, True
        else:
            yield start, entries[chain[-1]], len(chain) - 1, False


def gazetteer_changes(data):
    snapshots = group_by(
        (r for r in data.gazetteer if r.code is not None), attrgetter("payload_id")
    )
    for old_id, new_id in pairwise(snapshots):
        old_by_code, new_by_code = (
            {row.code: row for row in snapshots[payload_id]}
            for payload_id in (old_id, new_id)
        )
        for code in old_by_code | new_by_code:
            old = old_by_code.get(code)
            new = new_by_code.get(code)
            if not (old and new):
                change = "added" if new else "removed"
            elif old.nome != new.nome:
                change = "respelled" if fold(old.nome) == fold(new.nome) else "renamed"
            else:
                change = "moved" if old.uf != new.uf else None
            if change:
                yield new_id, code, change, old and old.nome, new and new.nome


def city_name_collisions(data):
    for key, rows in group_by(data.gazetteer, lambda row: fold(row.nome)).items():
        counts = [
            len(set(_select_columns(rows, name)) - {None})
            for name in ("code", "uf", "nome")
        ]
        if counts[0] > 1:
            yield key, rows[-1].nome, *counts


def list_matched_cities(data):
    cities = enumerate(data.by_city_key.items())
    return [
        (key, len(rows), rows[0].row_idx, position) for position, (key, rows) in cities
    ]


def page_download_list(data):
    cities = enumerate(data.by_city_key)
    return [
        (key, page, position, _build_url(key, page))
        for position, key in cities
        for page in range(1, 21)
    ]


def crawl_frontier(data):
    for key, rows in data.by_city_key.items():
        n_pages = len(data.pages_taken("mg", slug(key)))
        status = "unfetched"
        if fetch := data.latest_fetches.get(_build_url(key, n_pages + 1)):
            status = "complete" if fetch.http_status in (200, 404) else "failed"
        yield key, len(rows), n_pages, _build_url(key, n_pages + 1), status


def audit_city_pages(data):
    keys_by_slug = group_by(data.by_city_key, slug)
    for url, fetch in data.latest_fetches.items():
        if (match := PAGE_URL.fullmatch(url)) and match[1] == "mg":
            page = int(match[3])
            n_pages = len(data.pages_taken("mg", match[2]))
            audit_fields = (
                fetch.fetch_id,
                fetch.http_status,
                len(fetch.items),
                page <= n_pages,
            )
            for key in keys_by_slug.get(match[2], []):
                yield key, url, page if page < 2**31 else None, *audit_fields


def extract_directory_items(data):
    return [
        (fetch.fetch_id, *item)
        for fetch in data.fetches
        for item in enumerate(fetch.items)
    ]


def harvest_directory(data):
    return data.harvest


def neighbourhood_history(data):
    current_entries = {
        (state, place, name) for state, place, _, _, name in data.harvest
    }
    observations = [
        (*match.group(1, 2), name, fetch.fetched_at.date())
        for fetch in data.fetches
        if (match := PAGE_URL.fullmatch(fetch.url))
        for name in set(fetch.items) - {None}
    ]
    for key, rows in group_by(observations, lambda row: row[:3]).items():
        yield *key, min(rows)[3], max(rows)[3], len(rows), key in current_entries


def neighbourhood_homonyms(data):
    entries = {(state, place, name) for state, place, _, _, name in data.harvest}
    for normalized_name, rows in group_by(
        entries, lambda row: spelling(row[2])
    ).items():
        places, name_counts = {row[:2] for row in rows}, Counter(row[2] for row in rows)
        if normalized_name and len(places) > 1:
            most_common = min(name_counts, key=lambda name: (-name_counts[name], name))
            yield normalized_name, len(places), len({row[0] for row in rows}), len(
                name_counts
            ), most_common


def confusable_neighbourhoods(data):
    entries = group_by(data.harvest, lambda row: row[4])
    places = {name: {row[:2] for row in rows} for name, rows in entries.items()}
    index = BruteForceIndex(places)
    for a in places:
        distances = index.distances(spelling_vector(a))
        for i in np.flatnonzero(distances <= 0.3):
            if a < (b := index.items[i]):
                yield a, b, float(distances[i]), bool(places[a] & places[b])


def place_name_forms(data):
    return [
        (n, fold(n), transliterate(n), transliterate(n).title(), slug(n))
        for n in _names(data)
    ]


def embed_place_names(data):
    return [(name, *weight) for name in _names(data) for weight in _weights(name)]


def embed_with_model(data):
    subword_vectors = _pieces(data)
    for name in _names(data):
        count, vector = embed_subwords(name, subword_vectors)
        yield name, count, None if vector is None else vector.tolist()


def cluster_city_spellings(data):
    counts = Counter(filter(None, (spelling(row.cidade) for row in data.kept)))
    index = BruteForceIndex(counts)
    unvisited = set(counts)
    while unvisited:
        cluster = [unvisited.pop()]
        for member in cluster:
            neighbour_indices = np.flatnonzero(
                index.distances(spelling_vector(member)) <= 0.5
            )
            new_members = unvisited & {index.items[i] for i in neighbour_indices}
            cluster += new_members
            unvisited -= new_members
        canonical = min(cluster, key=lambda member: (-counts[member], member))
        yield from (
            (member, counts[member], canonical, len(cluster)) for member in cluster
        )


def match_cities(data):
    return [
        (
            r.row_idx,
            r.cidade,
            r.city_key,
            r.city_key and r.city_key.title(),
            r.city_distance,
        )
        for r in data.kept
    ]


def match_neighbourhoods(data):
    return _select_columns(data.normalized, "row_idx bairro bairro_estimado distance")


def restore_city_spelling(data):
    texts = [(row.row_idx, row.cidade.lower().rstrip()) for row in data.kept]
    return [
        (row_idx, text, data.cities.get(text, text), text in data.cities)
        for row_idx, text in texts
    ]


def rank_city_candidates(data):
    return [
        (raw_city, rank, key, data.cities[key], distance)
        for raw_city in data.by_typed_city
        for rank, (key, distance) in enumerate(
            data.city_scan.top(spelling_vector(raw_city), 5), 1
        )
    ]


def match_neighbourhoods_within_city(data):
    return [
        (r.row_idx, r.city_key, *data.listed(r.city_key).match(r.bairro))
        for r in data.kept
    ]


def match_cities_within_state(data):
    latest = [
        row for row in data.gazetteer if row.payload_id == data.gazetteer[-1].payload_id
    ]
    cities_by_state = group_by(latest, attrgetter("uf")) | {None: latest}
    indexes = {
        uf: BruteForceIndex(rows, lambda r: spelling_vector(r.nome))
        for uf, rows in cities_by_state.items()
    }
    matchers = {uf: cache(index.match) for uf, index in indexes.items()}
    for row in data.kept:
        uf = row.uf and row.uf.strip(" ").upper()
        uf = uf if uf in cities_by_state else None
        best, distance = matchers[uf](row.cidade)
        match_fields = (best.code, best.nome, best.uf) if best else (None, None, None)
        yield row.row_idx, *match_fields, uf is not None, distance


def match_place_jointly(data):
    for raw_city, rows in data.by_typed_city.items():
        city_candidates = data.city_scan.top(spelling_vector(raw_city), 5)
        for bairro in {row.bairro for row in rows} - {None}:
            scored_pairs = []
            for key, city_distance in city_candidates:
                name, distance = data.listed(key).match(bairro)
                cost = 10 * city_distance + (2 if name is None else distance)
                scored_pairs.append((key, name, round(cost, 9)))
            yield raw_city, bairro, *min(
                scored_pairs, key=lambda p: p[2], default=(None, None, None)
            )


def match_cities_with_model(data):
    subword_vectors = _pieces(data)
    vectors = {key: embed_subwords(key, subword_vectors)[1] for key in data.cities}
    index = BruteForceIndex(
        (key for key in vectors if vectors[key] is not None), vectors.get
    )
    for raw_city, rows in data.by_typed_city.items():
        key, distance = index.nearest(embed_subwords(raw_city, subword_vectors)[1])
        spelling_match = rows[0].city_key
        yield raw_city, len(
            rows
        ), key, distance, spelling_match, key is not None and key == spelling_match


def _is_within_edit_distance(a, b, max_edits):
    if abs(len(a) - len(b)) > max_edits:
        return False
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    suffix_pairs = [(a[1:], b[1:]), (a[1:], b), (a, b[1:])]
    return not (a and b) or (
        max_edits > 0
        and any(_is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs)
    )


def match_cities_by_edit_distance(data):
    chars_by_key = {key: set(key) for key in data.cities}
    for raw_city, rows in data.by_typed_city.items():
        text = spelling(raw_city)
        query_chars = set(text)
        keys = [
            key for key in chars_by_key if len(query_chars ^ chars_by_key[key]) <= 4
        ]
        matches = (
            (key, n)
            for n in range(3)
            for key in keys
            if _is_within_edit_distance(text, key, n)
        )
        key, edit_distance = next(matches, (None, None))
        yield raw_city, key, edit_distance, (
            None if key is None else key == rows[0].city_key
        )


def detect_swapped_places(data):
    for row in data.kept:
        cidade_key, bairro_key = spelling(row.cidade), spelling(row.bairro)
        if cidade_key not in data.cities and bairro_key in data.cities:
            if names := [
                name
                for name in data.listed(bairro_key).items
                if spelling(name) == cidade_key
            ]:
                yield row.row_idx, bairro_key, names[0]


def recover_missing_cities(data):
    entries = group_by(data.harvest, lambda row: spelling(row[4])) | {"": []}
    for row in data.table("listings"):
        if row.bairro and not row.cidade and not is_test_record(row):
            places = {entry[:2] for entry in entries.get(spelling(row.bairro), [])}
            yield row.row_idx, len(places), *(
                min(places) if len(places) == 1 else (None, None)
            )


def find_nearest_city_vector(data):
    cities = [
        row for row in data.table("city_vectors") if is_valid_vector(row.embedding)
    ]
    index = BruteForceIndex(cities, attrgetter("embedding"))
    for row in data.table("name_vectors"):
        city, distance = index.nearest(
            row.embedding if is_valid_vector(row.embedding) else None
        )
        yield row.vector_id, city and city.entry_id, city and city.city_key, distance


def rank_cities_by_cosine_similarity(data):
    def load_unit_vectors(table):
        rows = [
            r
            for r in data.table(table)
            if is_valid_vector(r.embedding) and any(r.embedding)
        ]
        return [
            (row, np.array(row.embedding) / np.linalg.norm(row.embedding))
            for row in rows
        ]

    cities = [
        g[0]
        for g in group_by(
            load_unit_vectors("city_vectors"), lambda c: c[0].city_key
        ).values()
    ]
    matrix = np.array([unit_vector for _, unit_vector in cities]).reshape(-1, 384)
    for row, unit_vector in load_unit_vectors("name_vectors"):
        similarities = np.round(matrix @ unit_vector, 9)
        for rank, i in enumerate((-similarities).argsort(kind="stable")[:3], start=1):
            yield row.vector_id, rank, cities[i][0].city_key, float(similarities[i])


def find_nearest_other_vector(data):
    rows = data.table("embeddings")
    index = BruteForceIndex(
        (row for row in rows if is_valid_vector(row.embedding, 64)),
        attrgetter("embedding"),
    )
    for row in rows:
        nearest = index.top(
            row.embedding if is_valid_vector(row.embedding, 64) else None, 2
        )
        others = (
            (other.vec_id, distance) for other, distance in nearest if other is not row
        )
        yield row.vec_id, *next(others, (None, None))


def find_nearest_reviewed_name(data):
    city_reviews = (
        (row.cidade, data.reviews.get(row.row_idx)) for row in data.table("listings")
    )
    votes = Counter(
        (text, r.city_name) for text, r in city_reviews if r and r.city_name is not None
    )
    labels = dict(sorted(votes, key=lambda vote: (-votes[vote], vote[1]), reverse=True))
    rows = data.table("name_vectors")
    reviewed = [
        row for row in rows if row.raw_name in labels and is_valid_vector(row.embedding)
    ]
    index = BruteForceIndex(reviewed, attrgetter("embedding"))
    for row in rows:
        match, distance = index.nearest(
            row.embedding if is_valid_vector(row.embedding) else None
        )
        yield row.vector_id, match and match.vector_id, match and labels[
            match.raw_name
        ], distance


def audit_vector_cache(data):
    cached = group_by(data.table("city_vectors"), attrgetter("city_key"))
    for key in data.cities | cached:
        vectors = _select_columns(cached.get(key, []), "embedding")
        n_valid = sum(
            is_valid_vector(v) and 0.98 <= sum(x * x for x in v) <= 1.02
            for v in vectors
        )
        issues = {
            "stale": key not in data.cities,
            "missing": not vectors,
            "damaged": not n_valid,
        }
        default_status = "repeated" if len(vectors) > 1 else "ok"
        yield key, len(vectors), n_valid, next(
            filter(issues.get, issues), default_status
        )


def refresh_embedding_store(data):
    rows_by_key = group_by(data.gazetteer, lambda row: fold(row.nome))
    return [
        (key, *weight, rows_by_key[key][0].payload_id)
        for key in rows_by_key
        for weight in _weights(key)
    ]


def upsert_normalized_listings(data):
    get_values = attrgetter(
        "id", "row_idx", "id_modalidade", "status", *_ESTIMATE_COLUMNS.split()
    )
    return [
        (*get_values(row), versions)
        for row, versions in get_current_versions(data.normalized)
    ]


def extend_match_cache(data):
    for raw_city, rows in data.by_typed_city.items():
        months = [month(row.delivered_at) for row in rows]
        yield raw_city, rows[0].city_key, rows[0].city_distance, min(months), max(
            months
        ), len(rows)


def rematch_after_dictionary_change(data):
    index = BruteForceIndex(data.cities | data.edits_of("cidades"))
    for raw_city, rows in data.by_typed_city.items():
        key, distance = index.match(raw_city)
        if key != rows[0].city_key:
            yield raw_city, rows[0].city_key, key, rows[0].city_distance, distance, len(
                rows
            )


def queue_ambiguous_matches(data):
    for raw_city, rows in data.by_typed_city.items():
        if matches := data.city_scan.top(spelling_vector(raw_city), 2):
            margin = (
                round(matches[1][1] - matches[0][1], 9) if len(matches) > 1 else None
            )
            if matches[0][1] > 0.8 or (margin is not None and margin < 0.1):
                reason = "far" if matches[0][1] > 0.8 else "ambiguous"
                yield raw_city, *matches[0], margin, reason, len(rows), rows[0].row_idx


def sample_matches_for_review(data):
    thresholds = {"exact": 0, "near": 0.4, "middle": 0.8, "far": math.inf}
    unreviewed = [
        rows[0]
        for rows in data.by_typed_city.values()
        if rows[0].city_key is not None
        and not any(row.row_idx in data.reviews for row in rows)
    ]
    bands = group_by(
        unreviewed,
        lambda r: next(b for b in thresholds if r.city_distance <= thresholds[b]),
    )
    for band, rows in bands.items():
        for row in sorted(rows, key=lambda r: hashlib.md5(r.cidade.encode()).digest())[
            :50
        ]:
            yield row.cidade, band, row.city_key, row.city_distance, len(rows)


def summarize_city_spelling_variants(data):
    for key, rows in data.by_city_key.items():
        variant_counts = Counter(_select_columns(rows, "cidade"))
        distances = _select_columns(rows, "city_distance")
        name = data.cities[key]
        top_variant = variant_counts.most_common(1)[0][0]
        yield key, name, len(rows), len(variant_counts), variant_counts[
            name
        ], top_variant, fmean(distances), max(distances)


def audit_cross_city_matches(data):
    for key, rows in group_by(data.normalized, attrgetter("city_key")).items():
        if key is not None:
            listed_names = set(data.listed(key).items)
            listed_keys = set(map(fold, listed_names))
            estimates = [
                fold(r.bairro_estimado) for r in rows if r.bairro_estimado is not None
            ]
            n_cross_city = sum(estimate not in listed_keys for estimate in estimates)
            yield key, len(listed_names), len(estimates), n_cross_city, _safe_divide(
                n_cross_city, len(estimates)
            )


def compute_advertiser_match_quality(data):
    raw_counts = Counter(_select_columns(data.table("listings"), "id_anunciante"))
    valid_by_advertiser = group_by(data.kept, attrgetter("id_anunciante"))
    for advertiser_id, name in _select_columns(
        data.table("advertisers"), "advertiser_id nome"
    ):
        rows = valid_by_advertiser.get(advertiser_id, [])
        distances = [row.city_distance for row in rows if row.city_key is not None]
        counts = (
            raw_counts[advertiser_id],
            len(rows),
            sum(row.bairro is None for row in rows),
        )
        quality_counts = distances.count(0), sum(
            distance > 0.8 for distance in distances
        )
        yield advertiser_id, name, *counts, *quality_counts, _safe_divide(
            sum(distances), len(distances)
        )


def find_duplicate_listings(data):
    get_dedup_key = attrgetter(
        *_ESTIMATE_COLUMNS.split(), "id_modalidade", "tipo", "area_m2", "preco"
    )
    for key, rows in group_by(
        (r for r in data.normalized if r.id is not None), get_dedup_key
    ).items():
        ids, raw_places = set(_select_columns(rows, "id")), set(
            _select_columns(rows, "cidade bairro")
        )
        if None not in key and min(key[-2:]) > 0 and len(ids) > 1:
            yield from (
                (r.row_idx, r.id, rows[0].row_idx, len(ids), len(raw_places))
                for r in rows
            )


def summarize_market_by_place(data):
    active = [
        row for row, _ in get_current_versions(data.normalized) if row.status == "Ativo"
    ]
    for get_rollup_key in (
        lambda r: (
            "neighbourhood",
            r.id_modalidade,
            r.cidade_estimada,
            r.bairro_estimado,
        ),
        lambda r: ("city", r.id_modalidade, r.cidade_estimada, None),
        lambda r: ("all", r.id_modalidade, None, None),
    ):
        for key, rows in group_by(active, get_rollup_key).items():
            pairs = _select_columns(rows, "preco area_m2")
            prices_per_m2 = [
                p / a for p, a in pairs if all(0 < (x or 0) < math.inf for x in (p, a))
            ]
            yield *key, len(rows), len(prices_per_m2), (
                median(prices_per_m2) if prices_per_m2 else None
            )


def _iter_labeled_examples(data):
    for row in data.normalized:
        if review := data.reviews.get(row.row_idx):
            for field, match, label, distance in [
                ("cidade", row.city_key, review.city_name, row.city_distance),
                (
                    "bairro",
                    row.bairro_estimado,
                    review.neighbourhood_name,
                    row.distance,
                ),
            ]:
                if match is not None:
                    is_correct = spelling(match) == spelling(label)
                    yield field, month(row.delivered_at), distance, is_correct


def compute_match_accuracy(data):
    for key, examples in group_by(
        _iter_labeled_examples(data), lambda example: example[:2]
    ).items():
        n_correct = sum(example[3] for example in examples)
        yield *key, len(examples), n_correct, n_correct / len(examples)


def tune_distance_threshold(data):
    for field in ("cidade", "bairro"):
        examples = [
            example[2:]
            for example in _iter_labeled_examples(data)
            if example[0] == field
        ]
        total_correct = sum(is_correct for _, is_correct in examples)
        for threshold_tenths in range(21):
            accepted = [
                is_correct
                for distance, is_correct in examples
                if distance <= threshold_tenths / 10
            ]
            n_accepted = len(accepted)
            n_correct = sum(accepted)
            yield field, threshold_tenths, n_accepted, n_correct, _safe_divide(
                n_correct, n_accepted
            ), _safe_divide(n_correct, total_correct)


def learn_place_aliases(data):
    votes = []
    for row in data.kept:
        if review := data.reviews.get(row.row_idx):
            votes.append(("cidade", spelling(row.cidade), spelling(review.city_name)))
            votes.append(
                ("bairro", spelling(row.bairro), spelling(review.neighbourhood_name))
            )
    for (field, alias), alias_votes in group_by(votes, lambda vote: vote[:2]).items():
        target, count = Counter(vote[2] for vote in alias_votes).most_common(1)[0]
        if alias and target not in (None, alias) and count > len(alias_votes) / 2:
            yield field, alias, target, count, len(alias_votes)


def stream_normalize_listings(data):
    return normalize_listings(data)


def stream_directory_harvest(data):
    return data.harvest


def stream_listing_files(data):
    rows = data.with_cities(data.file_listings, data.cities)
    return _select_columns(rows, "file_id pos id cidade city_key")


def stream_daily_city_counts(data):
    timestamped_rows = (row for row in data.kept if row.atualizado_em)
    for key, rows in group_by(
        timestamped_rows, lambda r: (r.atualizado_em.date(), r.city_key)
    ).items():
        n_late = sum(
            row.delivered_at - row.atualizado_em > timedelta(hours=168) for row in rows
        )
        yield *key, len(rows) - n_late, n_late


def stream_unknown_spellings(data):
    for text, rows in group_by(data.kept, lambda row: spelling(row.cidade)).items():
        if text not in data.cities:
            yield text, len(rows), rows[0].row_idx, rows[0].cidade, rows[0].city_key


def stream_active_listings(data):
    current = (row for row, _ in get_current_versions(data.kept))
    for key, rows in group_by(current, attrgetter("city_key")).items():
        yield key, len(rows), _select_columns(rows, "status").count("Ativo")


def apply_match_reviews(data):
    for row in data.normalized:
        estimates = row.cidade_estimada, row.bairro_estimado
        review = data.reviews.get(row.row_idx)
        review_fields = review and (
            review.review_id,
            review.city_name,
            review.neighbourhood_name,
        )
        yield row.row_idx, *estimates, *(review_fields or (None, *estimates))


def partition_directory_pages(data):
    def get_partition_key(fetch):
        if not (match := PAGE_URL.fullmatch(fetch.url)):
            return None, None
        return match[1], int(hashlib.md5(match[2].encode()).hexdigest()[:4], 16) % 8

    for partition_key, fetches in group_by(
        data.table("directory_pages"), get_partition_key
    ).items():
        html_bytes = sum(len((fetch.html or "").encode()) for fetch in fetches)
        yield *partition_key, len(fetches), len(
            {fetch.url for fetch in fetches}
        ), html_bytes
