"""In-memory tables loaded from a data directory, with reference pipeline stages."""

import re
from collections import defaultdict
from datetime import datetime
from functools import cache, cached_property
from itertools import count
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.plain import files
from tests.plain.text import BruteForceIndex, fold, slug, transliterate

PAGE_URL = re.compile(
    r"https://directory\.example/([^/]+)/([^/]+)/bairros/([1-9][0-9]*)/"
)
LABELS = {
    "id_modalidade": {1: "Venda", 2: "Aluguel", 3: "Temporada"},
    "status": {1: "Ativo", 2: "Inativo"},
}


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def is_missing(value):
    return value is None or value != value


def is_test_record(row):
    return getattr(row, "id", None) in (0, 1, 14, 15)


def month(timestamp):
    return timestamp.date().replace(day=1)


def clean_listings(raw_rows):
    rows = []
    for row in raw_rows:
        if row.cidade and not is_test_record(row):
            fields = {
                k: None if is_missing(v) or v == "" else v for k, v in vars(row).items()
            }
            for column, labels in LABELS.items():
                if fields.get(column) is not None:
                    fields[column] = labels.get(fields[column], str(fields[column]))
            rows.append(SimpleNamespace(**fields))
    return rows


def get_current_versions(rows):
    """Return the latest row and the version count for each non-null listing ID."""
    return [
        (
            max(versions, key=lambda r: (r.atualizado_em or datetime.min, r.row_idx)),
            len(versions),
        )
        for listing_id, versions in group_by(rows, lambda r: r.id).items()
        if listing_id is not None
    ]


class Dataset:
    def __init__(self, folder):
        self.folder = str(folder)

    @cache
    def table(self, name):
        """Return a table's rows sorted by its first column."""
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        return [
            SimpleNamespace(**row)
            for row in table.sort_by(table.column_names[0]).to_pylist()
        ]

    def column_names(self, name):
        return pq.ParquetDataset(f"{self.folder}/{name}.parquet").schema.names

    @cached_property
    def gazetteer(self):
        rows = []
        for payload in self.table("municipality_payloads"):
            for pos, item in enumerate(files.load_json(payload.body, list) or []):
                if isinstance(item, dict) and isinstance(item.get("nome"), str):
                    code = (
                        files.parse_whole_number(item["id"])
                        if type(item.get("id")) is int
                        else None
                    )
                    uf = (
                        item["UF"].get("sigla")
                        if isinstance(item.get("UF"), dict)
                        else None
                    )
                    uf = uf if isinstance(uf, str) else None
                    fields = {"pos": pos, "code": code, "nome": item["nome"], "uf": uf}
                    rows.append(
                        SimpleNamespace(payload_id=payload.payload_id, **fields)
                    )
        return rows

    @cached_property
    def cities(self):
        return {fold(row.nome): row.nome for row in self.gazetteer}

    @cached_property
    def city_scan(self):
        return BruteForceIndex(self.cities)

    @cached_property
    def fetches(self):
        unique_fetches = {
            fetch.fetch_id: fetch for fetch in self.table("directory_pages")
        }.values()
        return [
            SimpleNamespace(**vars(f), items=files.page_items(f.html))
            for f in unique_fetches
        ]

    @cached_property
    def latest_fetches(self):
        return {
            f.url: f
            for f in sorted(self.fetches, key=lambda f: (f.fetched_at, f.fetch_id))
        }

    def pages_taken(self, state, city_slug):
        pages = []
        for page in count(1):
            url = f"https://directory.example/{state}/{city_slug}/bairros/{page}/"
            if not (PAGE_URL.fullmatch(url) and url in self.latest_fetches):
                return pages
            if not self.latest_fetches[url].items:
                return pages
            pages.append(self.latest_fetches[url].items)

    @cached_property
    def harvest(self):
        matches = filter(None, map(PAGE_URL.fullmatch, self.latest_fetches))
        return [
            (*state_and_slug, page, pos, name)
            for state_and_slug in {match.group(1, 2) for match in matches}
            for page, items in enumerate(self.pages_taken(*state_and_slug), start=1)
            for pos, name in enumerate(items)
            if name is not None
        ]

    @cache
    def listed(self, city_key):
        pages = [] if city_key is None else self.pages_taken("mg", slug(city_key))
        return BruteForceIndex(
            name for items in pages for name in items if name is not None
        )

    def with_cities(self, raw_rows, cities):
        match = cache(BruteForceIndex(cities).match)
        rows = clean_listings(raw_rows)
        for row in rows:
            row.city_key, row.city_distance = match(row.cidade)
            lookup_key = (
                None
                if row.city_key is None
                else transliterate(row.city_key).lower().rstrip()
            )
            row.cidade_estimada = cities.get(lookup_key, lookup_key)
        return rows

    def neighbourhoods_of(self, rows):
        city_keys = dict.fromkeys(row.city_key for row in rows)
        return {
            name: key.title() for key in city_keys for name in self.listed(key).items
        }

    def with_neighbourhoods(self, rows, names):
        match = cache(BruteForceIndex(names).match)
        match_fields = (
            dict(zip(["bairro_estimado", "distance"], match(row.bairro)))
            for row in rows
        )
        return [
            SimpleNamespace(**vars(row), **fields)
            for row, fields in zip(rows, match_fields)
        ]

    def normalize(self, raw_rows):
        rows = self.with_cities(raw_rows, self.cities)
        return self.with_neighbourhoods(rows, self.neighbourhoods_of(rows))

    @cached_property
    def kept(self):
        """The cleaned listings with their city matches."""
        return self.with_cities(self.table("listings"), self.cities)

    @cached_property
    def by_typed_city(self):
        return group_by(self.kept, lambda row: row.cidade)

    @cached_property
    def by_city_key(self):
        return group_by(
            (r for r in self.kept if r.city_key is not None), lambda r: r.city_key
        )

    @cached_property
    def neighbourhoods(self):
        return self.neighbourhoods_of(self.kept)

    @cached_property
    def normalized(self):
        return self.with_neighbourhoods(self.kept, self.neighbourhoods)

    @cached_property
    def reviews(self):
        """The latest review of each reviewed listing."""
        sorted_reviews = sorted(
            self.table("match_reviews"), key=lambda r: (r.reviewed_at, r.review_id)
        )
        return {review.row_idx: review for review in sorted_reviews}

    @cached_property
    def edits(self):
        sorted_files = sorted(
            self.table("dictionary_files"), key=lambda f: (f.saved_at, f.file_id)
        )
        return [
            (file.file_id, key, file.kind, value, pos)
            for file in sorted_files
            for pos, (key, value) in enumerate(
                (files.load_json(file.body, dict) or {}).items()
            )
            if isinstance(value, str)
        ]

    def edits_of(self, target_kind):
        return {
            key: value for _, key, kind, value, _ in self.edits if kind == target_kind
        }

    def file_records(self, *layouts):
        return [
            (file.file_id, *record)
            for file in self.table("listing_files")
            if file.layout in layouts or not layouts
            for record in files.records(file.layout, file.body)
        ]

    @cached_property
    def file_listings(self):
        columns = ["file_id", "pos", *files.CODE_FIELDS, "cidade", "bairro", "preco"]
        return [
            SimpleNamespace(row_idx=row_idx, **dict(zip(columns, record)))
            for row_idx, record in enumerate(self.file_records())
        ]
