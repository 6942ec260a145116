"""A small test dataset consisting mostly of edge cases.

All listings, companies, pages and malformed text are synthetic.
"""

import json
import math
import random
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.plain.text import EMBEDDING_DIM

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us"),
    "floats": pa.list_(pa.float32()),
}
SCHEMAS = {
    "listings": "row_idx bigint, delivered_at timestamp, id bigint, id_modalidade bigint, "
    "status bigint, cidade string, bairro string, uf string, id_anunciante bigint, tipo string, "
    "preco double, area_m2 double, descricao string, atualizado_em timestamp, obs string, "
    "legado string, video string",
    "listing_files": "file_id bigint, layout string, delivered_at timestamp, body string",
    "advertisers": "advertiser_id bigint, nome string, municipio string, localidade string",
    "municipality_payloads": "payload_id bigint, fetched_at timestamp, body string",
    "directory_pages": "fetch_id bigint, url string, fetched_at timestamp, http_status int, "
    "html string",
    "dictionary_files": "file_id bigint, kind string, saved_at timestamp, body string",
    "city_vectors": "entry_id bigint, city_key string, embedding floats",
    "name_vectors": "vector_id bigint, raw_name string, embedding floats",
    "embeddings": "vec_id bigint, embedding floats, label int",
    "model_pieces": "piece string, weights floats",
    "match_reviews": "review_id bigint, row_idx bigint, reviewed_at timestamp, city_name string, "
    "neighbourhood_name string",
}

START = datetime(2024, 1, 1)
RAW_CITY_NAMES = [
    "BELO HORIZONTE",
    " belo horizonte ",
    "Belo Horizonte\t\xa0\x1f",
    "Belo Horizont",
    "Bleo Horizonte",
    "BH",
    "sao joao del rei",
    "São João del Rey",
    "S. João del-Rei/MG",
    "pingo-d’água",
    "Pingo d'Agua",
    "Ipirá",
    "İPİRA",
    "Uberlândia",
    "UberlÃ¢ndia",
    "Ouro Fino",
    "Vila™",
    "It",
    "Savassi",
    "Savassí ",
    "   ",
    "城市",
    "ΟΔΟΣ",
    "90401000",
    "Straße ½ ﬁ",
    "texto colado sobre Uberlândia, " * 90,
    "",
    None,
]
RAW_NEIGHBOURHOOD_NAMES = [
    "Centro",
    "CENTRO",
    "Centrro",
    "sao bento",
    "SAVASSI",
    "Fabricas",
    "Tibery",
    "Eldorado",
    "Belo Horizonte",
    "Jardim das Flores I",
    "Parque™",
    " ",
    "🏠",
    '"Centro", 2\r\n',
    "",
    None,
]
DESCRIPTIONS = [
    'Casa; "ampla", c:\\temp\\',
    " duas\nlinhas \r\n",
    "só\rretorno",
    '"',
    '""',
    "#nulo\x00",
    "null",
    "\ufeff=A1",
    "",
    None,
]


def write_tables(data_dir, **overrides):
    """Write all tables to `data_dir`. Keyword arguments override a table's rows by name."""
    for name, rows in (_build_tables() | overrides).items():
        write_table(f"{data_dir}/{name}.parquet", name, rows)
    return str(data_dir)


def write_table(path, name, rows):
    """Write rows with the schema of table `name`, deliberately shuffled out of key order."""
    fields = (column.split() for column in SCHEMAS[name].split(", "))
    schema = pa.schema((column, _TYPES[data_type]) for column, data_type in fields)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    random.Random(0).shuffle(records)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def get_table_rows(name):
    """Return the rows of the given test table."""
    return _build_tables()[name]


def build_page_html(*names):
    """Build a directory page with one card per name. None produces a card without a name."""
    card_contents = (
        "" if name is None else f"<strong>{name}</strong>" for name in names
    )
    return (
        "".join(f'<div class="card-header">{html}</div>' for html in card_contents)
        or "<p>nada"
    )


def url(slug, page_number, state="mg"):
    return f"https://directory.example/{state}/{slug}/bairros/{page_number}/"


def _build_tables():
    rng = np.random.default_rng(1)
    city_vectors = _vectors(rng, 60, EMBEDDING_DIM)
    noisy_vectors = [
        (v + rng.normal(0, 0.02, EMBEDDING_DIM)).tolist() for v in city_vectors[:50]
    ]
    keys = [
        "belo horizonte",
        "ipira",
        "ipira",
        "ita",
        *(f"antiga {n}" for n in range(58)),
    ]
    keys += ["uberlandia"] * len(city_vectors)
    exports = enumerate(_build_exports(), start=-2)
    return {
        "listings": _build_listings(),
        "listing_files": [
            (3 * n, layout, START, body) for n, (layout, body) in exports
        ],
        "advertisers": [
            (1, "Lar Feliz", "sao joao del rei", "fabricas"),
            (2, "", "Belo Horizont", ""),
            (3, None, "", "Centro"),
            (5, "Sem Anúncios", "???", None),
        ],
        "municipality_payloads": _build_payloads(),
        "directory_pages": _build_fetches(),
        "dictionary_files": _build_dictionary_files(),
        "city_vectors": [
            (2 * n, key, v) for n, (key, v) in enumerate(zip(keys, city_vectors))
        ],
        "name_vectors": [
            (n, RAW_CITY_NAMES[n % 16] if n % 3 else "nome", v)
            for n, v in enumerate(
                noisy_vectors + [city_vectors[1]] * 30 + city_vectors[58:]
            )
        ],
        "embeddings": [
            (n, v, 0) for n, v in enumerate(_vectors(rng, 30, 64) + [[0.5] * 64] * 15)
        ],
        "model_pieces": _pieces(rng),
        "match_reviews": _build_reviews(),
    }


def _build_listings():
    choice, rows = random.Random(2).choice, []
    for n in range(240):
        delivered_at = START + timedelta(hours=(n * 37) % 1500)
        age_hours = choice([None, 0, 5, 168, 169, -20, 900])
        rows.append(
            (
                2 * n + 1,
                delivered_at,
                choice([0, 1, 14, 15, None, None, *[77] * 12, *range(20, 60)]),
                choice([1, 1, 1, 2, 3, 9, None]),
                choice([1, 1, 1, 2, -3, None]),
                "Belo Horizonte" if n % 3 == 2 else choice(RAW_CITY_NAMES),
                choice(RAW_NEIGHBOURHOOD_NAMES),
                choice(["MG", " mg ", "SC", "ba", "MG\t", "XX", "", None]),
                choice([1, 1, 2, 3, 99, None]),
                choice(["Casa", "Casa", "Casa", "", None]),
                choice([1e5, 1e5, 1e5, 250.5, 0.0, -1.0, math.nan, math.inf, None]),
                choice([50.0, 50.0, 50.0, 80.0, 0.0, math.nan, None]),
                choice(DESCRIPTIONS),
                (
                    None
                    if age_hours is None
                    else delivered_at - timedelta(hours=age_hours)
                ),
                choice(["", None]),
            )
        )
    null_fields = (None,) * 13
    shared_fields = ("MG", 1, "Sala", 9e4, 30.0, None, None, None)
    rows += [
        (1000, START, *null_fields),
        (1001, START, *null_fields[:8], math.nan, *null_fields[9:]),
        (1002, START, *null_fields[:12], ""),
        (1003, START, 90, 1, 1, "Savassí ", "belo horizonte", *shared_fields),
        (1004, START, 91, 1, 1, "Ipirá", "Centro", *shared_fields),
        (1005, START, 92, 1, 1, "IPIRA", "Centrro", *shared_fields),
        (1006, START, 92, 1, 1, "IPIRA", "Centrro", *shared_fields),
        (-7, START, 93, 1, 1, None, "fábricas ", *shared_fields),
    ]
    return [(*row, "x" if row[2] == 0 else None, None) for row in rows]


def _build_payloads():
    def make_city(code, name, uf="MG"):
        return {"id": code, "nome": name, "UF": uf and {"sigla": uf}}

    first_snapshot = [
        make_city(1, "Belo Horizonte"),
        make_city(2, "São João del Rei"),
        None,
        make_city(3, "Pingo-d'Água"),
        {"id": 4},
        '{"nome": "Texto"}',
        make_city(5, "Ipirá", "BA"),
        make_city(6, "Uberlandia"),
        make_city(7, "Ipira", "SC"),
        make_city(8, "Extinta"),
        make_city(2**63, "Itá", None),
        {"id": "9", "nome": "Ouro Fino ", "UF": "MG", "NOME": "x"},
        {"id": 10, "nome": 10},
    ]
    second_snapshot = [
        make_city(1, "Belo Horizonte"),
        make_city(2, "São João Novo"),
        make_city(2, "São João del Rei"),
        make_city(3, "Pingo d'Água"),
        make_city(5, "Ipirá", None),
        make_city(6, "Uberlândia"),
        make_city(7, "Ipira", "SC"),
        make_city(11, "Vila™"),
        make_city(12.0, "Itá"),
    ]
    bodies = [
        json.dumps(first_snapshot),
        '{"erro": "indisponível"}',
        None,
        json.dumps(second_snapshot, ensure_ascii=False).replace(
            '"id": 11', '"id": 0, "id": 11'
        ),
        json.dumps(first_snapshot)[:90],
        json.dumps([make_city(13, "Sobra")]) + " x",
        "[]",
    ]
    return [(10 + n, START - timedelta(days=n), body) for n, body in enumerate(bodies)]


def _build_fetches():
    edge_case_html = (
        "<!-- <div class=card-header><strong>Comentário</strong></div> -->"
        "<script>'<div class=card-header><strong>Script</strong></div>'</script>"
        '<div class="Card-Header"><strong>Classe</strong></div>'
        "<DIV title='a > b' CLASS='big card-header'><STRONG>&nbsp;São <em>Bento</em>\n</DIV>"
    )
    fetches = [
        (
            url("belo-horizonte", 1),
            5,
            200,
            build_page_html("Savassi", "Centro", "CENTRO", "Centro"),
        ),
        (url("belo-horizonte", 1), 1, 200, build_page_html("Antigo", "Centro")),
        (url("belo-horizonte", 2), 1, 200, edge_case_html),
        (url("belo-horizonte", 3), 1, 200, build_page_html(None)),
        (
            url("belo-horizonte", 4),
            1,
            500,
            build_page_html("Jardim das Flores", "", "Jardim das Flores II"),
        ),
        (url("belo-horizonte", 5), 1, 200, build_page_html("Retirado")),
        (url("belo-horizonte", 5), 1, 404, build_page_html()),
        (url("belo-horizonte", 6), 1, 200, build_page_html("Fantasma")),
        (url("belo-horizonte", 10**20), 1, 200, build_page_html("Longe")),
        (
            url("sao-joao-del-rei", 1),
            2,
            200,
            build_page_html("Centro", "F&aacute;bricas", "Parque™"),
        ),
        (url("sao-joao-del-rei", 2), 2, None, None),
        (
            url("pingo-d'agua", 1),
            2,
            200,
            build_page_html("Centro ") + "<div class=card-header><strong>Corte",
        ),
        (url("uberlandia", 2), 2, 200, build_page_html("Tibery")),
        (url("uberlandia", "01"), 2, 200, build_page_html("Zero")),
        (url("uberlandia", 0), 2, 200, build_page_html("Zero")),
        (url("uberlandia", 1) + "\n", 2, 200, build_page_html("Quebra")),
        (url("uberlandia", 1) + "?ordem=cep", 2, 200, build_page_html("Consulta")),
        (url("ipira", 1), 2, 503, ""),
        (url("ipira", 1, "sc"), 2, 200, build_page_html("centro", "Savassi")),
        (url("contagem", 1), 3, 200, build_page_html("Eldorado", "")),
        (
            url("contagem", 2),
            3,
            200,
            build_page_html(f"Vila &#{'9' * 5000};", f"&#{'0' * 5000}65;lto"),
        ),
    ]
    rows = [
        (n, page_url, START + timedelta(days=day), status, html)
        for n, (page_url, day, status, html) in enumerate(fetches)
    ]
    return rows + [rows[0]] * 9


def _build_exports():
    valid_record = {
        "id": 20,
        "id_modalidade": 2.0,
        "status": "1",
        "cidade": "Belo Horizont",
        "preco": 7,
    }
    records = [
        valid_record
        | {"bairro": "savassi", "extra": {"a": [1]}, "lista": [], "ok": True},
        None,
        json.dumps(valid_record),
        {
            "id": 2**63,
            "id_modalidade": 1.5,
            "status": True,
            "cidade": 10**20,
            "bairro": 2.0,
        },
        {
            "id": "007",
            "id_modalidade": " 1",
            "status": "-1",
            "cidade": 12,
            "preco": "9",
        },
        {
            "id": -5,
            "ID": 6,
            "status": 1e22,
            "cidade": "",
            "bairro": ["Centro"],
            "preco": -1e-7,
        },
        {"id": 14, "cidade": "Ipira", "preco": None},
        {},
    ]
    columns = {
        "id": {"10": 30, "2": "31", "0": None},
        "cidade": {
            "2": "Uberlândia",
            "10": "são joão del rei",
            "01": "x",
            "-1": "x",
            "a": "x",
        },
        "outra": {"7": 1, "9" * 19: 1},
    }
    csv = (
        'texto;"municipio";codigo;valor;localidade;situacao\r\n\r\n'
        '"a;b\n""c""";Belo Horizonte;40.0;-1.50;" Centro";1\r\n'
        "curta;41\n"
        'c:\\;Ipi"ra;-4;1e3;"";99999999999999999999\n'
        "x;;;;;;\n"
        ';"Uberlândia";"42";"7";Tibery;1.5'
    )
    field_overrides = [
        {
            "tipo": "Casa",
            "detalhes": {"quartos": 3.0},
            "comodidades": ["b", "a"],
            "destaque": True,
        },
        {
            "tipo": 7,
            "detalhes": {"quartos": "3"},
            "comodidades": ["a", 1],
            "destaque": "true",
        },
        {"tipo": "", "detalhes": {"quartos": 2.5}, "comodidades": [], "descricao": ""},
        {
            "detalhes": [2],
            "comodidades": "a",
            "cidade": None,
            "em.branco": "",
            "nada": None,
        },
        {"id": 15, "so_teste": 1},
    ]
    line = json.dumps(valid_record)
    digit_strings = ("7" * 39, "0" * 20)
    return [
        ("records", json.dumps(records)),
        ("records", json.dumps(records)),
        (
            "records",
            ' [{"cidade": "x", "cidade": "Ipirá", "id": 1e2, "n": {"a": 1, "a": 2}}]\n',
        ),
        (
            "records",
            '[{"id": 9007199254740993e0, "cidade": %s, "bairro": 1%s.0}]'
            % digit_strings,
        ),
        ("records", json.dumps([valid_record | fields for fields in field_overrides])),
        ("records", f"[{line}] resto"),
        ("records", f"[{line}]]"),
        ("records", f"[{line}], []"),
        ("records", f"[{line}"),
        ("records", "[{'cidade': 'aspas'}]"),
        ("records", '[{"cidade": "x", "preco": NaN}]'),
        ("records", line),
        ("records", "[]"),
        ("records", ""),
        ("records", ""),
        ("records", None),
        ("columns", json.dumps(columns)),
        ("columns", json.dumps(columns | {"bairro": ["Centro"]})),
        ("columns", json.dumps(columns | {"bairro": None})),
        ("columns", '{"id": {"0": 5}}'),
        ("columns", "{}"),
        (
            "lines",
            f"{line}\r\n\n \n[1]\n{line} x\n{line}\r{line}\n{line[:9]}\n{{}}\n{line}",
        ),
        ("lines", None),
        ("csv", csv),
        ("csv", "<html>Sessão expirada</html>"),
        ("csv", ""),
        ("csv", None),
        ("../xml", json.dumps(records)),
    ]


def _build_dictionary_files():
    alias_chain = {f"nome {n}": f"Nome {n + 1}" for n in range(9)} | {
        "nome 9": "Uberlândia"
    }
    alias_cycle = {"ida": "Volta", "volta": "IDA", "entrada": "Ida"}
    bodies = [
        (
            "cidades",
            2,
            '{"bh": "x", "n": 1, "BH": "B", "bh": "Belo Horizonte", "s\\u00e3o": ""}',
        ),
        (
            "cidades",
            1,
            '{"bh": "Perdedor", "ipira": "Ipirá (BA)", "it": "Itá", "it": null}',
        ),
        ("cidades", 2, json.dumps(alias_chain | alias_cycle)),
        ("bairros", 0, '{"Tibery": "Uberlandia", "Centro": "Ipira", "lista": ["a"]}'),
        ("Bairros", 0, '{"Eldorado": "Contagem"}'),
        ("bairros", 0, '{"a": "b"} resto'),
        ("bairros", 0, '["a"]'),
        ("bairros", 0, '{"a": "b"'),
        ("cidades", 0, None),
    ]
    return [
        (n, kind, START + timedelta(day), body)
        for n, (kind, day, body) in enumerate(bodies)
    ]


def _vectors(rng, count, dim):
    """Return `count` unit vectors followed by duplicate, scaled, zero and invalid vectors."""
    matrix = rng.normal(size=(count, dim))
    valid = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).tolist()
    invalid = [
        [value, *valid[0][1:]] for value in (None, math.nan, math.inf, -math.inf)
    ]
    scaled = [[x * factor for x in valid[2]] for factor in (4, 0)]
    return [
        *valid,
        valid[1],
        *scaled,
        *invalid,
        None,
        [],
        valid[0][1:],
        [*valid[0], 0.0],
    ]


def _pieces(rng):
    tokens = [
        *"abcdefghijlmnoprsuv019",
        "be",
        "belo",
        "belo h",
        "hori",
        "horizonte",
        "cen",
        "",
        "Z",
    ]
    weights = {token: rng.normal(size=EMBEDDING_DIM).tolist() for token in tokens}
    weights |= {
        "t": [-x for x in weights["i"]],
        "centro": [1.0],
        "sao": [math.nan] * EMBEDDING_DIM,
    }
    return list(weights.items())


def _build_reviews():
    choice = random.Random(3).choice
    rows = [
        (
            n,
            choice([5, 5, 4000, *range(1, 480, 2)]),
            START + timedelta(days=choice(range(3))),
            choice(
                [
                    "Belo Horizonte",
                    "Belo Horizonte",
                    "Uberlândia",
                    "Ouro Fino",
                    "Outra",
                    None,
                ]
            ),
            choice(["Centro", "Centro", " centro", "São Bento", "", None]),
        )
        for n in range(150)
    ]
    return rows + rows[:5]
