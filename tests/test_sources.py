"""Tests for source readers and exports. The malformed files are synthetic."""

import csv
import json
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit, repeat

from placewise.cli import main
from placewise.functions import json_values
from placewise.sources.dictionary_files import (
    extract_dictionary_entries,
    load_entries,
    read_dictionary_folder,
)
from placewise.sources.further_fields import discover_fields, expand_fields
from placewise.sources.gazetteer import load_municipalities, parse_municipalities
from placewise.sources.listing_files import (
    ExportSchema,
    get_valid_records,
    load_records,
    parse_files,
    read_export_folder,
)
from placewise.sources.listings import read_listings
from placewise.storage.export import read_csv, write_csv, write_dictionary_json
from placewise.storage.scratch import materialize_to_table
from placewise.storage.store import Store
from tests.comparison import assert_same_rows
from tests.helpers import (
    get_file_mtimes,
    get_physical_plan,
    stored_plans,
    table,
    write_files,
)
from tests.odd_tables import DESCRIPTIONS
from tests.plain import files as plain

FILE_SCHEMA = "file_id bigint, layout string, body string"


def assert_matches_python_parser(spark, files):
    rows = [(file_id, *file) for file_id, file in enumerate(files)]
    expected = [
        (file_id, *row) for file_id, *file in rows for row in plain.records(*file)
    ]
    assert len(expected) > 100
    parsed = parse_files(table(spark, rows, FILE_SCHEMA).repartition(4))
    assert_same_rows(get_valid_records(parsed).collect(), expected)


def test_random_csv_parsing_matches_csv_module(spark):
    tokens = [";", ";", '"', '""', "\n", "\r\n", "a", "é ", "7", ".0", "-", "\\"]
    choose = random.Random(0).choices
    headers = ["municipio;codigo\n", '"valor";localidade\r\n'] * 750
    assert_matches_python_parser(
        spark, [("csv", h + "".join(choose(tokens, k=9))) for h in headers]
    )


def test_malformed_json_parsing_matches_json_module(spark):
    record = {"id": 20, "status": "1", "cidade": "Ipirá", "preco": 1.5}
    bodies = {
        "records": json.dumps([record, None, record]),
        "lines": f"{json.dumps(record)}\n{json.dumps(record)}",
        "columns": json.dumps(
            {name: {"0": value, "12": value} for name, value in record.items()}
        ),
    }
    rng, files = random.Random(0), []
    for layout, body in [*bodies.items()] * 400:
        start = rng.randrange(len(body) + 1)
        random_char = rng.choice('[]{},:"0e-. ')
        end = start + rng.randrange(2)
        files.append((layout, body[:start] + random_char + body[end:]))
    assert_matches_python_parser(spark, files)


def test_reads_export_folder_and_quarantines_invalid_input(spark, tmp_path):
    contents = {
        "records/1.json": '[{"id": 7, "cidade": "Ipirá"}, 3]',
        "records/2.json": "[{",
        "records/3.json": "",
        "records/4.json": '[{"cidade": "Ipirá"}]'.encode("latin-1"),
        "lines/5.jsonl": 'fim\r\n\n{"id": 8}',
        "csv/6.csv": "codigo;valor\n1\n9;2.5\n",
        "xml/7.xml": "<a/>",
    }
    files = read_export_folder(spark, write_files(tmp_path / "in box", contents))
    assert sorted(load_records(files, f"{tmp_path}/quarantine").collect()) == [
        (1, 0, 7, None, None, "Ipirá", None, None),
        (5, 2, 8, None, None, None, None, None),
        (6, 1, 9, None, None, None, None, 2.5),
    ]
    assert sorted(spark.read.parquet(f"{tmp_path}/quarantine").collect()) == [
        (1, 1, "bad_record", None),
        (2, None, "unreadable_file", "[{"),
        (3, None, "unreadable_file", ""),
        (4, None, "unreadable_file", None),
        (5, 0, "bad_record", "fim"),
        (6, 0, "bad_record", "1"),
        (7, None, "unknown_layout", "<a/>"),
    ]


def test_fields_and_csv_headers_are_configurable(spark):
    schema = ExportSchema({"city": "string", "rooms": "bigint"}, {"city": "Town"}, ",")
    files = table(spark, [(1, "csv", 'rooms,Town\n3,"a,b"\n4,c\rd')], FILE_SCHEMA)
    assert get_valid_records(parse_files(files, schema=schema)).collect() == [
        (1, 0, "a,b", 3),
        (1, 1, "c\rd", 4),
    ]


def test_long_fields_are_not_truncated(spark):
    text = 'a""\n' * 100_000
    files = table(spark, [(1, "csv", f'municipio\n"{text}"')], FILE_SCHEMA)
    assert get_valid_records(parse_files(files)).first().cidade == text.replace(
        '""', '"'
    )


def test_parsing_scans_once_and_sends_only_rejected_json_to_python(
    spark, odd, monkeypatch
):
    plan = get_physical_plan(
        parse_files(spark.read.parquet(f"{odd.folder}/listing_files.parquet"))
    )
    assert plan.count("ReadSchema") == 1 and "Exchange" not in plan
    assert plan.count(") ArrowEvalPython") == 1 and plan.count("parseJson") == 3

    fallback_count = spark.sparkContext.accumulator(0)
    original_parse = json_values.parse_documents
    monkeypatch.setattr(
        json_values,
        "parse_documents",
        lambda texts, shape: fallback_count.add(len(texts.drop_null()))
        or original_parse(texts, shape),
    )
    files = [
        (1, "records", "[{}]"),
        (2, "lines", "{}\n{\n{}"),
        (3, "columns", '{"a": {"0": 1}}'),
    ]
    assert (
        len(parse_files(table(spark, files, FILE_SCHEMA)).collect()) == 5
        and fallback_count.value == 1
    )


@pytest.mark.parametrize(
    "field",
    [
        pytest.param('"x": ' + "7" * 5001, id="long number"),
        pytest.param(
            '"x": ' + '[{"y":' * 20_000 + "0" + "}]" * 20_000, id="deep nesting"
        ),
        pytest.param(f'"{"k" * 50_001}": 1', id="long key"),
        pytest.param(f'"x": ["{"s" * 20_000_001}"]', id="long string"),
    ],
)
def test_exceeding_parser_limits_does_not_drop_records(spark, field):
    record = '{%s, "cidade": "Ipirá", "nome": "Ipirá"}' % field
    bodies = {
        "records": f"[{record}, 7, {{}}]",
        "lines": f"{record}\n{record[:-1]}\n{{}}",
        "columns": '{"cidade": {"0": "Ipirá"}, "outra": {"2": {%s}}}' % field,
    }
    files = table(
        spark, [(n, *file) for n, file in enumerate(bodies.items())], FILE_SCHEMA
    )
    actual = (
        get_valid_records(parse_files(files))
        .select("file_id", "pos", "cidade")
        .collect()
    )
    assert sorted(actual) == [
        (n, *row) for n in range(3) for row in [(0, "Ipirá"), (2, None)]
    ]

    payloads = table(spark, [(1, bodies["records"])], "payload_id int, body string")
    assert parse_municipalities(payloads).collect() == [(1, 0, None, "Ipirá", None)]
    edits = table(
        spark, [(1, 0, 0, record)], "file_id int, kind int, saved_at int, body string"
    )
    assert [row.pos for row in extract_dictionary_entries(edits).collect()] == [1, 2]


def test_reads_all_records_from_json_array_over_128_mib(spark):
    record = json.dumps({"id": 20, "descricao": "x" * 4000})
    body = format_string("[%s{}]", repeat(lit(f"{record},"), col("id").cast("int")))
    files = spark.range(35_000, 35_001).select("id", lit("records"), body)
    records = get_valid_records(
        parse_files(files.toDF("file_id", "layout", "body"), ["records"])
    )
    assert records.agg(count("*"), F.sum("id"), F.max("pos")).first() == (
        35_001,
        700_000,
        35_000,
    )


def test_detects_errors_in_deeply_nested_json(spark):
    bodies = [
        "[" * 30_000 + inner + "]" * 30_000
        for inner in ("1", "NaN", "1,", "[}", '"', "-[]")
    ]
    files = table(
        spark, [(n, "records", body) for n, body in enumerate(bodies)], FILE_SCHEMA
    )
    problems = [row.problem for row in parse_files(files).orderBy("file_id").collect()]
    assert problems == ["bad_record"] + ["unreadable_file"] * 5


def test_extra_fields_preserve_all_values(spark):
    lines = [
        '{"n": 1, "x": 1.5, "mixed": 1, "Cidade": "a", "pos": true, "big": 1, "o": {"b": [1]}}',
        '{"n": "", "x": 2, "mixed": "1", "N": 3, "big": %s, "": "nameless"}'
        % ("9" * 50),
    ]
    files = [
        (1, "lines", "\n".join(lines)),
        (2, "csv", "municipio;cidade;y;y;texto\nA;B;C;D;E"),
    ]
    schema = ExportSchema(keeps_further=True)
    records = get_valid_records(
        parse_files(table(spark, files, FILE_SCHEMA), schema=schema)
    )
    expanded = expand_fields(records, discover_fields(records)).orderBy(
        "file_id", "pos"
    )
    assert [
        json.loads(row) for row in expanded.drop("file_id", "pos").toJSON().collect()
    ] == [
        {
            "n": 1,
            "x": 1.5,
            "mixed": 1,
            "Cidade_": "a",
            "pos_": True,
            "big": 1,
            "o": {"b": [1]},
        },
        {"x": 2, "mixed": "1", "N_": 3, "big": "9" * 50, "_": "nameless"},
        {"cidade": "A", "cidade#2": "B", "y": "C", "y#4": "D", "descricao": "E"},
    ]
    typed_df = expand_fields(records, {"o": "struct<b array<int>>"})
    assert [row.o.b for row in typed_df.dropna(subset="o").collect()] == [[1]]


def test_wide_record_preserves_all_fields(spark):
    wide_record = {f"field {i}'\\": i for i in range(5001)}
    files = table(spark, [(1, "records", json.dumps([wide_record]))], FILE_SCHEMA)
    records = get_valid_records(
        parse_files(files, schema=ExportSchema({}, keeps_further=True))
    )
    records = materialize_to_table(records).drop("file_id", "pos")
    assert (
        expand_fields(records, discover_fields(records)).first().asDict() == wide_record
    )


def test_rare_fields_can_share_a_map_column(spark):
    lines = '{"a": 1, "b": "x", "2024": [1]}\n{"a": 2, "other_fields": 0, "c": null, "d": ""}'
    files = table(spark, [(1, "lines", f'{lines}\n{{"other_fields": 1}}')], FILE_SCHEMA)
    records = get_valid_records(
        parse_files(files, schema=ExportSchema({}, keeps_further=True))
    )
    expanded = expand_fields(
        records, discover_fields(records, most_common=2), keeps_others=True
    )
    assert [
        json.loads(row) for row in expanded.drop("file_id", "pos").toJSON().collect()
    ] == [
        {"a": 1, "other_fields": {"b": "x", "2024": [1]}},
        {"a": 2, "other_fields_": 0, "other_fields": {}},
        {"other_fields_": 1, "other_fields": {}},
    ]


def test_dictionary_files_preserve_key_order_without_python_fallback(
    spark, monkeypatch, configure
):
    fallback_count = spark.sparkContext.accumulator(0)
    original_parse = json_values.parse_documents
    monkeypatch.setattr(
        json_values,
        "parse_documents",
        lambda texts, shape: fallback_count.add(len(texts.drop_null()))
        or original_parse(texts, shape),
    )
    keys = [
        f"{word}{n}" for n in range(5000, 0, -1) for word in ("São", 'S"Ã\\O', "🏠")
    ]
    bodies = [
        json.dumps(dict(zip(keys, keys))),
        '{"b": "1", "": 2, "a": "3", "b": "4"}',
        "{}",
    ]
    files = table(spark, enumerate(bodies), "file_id int, body string")
    files = files.withColumns({"kind": lit("bairros"), "saved_at": lit(0)})
    expected = [(0, pos, key, key) for pos, key in enumerate(keys)]
    expected += [(1, 0, "b", "4"), (1, 2, "a", "3")]
    # Spark's parser accepts duplicate keys only when the session config allows them.
    for allow_duplicates, expected_fallbacks in [("true", 0), ("false", 1)]:
        configure({"spark.sql.variant.allowDuplicateKeys": allow_duplicates})
        entries = extract_dictionary_entries(files).select(
            "file_id", "pos", "entry_key", "entry_value"
        )
        assert (
            sorted(entries.collect()) == expected
            and fallback_count.value == expected_fallbacks
        )


def test_reads_dictionary_folder_and_quarantines_malformed_files(spark, tmp_path):
    contents = {
        "cidades/nomes antigos.json": '{"b": "1", "a": 2, "B": "3"}',
        "cidades/2.json": "[",
    }
    files = read_dictionary_folder(spark, write_files(tmp_path / "in", contents))
    entries = load_entries(files, f"{tmp_path}/quarantine").drop("file_id", "saved_at")
    assert sorted(entries.collect()) == [
        ("B", "cidades", "3", 2),
        ("b", "cidades", "1", 0),
    ]
    assert spark.read.parquet(f"{tmp_path}/quarantine").select("file_id").collect() == [
        (2,)
    ]


def test_payloads_are_parsed_once_and_unreadable_ones_reported(
    spark, odd, tmp_path, caplog
):
    payloads = spark.read.parquet(f"{odd.folder}/municipality_payloads.parquet")
    with stored_plans() as plans:
        assert load_municipalities(payloads, f"{tmp_path}/report").count() == len(
            odd.gazetteer
        )
    assert "".join(plans).count("parseJson") == 1
    report = spark.read.parquet(f"{tmp_path}/report")
    assert sorted(row.payload_id for row in report.collect()) == [11, 12, 14, 15]
    assert "cannot be read" in caplog.text


@pytest.mark.parametrize(
    ("file_format", "contents", "index"),
    [
        (
            "json",
            {"b.json": '[{"n": 3}]', "a.json": '[{"n": 1},\n{"n": 2}]'},
            [0, 1, 2],
        ),
        (
            "json_lines",
            {"b.json": '{"n": 3}', "a.json": '{"n": 1}\n{"n": 2}'},
            [0, 1, 2],
        ),
        ("csv", {"b.csv": "n\n3", "a.csv": "n\n1\n2"}, [0, 1, 2]),
        (
            "json_columns",
            {"imóveis.json": '{"n": {"0": 1, "4": 2, "10": 3}}'},
            [0, 4, 10],
        ),
    ],
)
def test_rows_are_indexed_in_source_order(
    spark, tmp_path, file_format, contents, index
):
    listings = read_listings(spark, write_files(tmp_path, contents), file_format)
    assert listings.columns == ["row_idx", "n"]
    assert sorted(listings.collect()) == list(zip(index, [1, 2, 3]))


def test_parquet_rows_are_indexed_across_files(spark, tmp_path):
    spark.range(100, numPartitions=7).write.parquet(f"{tmp_path}/table")
    listings = read_listings(spark, f"{tmp_path}/table")
    assert sorted(listings.collect()) == [(i, i) for i in range(100)]


def test_column_oriented_json_preserves_fields_and_order(spark, tmp_path):
    body = '{"z": {"0": 1, "1": 2.5}, "a b": {"0": "x", "1": 3}, "ok": {"1": true}, "v": {}}'
    listings = read_listings(
        spark, write_files(tmp_path, {"1.json": body}), "json_columns"
    )
    assert listings.columns == ["row_idx", "z", "a b", "ok", "v"]
    assert sorted(listings.collect()) == [
        (0, 1.0, "x", None, None),
        (1, 2.5, "3", True, None),
    ]


def test_csv_export_preserves_text_and_row_order(spark, tmp_path, many_partitions):
    timestamp = datetime(2024, 5, 6, 7, 8, 9, 123456)
    rows = [
        (3 * n, text, timestamp)
        for n, text in enumerate(DESCRIPTIONS * 30)
        if text != ""
    ]
    source = table(
        spark, rows, "row_idx bigint, text string, at timestamp_ntz"
    ).repartition(5)
    write_csv(source.limit(1), f"{tmp_path}/csv")
    schema = write_csv(source.select("text", "at", "row_idx"), f"{tmp_path}/csv")

    reloaded = read_csv(spark, f"{tmp_path}/csv", schema)
    assert sorted(reloaded.collect()) == [(*row, pos) for pos, row in enumerate(rows)]
    paths = sorted(tmp_path.glob("csv/*.csv"))
    records = []
    for path in paths:
        with path.open(encoding="utf-8", newline="") as file:
            records += [
                (int(row["row_idx"]), row["text"] or None)
                for row in csv.DictReader(file)
            ]
    assert len(paths) > 1 and records == [row[:2] for row in rows]


def test_csv_export_writes_nested_values_as_json(spark, tmp_path):
    source = table(spark, [(0, ["poço"])], "row_idx bigint, extras array<string>")
    schema = write_csv(source, str(tmp_path / "csv"))
    assert read_csv(spark, str(tmp_path / "csv"), schema).collect() == [
        (0, '["poço"]', 0)
    ]


def test_dictionary_export_does_not_escape_accents(spark, tmp_path):
    dictionary = table(
        spark, [("ipira", "Ipirá", 0)], "key string, value string, ord bigint"
    )
    write_dictionary_json(dictionary, f"{tmp_path}/json")
    assert "Ipirá" in "".join(
        path.read_text("utf-8") for path in tmp_path.glob("json/*.json")
    )


def test_exported_dictionaries_can_be_edited_and_reloaded(
    spark, tmp_path, many_partitions
):
    store = Store(spark, f"{tmp_path}/store")
    keys = [*DESCRIPTIONS[:-1], "São", "SÃO", "🏠\u2028"]
    entries = [(key, key[::-1], pos) for pos, key in enumerate(keys)]
    for kind in ("cidades", "bairros"):
        store.save(kind, table(spark, entries, "key string, value string, ord bigint"))

    def reload_entries():
        main(["load-dictionaries", f"{tmp_path}/json", f"--store={store.path}"])
        return store.dictionary("cidades").read().orderBy("ord").collect()

    main(["export-dictionaries", f"{tmp_path}/json", f"--store={store.path}"])
    assert reload_entries() == entries

    first_file = min(tmp_path.glob("json/cidades/*.json"))
    lines = first_file.read_bytes().split(b"\n")
    first_file.write_bytes(
        b"\r\n".join([b'{"key": "bh", "value": "BH"}', b"", *lines[1:]])
    )
    assert reload_entries() == [("bh", "BH", 0), *entries[1:]]

    before = get_file_mtimes(tmp_path / "store")
    max(tmp_path.glob("json/bairros/*.json")).write_text('{"key": "cut off')
    with pytest.raises(ValueError, match="is a dictionary entry"):
        reload_entries()
    assert get_file_mtimes(tmp_path / "store") == before
