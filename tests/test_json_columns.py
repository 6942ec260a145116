"""Test byte-range reads of column-oriented JSON against Python's parser, using synthetic files."""

import gzip
import json
import random
import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, regexp_extract, spark_partition_id
from pyspark.sql.types import StructType

from placewise.sources import json_columns
from placewise.sources.json_columns import read_json_columns
from placewise.sources.listings import read_listings
from placewise.storage.scratch import get_run_folder
from tests.helpers import get_file_mtimes, get_physical_plan, write_files
from tests.plain.files import load_json
from tests.test_json_arrays import EDGE_CASE_TEXTS

MALFORMED = [
    *'[] { } {,} {"a"} {"a":} {"a":1} {"a":null} {"a":[]} {"a":[1]} {a:{}} {"a":{}:'.split(),
    *'{,"a":{}} {"a":{},} {"a":{}{}} {"a":{}"b":{}} {"a":1{}} {"a"{}} {{}} {"a":{}1}'.split(),
    *'{"a":{,"0":1}} {"a":{"0":1,}} {"a":{"0"}} {"a":{"0":01}} {"a":{"0":NaN}} {"a":{0:1}}'.split(),
    *'{"a":{"0":1]} {"a":{"0":1}] {}{} {},{} {"a":{}}x x{"a":{}} {"a":{}}: {"a":{"0":"x}}'.split(),
    *[
        "",
        " ",
        '{"a":{"0":"\n"}}',
        '{"a":{"0":1 2}}',
        '{"a":{}} {"b":{}}',
        '{"a":"b":{}}',
    ],
]
WELL_FORMED = [
    *'{} {"a":{}} {"":{"0":null}} {"a":{"0":1,"0":2}} {"a":{"0":1},"b":{},"a":{"1":2}}'.split(),
    *[
        '\ufeff { "a" : { } , "b" : { "7" : ":" } }\r\n',
        '{"a":{"x":1,"01":2,"-1":3,"\\u0034":4}}',
    ],
]
FILE_NUMBER_PATTERN = r"(-?\d+)\.json$"


def plain_records(body):
    """Parse column-oriented JSON into records keyed by row label, or return None if invalid."""
    columns = load_json(body.removeprefix("\ufeff"), dict)
    records = {}
    if columns is None or not all(
        isinstance(cells, dict) for cells in columns.values()
    ):
        return None
    for name, cells in columns.items():
        for label, value in cells.items():
            if re.fullmatch("0|[1-9][0-9]*", label):
                records.setdefault(int(label), {})[name] = value
    return records


def decode_record(record):
    def decode_value(kind, text):
        return text if kind in ("string", "null") else json.loads(text)

    return {name: decode_value(*cell) for name, cell in record.items()}


def generate_columns(count):
    rng = random.Random(0)
    nested = [None, {"a": {"1": "}"}, "b": [{}, 2]}, [[], {}], True]
    labels = rng.sample(range(3 * count), count)
    return {
        "n": {str(label): label for label in sorted(labels)},
        'a "b": {': {
            str(label): rng.choice([*EDGE_CASE_TEXTS, '":{"1":', ":::"])
            for label in labels
        },
        "none": {},
        "y": {str(label): rng.choice(nested) for label in labels[::2]},
    }


@pytest.mark.parametrize("size", [41, 1500])
def test_rows_are_independent_of_formatting_and_range_size(
    spark, tmp_path, configure, ranges_of, size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    ranges_of(size)
    columns = generate_columns(30)
    contents = {
        "plain.json": json.dumps(columns, separators=(",", ":")),
        "indented.json": "\ufeff\n"
        + json.dumps(columns, indent=1, ensure_ascii=False)
        + "\n",
        "packed.json.gz": gzip.compress(json.dumps(columns).encode()),
    }
    parsed = read_json_columns(spark, write_files(tmp_path / "in box", contents))
    assert parsed.unreadable.collect() == []
    rows = parsed.records().orderBy("file", "pos").collect()
    expected = sorted(plain_records(contents["plain.json"]).items())
    assert [(row.pos, decode_record(row.record)) for row in rows] == expected * 3
    assert [row.name for row in parsed.fields.orderBy("file", "place").collect()] == [
        *columns
    ] * 3


def test_accepts_only_files_python_parses_as_columns(spark, tmp_path, ranges_of):
    valid_json = json.dumps(
        {"a": {"0": ':{"', "1": [{}]}, "b": {}, "c": {"1": {"d": "\\"}, "2": 7}}
    )
    rng = random.Random(1)
    bodies = MALFORMED + WELL_FORMED
    for _ in range(80):
        offset = rng.randrange(len(valid_json) + 1)
        bodies.append(
            valid_json[:offset]
            + rng.choice('[]{},:"\\ ')
            + valid_json[offset + rng.randrange(2) :]
        )
    contents = {f"{file_number}.json": body for file_number, body in enumerate(bodies)}
    path = write_files(
        tmp_path, contents | {"-1.json": '{"a": {"0": "á"}}'.encode("latin-1")}
    )
    ranges_of(9)
    parsed = read_json_columns(spark, path)

    file_number = regexp_extract("file", FILE_NUMBER_PATTERN, 1).cast("int")
    expected = dict(enumerate(map(plain_records, bodies)))
    rejected = [-1, *(n for n, records in expected.items() if records is None)]
    assert (
        sorted(n for (n,) in parsed.unreadable.select(file_number).collect())
        == rejected
    )
    rows = parsed.records().select(file_number, "pos", "record").collect()
    assert {(n, pos): decode_record(record) for n, pos, record in rows} == {
        (n, pos): record
        for n, records in expected.items()
        for pos, record in (records or {}).items()
    }
    assert len(MALFORMED) + 10 < len(rejected) < len(bodies) - len(WELL_FORMED)


def test_splits_column_across_tasks_and_shuffles_cells_once(spark, tmp_path, ranges_of):
    ranges_of(30_000)
    body = json.dumps({"cidade": {str(n): f"cidade: {n}" for n in range(20_000)}})
    parsed = read_json_columns(spark, write_files(tmp_path, {"all.json": body}))
    tables = (pq.read_table(urlparse(part).path) for part in parsed.cells.inputFiles())
    batches = [
        table["members"].to_pylist()
        for table in tables
        if "members" in table.column_names
    ]
    sizes = [[len(batch or ()) for batch in part] for part in batches]
    assert max(map(sum, sizes)) < 10_000 and max(map(max, filter(None, sizes))) < 1000
    records = parsed.records().select("pos", col("record")["cidade"]["text"])
    assert get_physical_plan(records).count(") Exchange") == 1
    assert sorted(records.collect()) == [(n, f"cidade: {n}") for n in range(20_000)]


def test_sort_partition_size_stays_bounded_as_file_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(json_columns, "_SORT_BYTES", 200_000, raising=False)
    for count in (5000, 20_000):
        body = json.dumps({"n": {str(n): n for n in range(count)}})
        parsed = read_json_columns(
            spark, write_files(tmp_path / str(count), {"a.json": body})
        )
        sizes = dict(
            parsed.records().groupBy(spark_partition_id()).count().collect()
        ).values()
        assert sum(sizes) == count and max(sizes) < 1500


def test_only_range_boundaries_are_stored_as_text(spark, tmp_path, ranges_of):
    ranges_of(500_000)
    rng = random.Random(2)
    scratch_dir = Path(get_run_folder(spark))
    body = json.dumps(
        {"noise": {str(n): rng.randbytes(500).hex() for n in range(2000)}}
    )
    before = get_file_mtimes(scratch_dir)
    parsed = read_json_columns(spark, write_files(tmp_path, {"a.json": body}))
    stored_bytes = sum(
        path.stat().st_size
        for path in get_file_mtimes(scratch_dir).keys() - before.keys()
    )
    assert stored_bytes < 1.5 * len(body) and parsed.cells.count() == 2000


def test_duplicate_row_label_keeps_last_value(spark, tmp_path, ranges_of):
    ranges_of(20_000)
    body = '{"n": {%s}}' % ",".join(f'"5": {n}' for n in range(20_000))
    listings = read_listings(
        spark, write_files(tmp_path, {"a.json": body}), "json_columns"
    )
    assert listings.collect() == [(5, 19_999)]


def test_reads_values_exceeding_parser_limits(spark, tmp_path):
    number, text = "7" * 5001, "s" * 20_000_001
    body = f'{{"n": {{"0": {number}, "1": 1}}, "s": {{"1": "{text}"}}, "Row_IDX": {{"0": "x"}}}}'
    schema = StructType.fromDDL("n string, s string, Row_IDX string")
    listings = read_listings(
        spark, write_files(tmp_path, {"a.json": body}), "json_columns", schema
    )
    actual = listings.select("row_idx", "n", length("s"), "Row_IDX_")
    assert sorted(actual.collect()) == [
        (0, number, None, "x"),
        (1, "1", len(text), None),
    ]


@pytest.mark.parametrize(
    ("contents", "message"),
    [
        (
            {"a.json": '{"a": {"0": 1}, "b": {"0": tru}}'},
            r"a\.json is not .* at field 1",
        ),
        ({"a.json": '{"a": {"0": 1}}', "b.json": '{"a": {"0": 2}}'}, "not one file"),
    ],
)
def test_invalid_input_raises_descriptive_error(spark, tmp_path, contents, message):
    with pytest.raises(ValueError, match=message):
        read_listings(spark, write_files(tmp_path, contents), "json_columns")
