"""Test byte-range reads of JSON arrays against Python's parser, using synthetic files."""

import gzip
import json
import random
import re
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import isnotnull, length, regexp_extract, struct, to_json
from pyspark.sql.types import StructType

from placewise.functions.cuts import iter_segment_batches
from placewise.functions.json_structure import cut_elements, summarise_blocks
from placewise.plans.runs import FULL_EXPORT_SCHEMA
from placewise.session import TASK_BYTES
from placewise.sources.json_arrays import read_json_arrays
from placewise.sources.listing_files import load_folder
from placewise.sources.listings import read_listings
from tests.helpers import stored_plans, write_files
from tests.plain.files import load_json

EDGE_CASE_TEXTS = [
    '"},{"a":[',
    "\\",
    '\\"',
    "\\\\{",
    "{{{",
    "]",
    "São 🏠\n\u2028",
    "",
    "{ " * 90,
]
JSON_VALUES = st.recursive(
    st.none() | st.integers() | st.text('{}[],"\\é \n'),
    lambda children: st.lists(children) | st.dictionaries(st.text('{"\\'), children),
    max_leaves=6,
)
MALFORMED = [
    *"{} [ ] [,] [,1] [1,] [1,,2] [{}{}] [1} [{]}".split(),
    *"[1][2] [][] [1],[2] [1]] [{}]{ [{}]x x[{}]".split(),
    *'7 "[]" [NaN] [01] [{"a":1,}] [{"a"}] [{"a":"\\{"}] [{"a":"b}] [{"a":b"},{"a":"c}]'.split(),
    *["", " ", "\ufeff", '[{"a":"\n"}]', "[{}] 1", '{"a":[{},{}]}', "\ufeff[{}]{"],
]
WELL_FORMED = [
    "[]",
    " [ \n] ",
    "[{}]",
    "[null]",
    '["{"]',
    "[[{}],{}]",
    '\ufeff[{"a":"{"}]\r\n',
]


def generate_records(count, seed=0):
    rng = random.Random(seed)
    nested = [None, {"a": [{"b": "}"}] * 9}, [[], {}]]
    return [
        {
            "n": n,
            "text": rng.choice(EDGE_CASE_TEXTS),
            "x": rng.random() * 1e9,
            "y": rng.choice(nested),
        }
        for n in range(count)
    ]


def collect_as_dicts(listings):
    json_df = listings.orderBy("row_idx").select(
        to_json(struct("*"), {"ignoreNullFields": False})
    )
    return [json.loads(text) for (text,) in json_df.collect()]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(JSON_VALUES, min_size=1), st.sampled_from([None, 1]), st.integers(0, 50)
)
def test_splitting_resumes_from_state_at_any_block_boundary(
    elements, indent, split_index
):
    text = json.dumps(elements, indent=indent, ensure_ascii=False).encode()
    blocks = re.split(b"(?={)", text)
    prefix = blocks[: split_index + 1]
    suffix = blocks[split_index + 1 :]
    _, in_string, before, _ = summarise_blocks(prefix)
    after = summarise_blocks(suffix)[2 + in_string]
    range_cuts = cut_elements(prefix, False, 0, 0), cut_elements(
        suffix, in_string, before.depth, 0
    )
    head, tail = (
        [
            segment
            for batch in iter_segment_batches(cuts, [0])
            for segment in batch.texts.to_pylist()
        ]
        for cuts in range_cuts
    )
    segments = [*head[1:-1], head[-1] + tail[0], *tail[1:]]
    assert [json.loads(segment[1:]) for segment in segments[:-1]] == elements
    assert (before.n_least, after.n_least) == (len(head) - 1, len(tail) - 1)
    assert before.depth + after.depth == 0 and not (
        before.has_stray_quote or after.has_stray_quote
    )


@pytest.mark.parametrize("size", [37, 1500])
def test_rows_are_independent_of_formatting_and_range_size(
    spark, tmp_path, configure, ranges_of, size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    ranges_of(size)
    records = generate_records(40)
    contents = {
        "1 plain.json": json.dumps(records, separators=(",", ":")),
        "2 indented.json": "\ufeff\n"
        + json.dumps(records, indent=1, ensure_ascii=False)
        + "\n",
        "3 empty.json": "[ ]",
        "4 escaped.json": re.sub(r"\\(.)", unicode_escape, json.dumps(records)),
        "5 packed.json.gz": gzip.compress(json.dumps(records).encode()),
    }
    listings = read_listings(spark, write_files(tmp_path / "in box", contents), "json")
    assert collect_as_dicts(listings) == [
        {"row_idx": n, **record} for n, record in enumerate(records * 4)
    ]


def unicode_escape(match):
    return f"\\u{ord(match[1]):04x}" if match[1] in '"\\' else match[0]


def test_splits_file_across_tasks_without_shuffling_records(spark, tmp_path, ranges_of):
    ranges_of(30_000)
    records = generate_records(3000)
    records[1500]["text"] = "{" * 100_000
    path = write_files(tmp_path, {"all.json": json.dumps(records)})
    with stored_plans() as plans:
        elements, unreadable = read_json_arrays(spark, path)
    row_counts = [
        pq.read_metadata(urlparse(part).path).num_rows for part in elements.inputFiles()
    ]
    assert unreadable.isEmpty() and len(row_counts) > 10 and max(row_counts) < 600
    actual = elements.select("pos", "text").collect()
    assert sorted(actual) == list(enumerate(map(json.dumps, records)))
    summary_plan, split_plan = (plan for plan in plans if "MapInArrow" in plan)
    assert (
        not re.search(r"\) Exchange\nInput .*\bvalue#", summary_plan)
        and ") Exchange" not in split_plan
    )


def test_accepts_only_files_python_parses_as_arrays(spark, tmp_path, ranges_of):
    rng = random.Random(1)
    valid_json = json.dumps([{"a": '{"', "b": [{}]}, 7, {"c": {"d": "\\"}}, {}])
    bodies = MALFORMED + WELL_FORMED
    for _ in range(40):
        offset = rng.randrange(len(valid_json) + 1)
        bodies.append(
            valid_json[:offset]
            + rng.choice('[]{},"\\ ')
            + valid_json[offset + rng.randrange(2) :]
        )
    contents = {f"{file_number}.json": body for file_number, body in enumerate(bodies)}
    path = write_files(
        tmp_path, contents | {"-1.json": '[{"a": "á"}]'.encode("latin-1")}
    )
    ranges_of(7)
    elements, unreadable = read_json_arrays(spark, path)

    file_number = regexp_extract("file", r"(-?\d+)\.json$", 1).cast("int")
    arrays = {
        n: load_json(body.removeprefix("\ufeff"), list) for n, body in enumerate(bodies)
    }
    rejected = [-1, *(n for n, array in arrays.items() if array is None)]
    assert sorted(n for (n,) in unreadable.select(file_number).collect()) == rejected
    actual = sorted(elements.select(file_number, "pos", "text").collect())
    assert [(n, pos, json.loads(text)) for n, pos, text in actual] == [
        (n, *element)
        for n, array in arrays.items()
        for element in enumerate(array or [])
    ]
    assert len(MALFORMED) + 10 < len(rejected) < len(bodies) - len(WELL_FORMED)


def test_malformed_json_error_reports_location(spark, tmp_path):
    path = write_files(tmp_path, {"a.json": '[{"n": 1}, {"n": 2}, {"n": tru}]'})
    with pytest.raises(
        ValueError, match=r"a\.json is not a JSON array: .* at element 2"
    ):
        read_listings(spark, path, "json")


def test_reads_values_exceeding_parser_limits(spark, tmp_path):
    number = "7" * 5001
    key = "k" * 50_001
    nested = '[{"y":' * 20_000 + "0" + "}]" * 20_000
    fields = [
        f'"n": {number}',
        f'"{key}": 1',
        f'"s": "{"s" * 20_000_001}"',
        f'"deep": {nested}',
    ]
    body = "[%s]" % ",".join('{%s, "cidade": "Ipirá"}' % field for field in fields)
    listings = read_listings(spark, write_files(tmp_path, {"a.json": body}), "json")
    actual = listings.select(
        "row_idx", "cidade", "n", key, length("s"), isnotnull("deep")
    )
    assert sorted(actual.collect()) == [
        (0, "Ipirá", number, None, None, False),
        (1, "Ipirá", None, 1, None, False),
        (2, "Ipirá", None, None, 20_000_001, False),
        (3, "Ipirá", None, None, None, True),
    ]


def test_supports_inferred_and_explicit_schemas(spark, tmp_path):
    body = """[
        {"n": 1, "x": 1, "mixed": 12, "none": null, "blank": "", "ok": true, "o": {"a": [1]}},
        null,
        {"n": null, "x": 2.5, "mixed": "doze", "Row_IDX": "taken", "ok": false, "ok": true}
    ]"""
    path = write_files(tmp_path, {"a.json": body})
    listings = read_listings(spark, path, "json")
    assert listings.schema.simpleString() == (
        "struct<row_idx:bigint,Row_IDX_:string,blank:string,mixed:string,n:bigint,none:string,"
        "o:variant,ok:boolean,x:double>"
    )
    assert sorted(listings.drop("o").collect()) == [
        (0, None, "", "12", 1, None, True, 1.0),
        (2, "taken", None, "doze", None, None, True, 2.5),
    ]
    schema = StructType.fromDDL("x double, mixed int, o struct<a array<int>>")
    typed_listings = read_listings(spark, path, "json", schema, row_column="x")
    assert sorted(typed_listings.collect()) == [(1.0, 12, ([1],)), (2.5, None, None)]


def test_load_folder_range_reads_match_whole_file_reads(spark, tmp_path, configure):
    records = [
        {"id": n, "cidade": text, "extra": [n]}
        for n, text in enumerate(EDGE_CASE_TEXTS * 3)
    ]
    contents = {
        "records/1.json": json.dumps(records),
        "lines/2.json": "\n".join(map(json.dumps, records)),
        "records/3.json": json.dumps([7, *records, None, *records]),
        "records/4.json": json.dumps(records)[:-9],
        "records/5.json": '[{"id": 1}]',
    }
    folder = write_files(tmp_path / "in box", contents)

    def load_and_collect():
        listings = load_folder(
            spark, folder, f"{tmp_path}/quarantine", FULL_EXPORT_SCHEMA
        )
        quarantined = spark.read.parquet(f"{tmp_path}/quarantine").drop("raw_text")
        return sorted(listings.collect()), set(quarantined.collect())

    expected = load_and_collect()
    configure({TASK_BYTES: "2000"})
    with stored_plans() as plans:
        assert load_and_collect() == expected and len(expected[1]) == 3
    assert any("cut_ranges" in plan for plan in plans)
