"""Test byte-range reads of CSV and lines against Python and Spark readers, using synthetic files."""

import csv
import gzip
import io
import json
import random
import re
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, isnotnull, map_filter, when
from pyspark.sql.types import StructType

from placewise.functions.csv_structure import cut_records, summarise_lines
from placewise.functions.cuts import iter_segment_batches
from placewise.plans.runs import FULL_EXPORT_SCHEMA
from placewise.session import TASK_BYTES
from placewise.sources.listing_files import EXPORT_SCHEMA, EXTRA_FIELDS_KEY, load_folder
from placewise.sources.listings import read_listings
from placewise.sources.text_records import read_text_records
from tests.helpers import stored_plans, write_files

EDGE_CASE_TEXTS = [
    'a\n1,"b"\n2',
    '"',
    '""\n""',
    "\n\n",
    "a\r\nb",
    "\\",
    " São 🏠 ",
    ";,\n" * 40,
    "#1",
]


def parse_csv_with_stdlib(text, separator=";"):
    return [
        row
        for row in csv.reader(io.StringIO(text, newline=""), delimiter=separator)
        if row
    ]


def to_csv_text(rows, separator=",", line_end="\r\n"):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, delimiter=separator, lineterminator=line_end).writerows(rows)
    return buffer.getvalue()


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([*'""";;\n\né ', "\r\n"]), max_size=40), st.integers(0, 6)
)
def test_record_splitting_resumes_from_parser_state_at_any_boundary(
    tokens, split_index
):
    text = "".join(tokens)
    blocks = re.findall(rb"\n[^\n]*(?:\n[^\n]*){0,2}", f"\n{text}".encode())
    prefix = blocks[:split_index]
    suffix = blocks[split_index:]
    prefix_summary, _ = summarise_lines(prefix, ";")
    suffix_summary = summarise_lines(suffix, ";")[prefix_summary.ends_in_quotes]
    head, tail = (
        [
            segment
            for batch in iter_segment_batches(cuts, [0])
            for segment in batch.texts.to_pylist()
        ]
        for cuts in [
            cut_records(prefix, ";", False, 0),
            cut_records(suffix, ";", *prefix_summary),
        ]
    )
    records = [*head[:-1], head[-1] + tail[0], *tail[1:]][1:]
    assert [parse_csv_with_stdlib(record.decode()) for record in records] == [
        [r] for r in parse_csv_with_stdlib(text)
    ]
    assert (prefix_summary.records, suffix_summary.records) == (
        len(head) - 1,
        len(tail) - 1,
    )


def test_records_match_stdlib_csv_for_random_text(spark, tmp_path, ranges_of):
    rng = random.Random(2)
    bodies = [
        "".join(rng.choices([*'"";;\n\nab', "\r\n"], k=70)) + "." for _ in range(60)
    ]
    ranges_of(7)
    path = write_files(
        tmp_path, {f"{n:02}.csv": body for n, body in enumerate(["", *bodies])}
    )
    actual = read_text_records(spark, path, ";").orderBy("file", "pos").collect()
    assert [
        (row.pos, *parse_csv_with_stdlib(row.bytes.decode())) for row in actual
    ] == [
        record for body in bodies for record in enumerate(parse_csv_with_stdlib(body))
    ]


def test_splits_one_file_across_tasks_without_shuffling_records(
    spark, tmp_path, ranges_of
):
    ranges_of(8000)
    rows = [[str(n), text] for n, text in enumerate(EDGE_CASE_TEXTS * 400)]
    rows[1500][1] = "1,not a record\n" * 5000
    with stored_plans() as plans:
        records_df = read_text_records(
            spark, write_files(tmp_path, {"a.csv": to_csv_text(rows)}), ","
        )
    row_counts = [
        pq.read_metadata(urlparse(uri).path).num_rows for uri in records_df.inputFiles()
    ]
    assert len(row_counts) > 6 and max(row_counts) < 700
    assert [
        parse_csv_with_stdlib(row.bytes.decode(), ",")[0]
        for row in sorted(records_df.collect())
    ] == rows
    summary_plan, split_plan = (plan for plan in plans if "MapInArrow" in plan)
    assert (
        not re.search(r"\) Exchange\nInput .*\bvalue#", summary_plan)
        and ") Exchange" not in split_plan
    )


@pytest.mark.parametrize("size", [31, 100_000])
def test_read_listings_preserves_text_at_any_range_size(
    spark, tmp_path, ranges_of, size
):
    ranges_of(size)
    rows = [(n, text, n / 4) for n, text in enumerate([*EDGE_CASE_TEXTS, None] * 2)]
    csv_rows = [("n", "a\nb", "x.y"), *rows]
    contents = {
        "1.csv": "\ufeff" + to_csv_text(csv_rows),
        "2.csv": "\n" + to_csv_text(csv_rows, line_end="\n") + "\n\n",
        "3.csv": to_csv_text(csv_rows[:1]),
        "4.csv.gz": gzip.compress(to_csv_text(csv_rows).encode()),
    }
    listings_df = read_listings(
        spark, write_files(tmp_path / "in box", contents), "csv"
    )
    assert listings_df.columns == ["row_idx", *csv_rows[0]]
    assert sorted(listings_df.collect()) == [
        (row_idx, *row) for row_idx, row in enumerate(rows * 3)
    ]


def test_schema_and_partition_columns_match_spark_csv_reader(spark, tmp_path):
    body = "n;big;x;ok;day;at;a;A;\n"
    body += '1;3000000000;1.5;true;2024-05-06;2024-05-06 07:08:09;"é\n";-;5"\n'
    contents = {
        "uf=mg/a.csv": body.encode("latin-1"),
        "uf=sp/a.csv": body.encode("latin-1"),
    }
    path = write_files(tmp_path, contents)
    options = {"sep": ";", "encoding": "iso-8859-1", "nullValue": "-"}
    listings_df = (
        read_listings(spark, path, "csv", **options).orderBy("row_idx").drop("row_idx")
    )
    expected_df = spark.read.csv(
        path, header=True, inferSchema=True, multiLine=True, escape='"', **options
    )
    assert (
        listings_df.dtypes == expected_df.dtypes
        and listings_df.collect() == expected_df.orderBy("uf").collect()
    )


def test_handles_custom_quote_existing_row_index_and_empty_file(spark, tmp_path):
    quoted_path = write_files(tmp_path / "quoted", {"a.csv": "a,b\n'1\n2',3\n"})
    assert read_listings(spark, quoted_path, "csv", quote="'").collect() == [
        (0, "1\n2", 3)
    ]
    indexed_path = write_files(tmp_path / "indexed", {"a.csv": "A,row_idx\n007,7\n"})
    schema = StructType.fromDDL("a string, row_idx long")
    assert read_listings(spark, indexed_path, "csv", schema).collect() == [("007", 7)]
    empty_df = read_listings(
        spark, write_files(tmp_path / "empty", {"a.csv": ""}), "csv"
    )
    assert empty_df.columns == ["row_idx"] and empty_df.isEmpty()


@pytest.mark.parametrize(
    ("contents", "message"),
    [
        ({"a.csv": "a,b\n1,2\n", "b.csv": "b,a\n1,2\n"}, "headers .* differ"),
        ({"a.csv": "a,b\n1,2\n3\n"}, "MALFORMED_RECORD"),
        ({"a.csv": "a,b\n1,2\n3,4,5\n"}, "MALFORMED_RECORD"),
    ],
)
def test_raises_on_mismatched_headers_or_malformed_records(
    spark, tmp_path, contents, message
):
    with pytest.raises(Exception, match=message):
        read_listings(spark, write_files(tmp_path, contents), "csv")


@pytest.mark.parametrize(
    "schema", [EXPORT_SCHEMA, FULL_EXPORT_SCHEMA], ids=["declared", "all"]
)
def test_byte_range_reads_match_whole_file_reads_for_any_layout(
    spark, tmp_path, configure, ranges_of, schema
):
    texts = list(enumerate(EDGE_CASE_TEXTS * 3))
    json_lines = [
        json.dumps({"id": n, "cidade": text, "extra": [n]}) for n, text in texts
    ]
    columnar_json = json.dumps(
        {"cidade": {3 * n: text for n, text in texts}, "extra": {4: 1, 6: None}}
    )
    csv_rows = [
        ("codigo", "municipio", "extra"),
        *((n, text, "x") for n, text in texts),
    ]
    contents = {
        "lines/1.json": "\r\n".join(json_lines) + "\r\n",
        "lines/2.json": "\n".join(["", *json_lines, " ", "{broken", "7", *json_lines]),
        "lines/3.json": "\n".join([*json_lines, "é"]).encode("latin-1"),
        "columns/4.json": columnar_json,
        "columns/5.json": columnar_json[:-9],
        "csv/6.csv": to_csv_text(csv_rows, ";"),
        "csv/7.csv": to_csv_text(
            [(), *(row[::-1] for row in csv_rows), (1, 2), (), *csv_rows], ";", "\n"
        ),
        "csv/8.csv": "codigo\n1",
        "other/9.csv": to_csv_text(csv_rows),
    }
    folder = write_files(tmp_path / "in box", contents)

    def load_rows_and_quarantine():
        df = load_folder(spark, folder, f"{tmp_path}/quarantine", schema)
        if schema.keeps_further:
            df = df.withColumn(
                EXTRA_FIELDS_KEY,
                map_filter(EXTRA_FIELDS_KEY, lambda _, value: value.isNotNull()),
            )
        record_text = when(isnotnull("pos"), col("raw_text"))
        quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").withColumn(
            "raw_text", record_text
        )
        return sorted(df.collect()), set(quarantine_df.collect())

    whole_file_result = load_rows_and_quarantine()
    configure({TASK_BYTES: "2000"})
    ranges_of(200)
    with stored_plans() as plans:
        assert (
            load_rows_and_quarantine() == whole_file_result
            and len(whole_file_result[1]) == 6
        )
    assert sum("cut_ranges" in plan for plan in plans) == 3
