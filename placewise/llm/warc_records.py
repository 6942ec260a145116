"""Build and parse WARC 1.1 records as DataFrame rows, and read and write WARC files.

A record consists of its `header`, its `payload` and `RECORD_END`. The header is everything before
the payload: the WARC fields and, for an HTTP message, the HTTP fields as well.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    substring,
    when,
)

from placewise.llm.texts import BATCH_BYTES

RECORD_END = b"\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_URN = "<urn:placewise:page:"
_GZIP_MAGIC = b"\x1f\x8b"


def build_page_header(
    page_id: Column,
    url: Column,
    date: Column,
    size: Column,
    sha1: Column,
    revisited_id: Column,
) -> Column:
    """Build a page's response header, or a revisit header if `revisited_id` is not null."""
    is_revisit = revisited_id.isNotNull()
    http_header = _fields(
        "HTTP/1.1 200 OK",
        {"Content-Type": lit("text/html; charset=utf-8"), "Content-Length": size},
    )
    warc_header = _fields(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _build_record_id(page_id, sha1),
            "WARC-Date": date,
            "WARC-Target-URI": _escape_url(coalesce(url, lit("about:blank"))),
            "WARC-Payload-Digest": concat(lit("sha1:"), sha1),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, _build_record_id(revisited_id, sha1)),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(http_header)
            + when(is_revisit, 0).otherwise(size),
        },
    )
    return concat(warc_header, http_header).cast("binary")


def extract_header_field(header: Column, name: str) -> Column:
    """Return the value of the first header field called `name`, or null if missing or empty."""
    value = regexp_extract(
        header.cast("string"), rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1
    )
    return nullif(value, lit(""))


def extract_page_id(record_id: Column) -> Column:
    """Return the page id from a record id generated by `build_page_header`, otherwise null."""
    return regexp_extract(record_id, f"^{_PAGE_URN}(-?[0-9]+):", 1).try_cast("long")


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = 10_000
) -> None:
    """Write the `record` column to a new directory of gzip-compressed WARC files."""
    unterminated = substring("record", 1, octet_length("record") - len(RECORD_END))
    # The cast and the text writer preserve the raw bytes, even if they are not valid UTF-8.
    writer = records.select(unterminated.cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        path, "gzip", RECORD_END.decode()
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the `header` and `payload` of every record in plain or gzip-compressed WARC files.

    A task holds one whole file in memory, in its on-disk form. A malformed or truncated record
    fails the query.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_parse_files, "header binary, payload binary")


def _fields(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block, including its terminating blank line. Null fields are omitted."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n"))


def _build_record_id(page_id: Column, sha1: Column) -> Column:
    return concat_ws(
        "", lit(_PAGE_URN), page_id.cast("string"), lit(":"), sha1, lit(">")
    )


def _escape_url(url: Column) -> Column:
    """Percent-encode whitespace in a URL to prevent header injection."""
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return url


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            if stream.peek(2).startswith(_GZIP_MAGIC):
                stream = gzip.GzipFile(fileobj=stream)
            for header, payload in _parse_records(stream, path.as_py()):
                records.append({"header": header, "payload": payload})
                if (
                    buffered_bytes := buffered_bytes + len(header) + len(payload)
                ) >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records)
                    records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _parse_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError(f"{path} holds something other than WARC records.")
        while not header.endswith(RECORD_END) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*([0-9]+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(f"{path} holds a malformed or cut-off WARC record.")
        is_http = re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header)
        payload_start = (
            block.find(RECORD_END) + len(RECORD_END)
            if is_http and RECORD_END in block
            else 0
        )
        yield header + block[:payload_start], block[payload_start:]
