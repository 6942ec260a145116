"""A content-addressed archive of WARC records, stored as two Parquet tables in one directory.

`payloads` stores each distinct payload once, keyed by its SHA-256 digest in `address`. `headers`
stores the exact bytes that precede the payload in each record, along with that address. Joining
the two tables reconstructs the original records byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    octet_length,
    pmod,
    raise_error,
    sequence,
    sha1,
    sha2,
    substring_index,
    unhex,
    when,
    xxhash64,
)

from placewise.functions.columns import quoted
from placewise.llm.warc_records import (
    RECORD_END,
    extract_header_field,
    build_page_header,
    extract_page_id,
)
from placewise.operators.lookup import lookup_join
from placewise.storage.files import is_committed
from placewise.storage.scratch import materialize_to_table

MIN_REVISIT_BYTES = 1000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Salt the join key so records sharing a payload form slices of about this size, avoiding hot keys.
_RECORDS_PER_SLICE = 128


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    date: str = UNKNOWN_DATE,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write a new archive with one record per row, using the UTF-8 encoded page as the payload.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the highest id
    becomes a `response` and the rest become `revisit` records. Smaller pages are always responses.

    A null page becomes an empty payload and a null URL becomes `about:blank`. Duplicate rows yield
    duplicate records. A page with a null id is a response that no revisit refers to. Pages are
    never truncated. Other columns are ignored, and empty input produces an empty archive.
    """
    payload = coalesce(col(quoted(html_col)).cast("binary"), lit(b""))
    pages = pages.select(
        col(quoted(id_col)).cast("long").alias("page_id"),
        col(quoted(url_col)).cast("string").alias("url"),
        octet_length(payload).alias("size"),
        sha1(payload).alias("sha1"),
        _payload_digest(payload).alias("address"),
        payload.alias("payload"),
    )
    metadata = materialize_to_table(pages.drop("payload"))
    duplicates = _find_duplicate_payloads(
        metadata, F.max("page_id").alias("original_id")
    )

    page_id = col("page_id")
    size = col("size")
    original_id = col("original_id")
    revisited_id = when(
        (size >= min_revisit_bytes) & (page_id < original_id), original_id
    )
    header = build_page_header(
        page_id, col("url"), lit(date), size, col("sha1"), revisited_id
    )
    headers = lookup_join(metadata, duplicates, "address").withColumns(
        {"header": header, "holds_payload": revisited_id.isNull()}
    )
    _write(headers, pages, duplicates, path)


def archive_records(records: DataFrame, path: str) -> None:
    """Write a new archive from `(header, payload)` rows, such as the output of `read_warc_files`.

    Headers are stored unchanged. Nulls in either column are treated as empty.
    """
    header, payload = (coalesce(name, lit(b"")) for name in ("header", "payload"))
    records = records.select(
        header.alias("header"),
        payload.alias("payload"),
        _payload_digest(payload).alias("address"),
    )
    metadata = materialize_to_table(records.drop("payload"))
    duplicates = _find_duplicate_payloads(metadata)
    headers = lookup_join(metadata, duplicates, "address").withColumn(
        "holds_payload", lit(True)
    )
    _write(headers, records, duplicates, path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's `header`, its full `payload`, and the exact bytes of the `record`.

    For a page's revisit, `payload` is the referenced payload, although `record` omits it. Every
    payload is verified against its digest, and a corrupt or missing payload fails the query.
    """
    if not is_committed(spark, f"{path}/headers"):
        raise FileNotFoundError(f"There is no complete archive at {path}.")
    salts = explode(sequence(lit(0).cast("long"), col("slices") - 1))
    payloads = spark.read.parquet(f"{path}/payloads").withColumn("slice", salts)
    headers = spark.read.parquet(f"{path}/headers")
    # Compressed size is a poor estimate of in-memory size, so avoid broadcasting either table.
    joined = headers.join(payloads.hint("merge"), ["address", "slice"], "left")

    error_message = concat(lit("Missing or damaged payload "), lower(F.hex("address")))
    digest_matches = _payload_digest(col("payload")) == col("address")
    verified_payload = when(digest_matches, col("payload")).otherwise(
        raise_error(error_message)
    )
    body = when(col("holds_payload"), col("payload")).otherwise(lit(b""))
    return joined.withColumn("payload", verified_payload).select(
        "header", "payload", concat("header", body, lit(RECORD_END)).alias("record")
    )


def describe_records(records: DataFrame) -> DataFrame:
    """Return metadata for each `read_archive` row, including page ids written by `archive_pages`."""
    header = substring_index(col("record").cast("string"), RECORD_END.decode(), 1)
    return records.select(
        extract_page_id(extract_header_field(header, "WARC-Record-ID")).alias(
            "page_id"
        ),
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        extract_header_field(header, "WARC-Type").alias("record_type"),
        extract_page_id(extract_header_field(header, "WARC-Refers-To")).alias(
            "refers_to"
        ),
        extract_header_field(header, "WARC-Target-URI").alias("target_uri"),
        octet_length("record").cast("long").alias("record_bytes"),
    )


def _payload_digest(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _find_duplicate_payloads(metadata: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the addresses shared by multiple records, with their salt bucket count as `slices`."""
    counts = metadata.groupBy("address").agg(count("*").alias("records"), *extra_aggs)
    num_slices = ceil(col("records") / _RECORDS_PER_SLICE)
    return materialize_to_table(
        counts.filter("records > 1").withColumn("slices", num_slices).drop("records")
    )


def _write(
    headers: DataFrame, payloads: DataFrame, duplicates: DataFrame, path: str
) -> None:
    """Write payloads, deduplicating only those that repeat, then headers to commit the archive."""
    duplicates = duplicates.select("address", "slices")
    payloads = lookup_join(payloads.select("address", "payload"), duplicates, "address")
    singletons = payloads.filter(isnull("slices")).withColumn("slices", lit(1))
    deduplicated = singletons.unionByName(
        payloads.filter(isnotnull("slices")).distinct()
    )
    deduplicated.write.parquet(f"{path}/payloads", compression="zstd")

    salt = pmod(xxhash64("header"), coalesce("slices", lit(1)))
    headers = headers.select("header", "holds_payload", "address", salt.alias("slice"))
    headers.write.parquet(f"{path}/headers", compression="zstd")
