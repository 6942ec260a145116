"""Data quality checks to run on raw listing exports before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    isnotnull,
    isnull,
    sha2,
    unhex,
    when,
)

from placewise.functions import json_values
from placewise.operators.lookup import lookup_join
from placewise.sources.listing_files import (
    ExportSchema,
    get_valid_records,
    parse_files,
    split_files,
)
from placewise.storage.scratch import materialize

_RECORD_LAYOUTS = ("records", "lines")


def count_field_types(files: DataFrame) -> DataFrame:
    """Count JSON records and files by top-level `field` and `json_type`."""
    json_files = files.filter(col("layout").isin(*_RECORD_LAYOUTS))
    return (
        split_files(json_files, _RECORD_LAYOUTS, ExportSchema(keeps_further=True))
        .select("file_id", explode_outer("record").alias("field", "value"))
        .filter(isnotnull("field"))
        .groupBy("field", json_values.json_type(col("value")).alias("json_type"))
        .agg(count("*").alias("n_records"), count_distinct("file_id").alias("n_files"))
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's `verdict`, record counts and any earlier file it duplicates (`copy_of`)."""
    counts = (
        get_valid_records(parse_files(files))
        .groupBy("file_id")
        .agg(
            count("*").alias("n_records"),
            count_if(col("cidade") != "").alias("n_city"),
            count_if(col("bairro") != "").alias("n_neighbourhood"),
        )
    )
    # Compare files by digest to avoid shuffling their contents.
    digest = when(col("body") != "", unhex(sha2("body", 256)))
    digests = materialize(files.select("file_id", "layout", digest.alias("digest")))
    duplicate_groups = (
        digests.groupBy("layout", "digest")
        .agg(F.min("file_id").alias("original"), count("*").alias("n_copies"))
        .filter(col("n_copies") > 1)
    )
    verdict = (
        when(isnull("digest"), "empty")
        .when(col("n_records") == 0, "no_records")
        .when(col("n_city") == 0, "no_city")
        .when(col("n_neighbourhood") == 0, "no_neighbourhood")
        .otherwise("ok")
    )
    copy_of = when(col("original") < col("file_id"), col("original"))
    count_columns = counts.columns[1:]
    return (
        lookup_join(digests, materialize(duplicate_groups), "layout", "digest")
        .join(counts, "file_id", "left")
        .fillna(0, count_columns)
        .select(
            "file_id",
            verdict.alias("verdict"),
            *count_columns,
            copy_of.alias("copy_of"),
        )
    )
