"""Read a listings table with all its columns, from any format, and add a row index."""

from __future__ import annotations

from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    every,
    explode,
    explode_outer,
    from_json,
    get,
    is_variant_null,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nullif,
    parse_json,
    struct,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    VariantType,
)
from pyspark.sql.types import StructType

from placewise.functions import json_values
from placewise.functions.columns import quoted
from placewise.operators.lookup import lookup_join
from placewise.operators.ordinals import with_row_index
from placewise.sources.further_fields import resolve_column_names
from placewise.sources.json_arrays import read_json_arrays
from placewise.sources.json_columns import JsonColumns, read_json_columns
from placewise.sources.json_lines import read_record_lines
from placewise.sources.text_records import read_csv_rows, supports_csv_options
from placewise.storage.files import get_partition_columns
from placewise.storage.scratch import materialize_to_table

# The data source and default options for each text format that Spark reads natively.
_TEXT_FORMATS = {
    "json_lines": ("json", {"mode": "FAILFAST"}),
    "csv": (
        "csv",
        {
            "header": "true",
            "enforceSchema": "false",
            "inferSchema": "true",
            "multiLine": "true",
            "escape": '"',
            "mode": "FAILFAST",
        },
    ),
}

# Candidate Spark types for a JSON field, in order of preference, and the value kinds each accepts.
_JSON_TYPES = {
    StringType(): ["string"],
    BooleanType(): ["boolean"],
    LongType(): ["integer"],
    DoubleType(): ["integer", "real"],
    VariantType(): ["array", "object"],
}


def read_listings(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | None = None,
    row_column: str = "row_idx",
    **options: str,
) -> DataFrame:
    """Read `parquet`, `json`, `json_lines`, `json_columns`, `csv` or another Spark file format.

    Types are inferred unless a `schema` is given. If `row_column` is missing, it is added as a
    zero-based index ordered by file name and then position in the file. Malformed input raises an
    error; use `listing_files.load_records` to quarantine it instead.

    A `json` file is a single array of records, of any size, and is read in parallel. An element
    that is not an object leaves a gap in the index. A field of objects or arrays becomes a
    `variant`, and a field of mixed types holds each value's text.

    `json_lines` records are typed the same way, and blank lines are skipped. Passing any `options`,
    such as `allowNonNumericNumbers`, falls back to Spark's built-in reader and its limitations.

    `json_columns` and `csv` files can also be any size. CSV accepts Spark's reader `options`; those
    that change record boundaries, such as a custom `quote`, limit parallelism to one task per file.
    """
    if file_format == "json":
        return _read_json_records(spark, path, schema, row_column, options)
    if file_format == "json_lines" and not options:
        return _parse_typed_json(read_record_lines(spark, path), schema, row_column)
    if file_format == "json_columns":
        return _read_json_columns(spark, path, schema, row_column, options)
    if file_format == "csv" and supports_csv_options(options):
        return _read_csv(spark, path, schema, row_column, options)
    source, defaults = _TEXT_FORMATS.get(file_format, (file_format, {}))
    df = spark.read.load(path, source, schema, **{**defaults, **options})
    if row_column in df.columns:
        return df

    if file_format == "parquet":
        split = lit(0)
        position = col("_metadata.row_index")
    else:
        split = col("_metadata.file_block_start")
        position = monotonically_increasing_id()
    with_positions = df.withColumns(
        {
            "_source": struct("_metadata.file_path", split.alias("split")),
            "_position": position,
        }
    )
    if file_format != "parquet":
        # Materialize to keep the positions stable and avoid reparsing the text in later passes.
        with_positions = materialize_to_table(with_positions)
    indexed = with_row_index(with_positions, ["_source"], "_position", row_column)
    return indexed.select(*map(quoted, [row_column, *df.columns]))


def _read_json_records(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    row_column: str,
    options: dict[str, str],
) -> DataFrame:
    elements, unreadable_files = read_json_arrays(spark, path, **options)
    if error := unreadable_files.first():
        raise ValueError(f"{error.file} is not a JSON array: {error.problem}.")
    indexed = with_row_index(elements, ["file"], "pos", "index")
    records = indexed.filter(col("text").startswith("{")).select(
        "index", "text", "is_plain"
    )
    return _parse_typed_json(records, schema, row_column)


def _parse_typed_json(
    texts: DataFrame, schema: StructType | None, row_column: str
) -> DataFrame:
    """Parse each `text` into typed columns, preceded by the row index.

    Any partition columns in `folders` are included and override fields of the same name.
    """
    passthrough_columns = texts.drop("text", "is_plain").columns
    # The few records that Spark cannot read losslessly are parsed once, into a map of their values.
    parsed = get(
        json_values.parse_json_in_python(array("text"), json_values.OBJECT_SCHEMA), 0
    )
    plain_df = texts.filter("is_plain")
    fallback_df = materialize_to_table(
        texts.filter("not is_plain").select(
            *passthrough_columns, parsed.alias("record")
        )
    )

    schema = schema or _infer_fields(plain_df, fallback_df)
    values = [
        _cast_value(col("record")[field.name], field.dataType) for field in schema
    ]
    records = _parse_plain_records(plain_df, schema).union(
        fallback_df.select(*passthrough_columns, *values)
    )

    columns = {name: col(f"_{idx}") for idx, name in enumerate(schema.names)}
    if "folders" in passthrough_columns:
        columns |= {
            name: col("folders")[name] for name in texts.select("folders.*").columns
        }
    index_columns = [] if row_column in columns else [row_column]
    output_names = resolve_column_names(list(columns), index_columns)
    # Store the fields as top-level columns so that later reads benefit from column pruning.
    fields = (column.alias(output_names[name]) for name, column in columns.items())
    return materialize_to_table(
        records.select(*map(col("index").alias, index_columns), *fields)
    )


def _infer_fields(plain_df: DataFrame, fallback_df: DataFrame) -> StructType:
    """Infer a schema of all record keys, sorted alphabetically, with types that fit all values."""
    cells = plain_df.select(
        explode_outer(parse_json("text").cast("map<string,variant>"))
    )
    value = col("value")
    overflows_bigint = (value["kind"] == "integer") & json_values.as_integer(
        value
    ).isNull()
    kind = when(overflows_bigint, "string").otherwise(value["kind"])
    kinds = cells.select("key", json_values.variant_kind("value").alias("kind")).union(
        fallback_df.select(explode("record")).select("key", kind)
    )
    kinds_by_key = dict(
        kinds.distinct().groupBy("key").agg(collect_set("kind")).dropna().collect()
    )

    def infer_type(observed_kinds: list[str]) -> DataType:
        candidates = (
            data_type
            for data_type, allowed in _JSON_TYPES.items()
            if {*observed_kinds} <= {"null", *allowed}
        )
        return next(candidates, StringType())

    return StructType(
        [
            StructField(key, infer_type(kinds_by_key[key]))
            for key in sorted(kinds_by_key)
        ]
    )


def _parse_plain_records(plain_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse `text` into one column per field, named by position as keys may differ only in case."""
    positional_schema = StructType(
        [StructField(f"_{idx}", field.dataType) for idx, field in enumerate(schema)]
    )
    record = from_json("text", schema).cast(positional_schema.toNullable())
    passthrough_columns = plain_df.drop("text", "is_plain").columns
    parsed = plain_df.select(*passthrough_columns, record.alias("record")).select(
        *passthrough_columns, "record.*"
    )
    variant_columns = [
        field.name for field in positional_schema if field.dataType == VariantType()
    ]
    return parsed.withColumns(
        {name: when(~is_variant_null(name), col(name)) for name in variant_columns}
    )


def _cast_value(value: Column, data_type: DataType) -> Column:
    """Cast a value to `data_type`, or null if incompatible. Any value can be cast to string."""
    if data_type == StringType():
        return value["text"]
    if data_type in (BooleanType(), LongType(), DoubleType()):
        return when(value["kind"].isin(_JSON_TYPES[data_type]), value["text"]).try_cast(
            data_type
        )
    return json_values.as_variant(value).try_cast(data_type)


def _read_json_columns(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    row_column: str,
    options: dict[str, str],
) -> DataFrame:
    """Read one JSON object mapping field to row label to value. The labels become the row index."""
    columns = read_json_columns(
        spark, path, **{"recursiveFileLookup": "true", **options}
    )
    if error := columns.unreadable.first():
        raise ValueError(
            f"{error.file} is not a JSON object of columns: {error.problem}."
        )
    if columns.fields.select("file").distinct().count() > 1:
        raise ValueError(
            f"Row labels are unique within one file only, but {path} is not one file."
        )
    # An inferred type can be cast directly from the text. A declared type may need conversion.
    extract_value = json_values.as_variant if schema else itemgetter("text")
    if not (schema := schema or _infer_columns(columns)):
        raise ValueError(f"There are no columns in {path}.")
    index_columns = [] if row_column in schema.names else [row_column]
    output_names = resolve_column_names(schema.names, index_columns)
    values = [extract_value(col("record")[field.name]) for field in schema]
    typed_columns = [
        value.try_cast(f.dataType).alias(output_names[f.name])
        for value, f in zip(values, schema)
    ]
    return materialize_to_table(
        columns.records().select(*map(col("pos").alias, index_columns), *typed_columns)
    )


def _infer_columns(columns: JsonColumns) -> StructType:
    """Infer a schema in source order, giving each field the narrowest type that fits its values."""
    kind = nullif(json_values.json_type(col("value")), lit("null"))
    is_integer = when(kind.isNotNull(), isnotnull(json_values.as_integer(col("value"))))
    data_type = (
        when(every(is_integer), "bigint")
        .when(every(kind == "number"), "double")
        .when(every(kind == "boolean"), "boolean")
    )
    types = columns.cells.groupBy("name").agg(data_type.alias("data_type"))
    fields = columns.fields.join(types, "name", "left").orderBy("place").collect()
    return StructType(
        [
            StructField(field.name, DataType.fromDDL(field.data_type or "string"))
            for field in fields
        ]
    )


def _read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    row_column: str,
    options: dict[str, str],
) -> DataFrame:
    """Read CSV files, returning the header's columns followed by any partition columns."""
    df = read_csv_rows(spark, path, schema, **options)
    columns = ["row.*"]
    file_listing = spark.read.format("binaryFile").load(path)
    if partition_columns := get_partition_columns(file_listing):
        partition_values = struct(*map(quoted, partition_columns)).alias("folders")
        file_partitions = file_listing.select(
            col("_metadata.file_path").alias("file"), partition_values
        )
        df = lookup_join(df, materialize_to_table(file_partitions), "file")
        columns = [*columns, "folders.*"]
    if row_column not in df.select(*columns).columns:
        df = with_row_index(df, ["file"], "pos", "index")
        columns = [col("index").alias(row_column), *columns]
    return materialize_to_table(df.select(*columns))
