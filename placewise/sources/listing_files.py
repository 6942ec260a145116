"""Parse raw listing exports from `(file_id, layout, body)` rows or a folder of files.

Four layouts are supported: `records` (a JSON array of objects), `columns` (a JSON object mapping
field to row label to value), `lines` (one JSON object per line) and `csv`. Each is first split into
entries holding a record's untyped values, so all layouts share one casting step and one quarantine.
This takes a single scan with no shuffle, and also works on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    expr,
    flatten,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    map_zip_with,
    nvl,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from placewise.functions import csv_values, json_values
from placewise.functions.arrays import bind
from placewise.functions.columns import collection_literal, quoted
from placewise.operators.lookup import lookup_join
from placewise.operators.ordinals import with_ordinal, with_row_index
from placewise.session import TASK_BYTES, get_size_limit
from placewise.sources.folders import (
    assign_file_ids,
    find_matching_paths,
    read_text_files,
)
from placewise.sources.json_arrays import read_json_arrays
from placewise.sources.json_columns import ROW_LABEL_PATTERN, read_json_columns
from placewise.sources.json_ranges import exclude_unreadable_files
from placewise.sources.text_records import is_supported_separator, read_text_records
from placewise.storage.outputs import publish_table
from placewise.storage.scratch import materialize_to_table

LAYOUTS = ("records", "columns", "lines", "csv")

# The column that maps a record's undeclared fields to their untyped values.
EXTRA_FIELDS_KEY = "_further"

# The fields of a listing record with their types, and the CSV header for each field.
RECORD_FIELDS = {
    "id": "bigint",
    "id_modalidade": "bigint",
    "status": "bigint",
    "cidade": "string",
    "bairro": "string",
    "preco": "double",
}
CSV_HEADERS = {
    "id": "codigo",
    "id_modalidade": "modalidade",
    "status": "situacao",
    "cidade": "municipio",
    "bairro": "localidade",
    "preco": "valor",
    "descricao": "texto",
}

# A task that parses a whole file needs several times the file size in memory.
_PARSING_OVERHEAD = 8

_JSON_READERS = {
    "bigint": json_values.as_whole_number,
    "double": json_values.as_number,
    "string": json_values.as_name,
}
_CSV_NUMBERS = {
    "bigint": ("integer", csv_values.as_whole_number),
    "double": ("real", csv_values.as_number),
}


@dataclass(frozen=True)
class ExportSchema:
    """The fields to read, each `bigint`, `double` or `string`, and their CSV header names.

    A field missing from `csv_headers` is looked up by its own name. If `keeps_further` is set,
    undeclared fields are also read, into the `EXTRA_FIELDS_KEY` column.
    """

    fields: Mapping[str, str] = field(default_factory=lambda: RECORD_FIELDS)
    csv_headers: Mapping[str, str] = field(default_factory=lambda: CSV_HEADERS)
    csv_separator: str = ";"
    keeps_further: bool = False

    @property
    def untyped(self) -> str:
        """The DDL type of an untyped record: a map of all fields, or a struct of declared ones."""
        fields_ddl = ", ".join(
            f"{quoted(name)} {json_values.VALUE_SCHEMA}" for name in self.fields
        )
        return (
            json_values.OBJECT_SCHEMA if self.keeps_further else f"struct<{fields_ddl}>"
        )

    def record(self, names: Column, values: Column) -> Column:
        """Build an `untyped` record. `names` must be the declared fields unless extras are kept."""
        if self.keeps_further:
            return map_from_arrays(names, values)
        fields = list(enumerate(self.fields))
        return bind(
            values, lambda row: struct(*(row[idx].alias(name) for idx, name in fields))
        )


EXPORT_SCHEMA = ExportSchema()

# Result of splitting large files: `(file, pos, record, text)` rows, and each unreadable `file`.
_SplitResult = tuple[DataFrame, DataFrame]


def read_export_folder(
    spark: SparkSession,
    folder: str,
    layout: str | None = None,
    left_out: Column | bool = False,
) -> DataFrame:
    """Read a folder of export files. `layout` defaults to the name of each file's subfolder."""
    layout_column = (lit(layout) if layout else col("subfolder")).alias("layout")
    return read_text_files(spark, folder, left_out).select(
        "file_id", layout_column, "body"
    )


def load_records(
    files: DataFrame,
    quarantine_path: str,
    layouts: Collection[str] = LAYOUTS,
    schema: ExportSchema = EXPORT_SCHEMA,
) -> DataFrame:
    """Parse the files once, write what cannot be read to a quarantine, and return the records."""
    parsed = materialize_to_table(parse_files(files, layouts, schema))
    publish_table(get_rejected_records(parsed), quarantine_path)
    return get_valid_records(parsed)


def load_folder(
    spark: SparkSession,
    folder: str,
    quarantine_path: str,
    schema: ExportSchema = EXPORT_SCHEMA,
) -> DataFrame:
    """Like `load_records`, for files laid out as `<layout>/<file_id>.<extension>`.

    The first column, `row_idx`, numbers the records by `file_id` and then `pos`. Files too large
    for a single task are read in byte ranges, so there is no file size limit.
    """
    splitters = {
        "records": _split_large_arrays,
        "columns": _split_large_columns,
        "lines": _split_large_lines,
    }
    if is_supported_separator(schema.csv_separator):
        splitters["csv"] = _split_large_csv
    is_splittable = col("_metadata.file_path").rlike(
        rf"/(?:{'|'.join(splitters)})/[^/]*\z"
    )
    max_file_bytes = get_size_limit(spark, TASK_BYTES) // _PARSING_OVERHEAD
    is_large = is_splittable & (col("_metadata.file_size") > max_file_bytes)
    small_files = read_export_folder(spark, folder, left_out=is_large)
    parsed = materialize_to_table(parse_files(small_files, LAYOUTS, schema))
    large_paths = find_matching_paths(spark, folder, is_large)
    for layout, split in splitters.items():
        if paths := [path for path in large_paths if path.split("/")[-2] == layout]:
            entries = _build_large_file_entries(*split(spark, paths, schema), layout)
            parsed = parsed.union(_cast_entries(entries, LAYOUTS, schema))
    publish_table(get_rejected_records(parsed), quarantine_path)
    indexed = with_row_index(parsed.filter(isnull("problem")), ["file_id"], "_nth")
    return indexed.select("row_idx", *map(quoted, get_valid_records(parsed).columns))


def parse_files(
    files: DataFrame,
    layouts: Collection[str] = LAYOUTS,
    schema: ExportSchema = EXPORT_SCHEMA,
) -> DataFrame:
    """Return one row per valid record, rejected record or unreadable file.

    See `get_valid_records` and `get_rejected_records`.
    """
    return _cast_entries(split_files(files, layouts, schema), layouts, schema)


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records with `file_id`, `pos` and the declared fields."""
    return parsed.filter(isnull("problem")).drop("problem", "raw_text", "_nth")


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return rejected `(file_id, pos, problem, raw_text)` rows; `pos` is null for a whole file."""
    return parsed.filter(isnotnull("problem")).select(
        "file_id", "pos", "problem", "raw_text"
    )


def split_files(
    files: DataFrame,
    layouts: Collection[str] = LAYOUTS,
    schema: ExportSchema = EXPORT_SCHEMA,
) -> DataFrame:
    """Split files into `(file_id, layout, pos, record, raw_text)`, with `record` still untyped.

    `record` is null for an invalid entry. A file that cannot be split, or whose layout is not in
    `layouts`, yields one row with a null `pos` and its full text. `_nth` numbers a file's records.
    """
    body, null = col("body"), lit(None)
    lines_sql = r"split(body, '\r?\n')"
    json_specs = {
        "records": ("array(body)", f"array<{schema.untyped}>"),
        "columns": ("array(body)", f"map<string,{json_values.OBJECT_SCHEMA}>"),
        "lines": (lines_sql, schema.untyped),
    }
    splitters = {
        "records": lambda: transform(
            get("records", 0), lambda item, pos: _build_entry(pos, item)
        ),
        "columns": lambda: _split_columns(get("columns", 0), schema),
        "lines": lambda: _split_lines(expr(lines_sql), col("lines")),
        "csv": lambda: _split_csv(body, schema),
    }
    selected_specs = {
        layout: (f"if(layout = '{layout}', {texts_sql}, NULL)", json_schema)
        for layout, (texts_sql, json_schema) in json_specs.items()
        if layout in layouts
    }
    entries = coalesce(
        *(when(col("layout") == layout, splitters[layout]()) for layout in layouts),
        array(_build_entry(null.cast("bigint"), null, body)),
    )
    exploded = posexplode(bind(entries, _order_records_first)).alias("_nth", "entry")
    parsed = json_values.with_parsed_json(
        files.select("file_id", "layout", "body"), selected_specs
    )
    return (
        parsed.select("file_id", "layout", exploded)
        .select("*", "entry.*")
        .drop("entry")
    )


def _split_large_arrays(
    spark: SparkSession, paths: list[str], schema: ExportSchema
) -> _SplitResult:
    elements, unreadable_files = read_json_arrays(spark, paths)
    return (
        _parse_json_records(elements, schema).withColumn("text", _null_string()),
        unreadable_files,
    )


def _split_large_columns(
    spark: SparkSession, paths: list[str], schema: ExportSchema
) -> _SplitResult:
    columns, record = read_json_columns(spark, paths), col("record")
    if not schema.keeps_further:
        record = struct(*(record[name].alias(name) for name in schema.fields))
    return (
        columns.records().withColumns({"record": record, "text": _null_string()}),
        columns.unreadable,
    )


def _split_large_lines(
    spark: SparkSession, paths: list[str], schema: ExportSchema
) -> _SplitResult:
    lines, unreadable_files = _decode_utf8_records(read_text_records(spark, paths))
    return (
        _parse_json_records(lines.filter(col("text").rlike(r"\S")), schema),
        unreadable_files,
    )


def _split_large_csv(
    spark: SparkSession, paths: list[str], schema: ExportSchema
) -> _SplitResult:
    lines, unreadable_files = _decode_utf8_records(
        read_text_records(spark, paths, schema.csv_separator)
    )
    header = _parse_csv_header(col("text"), schema).alias("header")
    headers = materialize_to_table(lines.filter("pos = 0").select("file", header))
    record = _parse_csv_record(col("header"), col("text"), schema)
    data_rows = lookup_join(lines.filter("pos > 0"), headers, "file")
    return (
        data_rows.withColumns({"pos": col("pos") - 1, "record": record}),
        unreadable_files,
    )


def _parse_json_records(texts: DataFrame, schema: ExportSchema) -> DataFrame:
    parsed = json_values.with_parsed_json(
        texts, {"record": ("array(text)", schema.untyped)}
    )
    return parsed.withColumn("record", get("record", 0))


def _decode_utf8_records(records: DataFrame) -> _SplitResult:
    """Decode `bytes` to `text`. Return the records of valid UTF-8 files, and the invalid files."""
    records = records.withColumn("text", col("bytes").cast("string")).drop("bytes")
    unreadable_files = materialize_to_table(
        records.filter(~is_valid_utf8("text")).select("file").distinct()
    )
    return exclude_unreadable_files(records, unreadable_files), unreadable_files


def _null_string() -> Column:
    return lit(None).cast("string")


def _build_large_file_entries(
    records: DataFrame, unreadable_files: DataFrame, layout: str
) -> DataFrame:
    """Build the same entries as `split_files`, but without the text of unreadable files."""
    is_invalid = isnull("record")
    raw_text = when(is_invalid, col("text")).alias("raw_text")
    entries = materialize_to_table(records.select("file", "pos", "record", raw_text))
    gaps = (F.max("pos") - F.min("pos") + 1 - count("*")).alias("gaps")
    # If the valid records have contiguous positions, reuse them as ordinals to avoid a sort.
    if (
        entries.filter(~is_invalid)
        .groupBy("file")
        .agg(gaps)
        .filter("gaps > 0")
        .isEmpty()
    ):
        entries = entries.withColumn("_nth", col("pos"))
    else:
        entries = with_ordinal(entries, ["file", is_invalid, "pos"], "_nth")
    entries = entries.unionByName(
        unreadable_files.select("file"), allowMissingColumns=True
    )
    return assign_file_ids(entries.withColumnRenamed("file", "path")).withColumn(
        "layout", lit(layout)
    )


def _cast_entries(
    entries: DataFrame, layouts: Collection[str], schema: ExportSchema
) -> DataFrame:
    problem = (
        when(~col("layout").isin(*layouts), "unknown_layout")
        .when(isnull("pos"), "unreadable_file")
        .when(isnull("record"), "bad_record")
    )
    record = col("record")
    fields = [
        _JSON_READERS[data_type](record[name]).alias(name)
        for name, data_type in schema.fields.items()
    ]
    if schema.keeps_further:
        extra_fields = map_filter(record, lambda name, _: ~name.isin(*schema.fields))
        fields.append(extra_fields.alias(EXTRA_FIELDS_KEY))
    raw_text = when(record.isNull(), col("raw_text")).alias("raw_text")
    return entries.select(
        "file_id", "pos", *fields, problem.alias("problem"), raw_text, "_nth"
    )


def _build_entry(pos: Column, record: Column, raw_text: Column | None = None) -> Column:
    return struct(
        pos.alias("pos"), record.alias("record"), lit(raw_text).alias("raw_text")
    )


def _order_records_first(entries: Column) -> Column:
    valid_entries = F.filter(entries, lambda entry: entry["record"].isNotNull())
    return concat(
        valid_entries, F.filter(entries, lambda entry: entry["record"].isNull())
    )


def _split_lines(lines: Column, records: Column) -> Column:
    entries = transform(
        lines, lambda line, pos: _build_entry(pos, get(records, pos), line)
    )
    return F.filter(entries, lambda entry: entry["raw_text"].rlike(r"\S"))


def _split_columns(columns: Column, schema: ExportSchema) -> Column:
    empty_map = create_map().cast(json_values.OBJECT_SCHEMA)
    declared_names = collection_literal(list(schema.fields), "array<string>")
    names = map_keys(columns) if schema.keeps_further else declared_names

    def transpose(positions: Column) -> Column:
        # Zipping maps aligns their keys by hash; looking up label by label would be quadratic.
        def align_column(name: Column) -> Column:
            positions_by_label = map_from_arrays(
                positions.cast("array<string>"), positions
            )
            values = coalesce(columns[name], empty_map)
            return map_values(
                map_zip_with(positions_by_label, values, lambda _, __, value: value)
            )

        def build_rows(aligned_columns: Column) -> Column:
            def build_row(pos: Column, idx: Column) -> Column:
                values = transform(aligned_columns, lambda column: get(column, idx))
                return _build_entry(pos, schema.record(names, values))

            return transform(positions, build_row)

        return bind(transform(names, align_column), build_rows)

    # `flatten` returns null if any field is not an object, which marks the file as unreadable.
    labels = array_distinct(flatten(transform(map_values(columns), map_keys)))
    numeric_labels = F.filter(labels, lambda label: label.rlike(ROW_LABEL_PATTERN))
    return bind(sort_array(numeric_labels.cast("array<bigint>")), transpose)


def _split_csv(body: Column, schema: ExportSchema) -> Column:
    def parse_data_lines(header: Column, lines: Column) -> Column:
        def parse_line(line: Column, pos: Column) -> Column:
            return _build_entry(pos, _parse_csv_record(header, line, schema), line)

        return transform(F.slice(lines, 2, array_size(lines)), parse_line)

    def parse_with_header(lines: Column) -> Column:
        return bind(
            _parse_csv_header(get(lines, 0), schema),
            lambda header: parse_data_lines(header, lines),
        )

    return bind(csv_values.records(body, schema.csv_separator), parse_with_header)


def _parse_csv_header(line: Column, schema: ExportSchema) -> Column:
    raw_fields = csv_values.fields(line, schema.csv_separator)
    return _map_header_to_fields(transform(raw_fields, csv_values.as_text), schema)


def _parse_csv_record(header: Column, line: Column, schema: ExportSchema) -> Column:
    """Parse a line into an untyped record, or null if its field count differs from the header's."""

    def parse_cell(name: Column, raw_value: Column) -> Column:
        value = json_values.to_json_value("string", csv_values.as_text(raw_value))
        for data_type, (kind, parse_number) in _CSV_NUMBERS.items():
            matching_fields = [
                field
                for field, field_type in schema.fields.items()
                if field_type == data_type
            ]
            number = json_values.to_json_value(kind, parse_number(raw_value))
            value = when(name.isin(matching_fields), number).otherwise(value)
        return value

    def build_record(fields: Column) -> Column:
        def get_cell(name: Column) -> Column:
            return parse_cell(name, get(fields, array_position(header, name) - 1))

        names = (
            header
            if schema.keeps_further
            else collection_literal(list(schema.fields), "array<string>")
        )
        cells = transform(names, get_cell)
        return when(size(fields) == size(header), schema.record(names, cells))

    return bind(csv_values.fields(line, schema.csv_separator), build_record)


def _map_header_to_fields(header: Column, schema: ExportSchema) -> Column:
    """Map CSV headers to field names, appending `#` and the column position on a name collision."""
    header_by_field = dict(zip(schema.fields, schema.fields)) | dict(schema.csv_headers)
    field_by_header = collection_literal(
        {source: name for name, source in header_by_field.items()}, "map<string,string>"
    )

    def add_position_suffix(name: Column, idx: Column) -> Column:
        return concat_ws("#", nvl(name, lit("")), idx + 1)

    def resolve_name(name: Column, idx: Column) -> Column:
        is_available = ~name.isin(*schema.fields) & ~name.rlike(r"#[0-9]+\z")
        return coalesce(
            field_by_header[name],
            when(is_available, name),
            add_position_suffix(name, idx),
        )

    def deduplicate_names(names: Column) -> Column:
        def suffix_if_duplicate(name: Column, idx: Column) -> Column:
            return when(array_position(names, name) > idx, name).otherwise(
                add_position_suffix(name, idx)
            )

        return transform(names, suffix_if_duplicate)

    return bind(transform(header, resolve_name), deduplicate_names)
