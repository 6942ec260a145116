"""Strict JSON parsing and type conversion, where a bad value never invalidates its whole record.

A parsed value is a struct of `kind` and `text`. This preserves the original JSON type, which a
schema-driven parse discards. The kinds are `null`, `boolean`, `integer`, `real`, `string`, `array`
and `object`; for the last two, `text` holds serialised JSON.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    btrim,
    coalesce,
    concat,
    expr,
    floor,
    inline,
    lit,
    nvl,
    rint,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from placewise.functions.arrays import bind
from placewise.functions.columns import quoted
from placewise.functions.json_parser import parse_documents

VALUE_SCHEMA = "struct<kind string, text string>"
OBJECT_SCHEMA = f"map<string,{VALUE_SCHEMA}>"
NUMBER_KINDS = ("integer", "real")

# Maps the prefix of a variant's type name to its kind. Any other type is a decimal or a double.
_VARIANT_KINDS = """map(
    'STRI', 'string', 'BIGI', 'integer', 'VOID', 'null', 'BOOL', 'boolean', 'ARRA', 'array',
    'OBJE', 'object')"""

# Variants sort their keys. `map_zip_with` restores the source order, since it keeps the key order
# of the first map and matches keys by hash lookup.
_SOURCE_KEYS_SQL = "text -> array_distinct(json_object_keys(text))"
_REORDER_KEYS_SQL = "(keys, sorted) -> map_zip_with(map_from_arrays(keys, keys), sorted, (k, _, x) -> x)"


def with_parsed_json(
    df: DataFrame, documents: Mapping[str, tuple[str, str]], ordered: bool = False
) -> DataFrame:
    """Add an array column `name` of parsed JSON for each `name: (texts, schema)` in `documents`.

    `texts` is a SQL expression for an array of strings. A string parses to null unless all of it is
    a single JSON value matching `schema`. A nested value of the wrong type becomes null without
    affecting the rest of the document.

    Strings are parsed as variants in the JVM. Variants have size, depth and precision limits, so
    failures fall back to `parse_json_in_python`. Both parsers produce the same values.
    If `ordered` is set, the schemas must be maps, and keys are ordered by first occurrence.
    """
    jvm_columns, fallback_columns = [], {}
    for name, (texts, schema) in documents.items():
        parsed = _parse_variants(texts, schema)
        if ordered:
            parsed = f"zip_with(transform({texts}, {_SOURCE_KEYS_SQL}), {parsed}, {_REORDER_KEYS_SQL})"
        jvm_columns.append(expr(parsed).alias(name))
        failed = expr(
            f"zip_with({texts}, {name}, (text, parsed) -> nvl2(parsed, NULL, text))"
        )
        fallback_columns[name] = zip_with(
            name, parse_json_in_python(failed, schema), nvl
        )
    # Using a generator stops the optimiser from copying the JVM parse into downstream filters.
    return (
        df.select("*", inline(array(struct(*jvm_columns)))).withColumns(
            fallback_columns
        )
        if jvm_columns
        else df
    )


def parse_json_in_python(texts: Column, schema: str) -> Column:
    """Parse an array of JSON strings with an Arrow UDF, preserving key order."""
    data_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(data_type)

    @arrow_udf(ArrayType(data_type))
    def parse_json(lists: pa.Array) -> pa.Array:
        parsed = parse_documents(lists.values, arrow_type)
        return pa.ListArray.from_arrays(lists.offsets, parsed)

    return parse_json(texts)


def is_single_json_value(text: Column) -> Column:
    """Check that the whole string parses as one value. Spark's parser ignores trailing text."""
    marker = xxhash64(text)
    pair = try_parse_json(concat(lit("["), text, lit(","), marker, lit("]")))
    return try_variant_get(pair, "$[1]", "bigint").eqNullSafe(marker)


def to_json_value(kind: str, column: Column) -> Column:
    """Convert a typed column to a parsed value struct, preserving nulls."""
    value = struct(lit(kind).alias("kind"), column.cast("string").alias("text"))
    return bind(value, lambda bound: when(bound["text"].isNotNull(), bound))


def json_type(value: Column) -> Column:
    """Return the JSON type: `null`, `boolean`, `number`, `string`, `array` or `object`."""
    return when(value["kind"].isin(*NUMBER_KINDS), "number").otherwise(value["kind"])


def variant_kind(column_name: str) -> Column:
    """Return the kind of the value in a variant column."""
    return expr(_variant_kind_sql(quoted(column_name)))


def as_string(value: Column) -> Column:
    """Return a decoded JSON string, or null for any other value."""
    return _text_if_kind(value, "string")


def as_boolean(value: Column) -> Column:
    """Return a JSON boolean, or null for any other value."""
    return _text_if_kind(value, "boolean").cast("boolean")


def as_integer(value: Column) -> Column:
    """Return a JSON integer that fits in a bigint, or null for any other value."""
    return _text_if_kind(value, "integer").try_cast("bigint")


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other value."""
    return _text_if_kind(value, *NUMBER_KINDS).try_cast("double")


def as_whole_number(value: Column) -> Column:
    """Cast a whole number (including `2.0`) or digit string to bigint if it fits, else null."""
    text = value["text"]
    approx = _text_if_kind(value, "real").try_cast("double")
    is_digits = btrim(as_string(value), lit("0123456789")) == ""
    exact = text.try_cast("decimal(38,19)")
    return (
        when((value["kind"] == "integer") | is_digits, text.try_cast("bigint"))
        .when(approx == 0, 0)
        .when(
            (approx == rint(approx)) & (exact == floor(exact)), exact.try_cast("bigint")
        )
    )


def as_name(value: Column) -> Column:
    """Return a JSON string or integer as a string, or null for any other value."""
    return _text_if_kind(value, "string", "integer")


def as_variant(value: Column) -> Column:
    """Convert a non-null value to a variant, keeping its JSON text if it cannot be held exactly."""
    text = value["text"]
    would_round = value["kind"].isin(*NUMBER_KINDS) & text.rlike(
        "[0-9.]{39}|[0-9.]{19}[eE]"
    )
    parsed = when((value["kind"] != "string") & ~would_round, try_parse_json(text))
    return coalesce(parsed, text.cast("variant"))


def _text_if_kind(value: Column, *kinds: str) -> Column:
    return when(value["kind"].isin(*kinds), value["text"])


def _parse_variants(texts: str, schema: str) -> str:
    """Build the SQL expression that parses an array of JSON strings as variants.

    SQL is used because building this many lambdas with the Column API takes longer than running a
    small job.
    """
    variant_schema = schema.replace(VALUE_SCHEMA, "variant")
    data_type = DataType.fromDDL(variant_schema)
    # Spark's parser stops after the first value and ignores what follows. Parsing the array
    # `[text, marker]` detects trailing text, because the marker is then not the second element.
    steps = [
        "struct(try_parse_json('[' || x || ',' || xxhash64(x) || ']') pair, xxhash64(x) marker)",
        f"""CASE WHEN try_variant_get(x.pair, '$[1]', 'bigint') = x.marker
            THEN try_cast(try_variant_get(x.pair, '$[0]') AS {variant_schema}) END""",
        _variant_to_struct_sql("x", data_type),
        f"if({_has_rounded_number('x', data_type)}, NULL, x)",
    ]
    for step in steps:
        texts = f"transform({texts}, x -> {step})"
    return texts


def _variant_to_struct_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"transform({value}, x -> {_variant_to_struct_sql('x', data_type.elementType)})"
    if isinstance(data_type, MapType):
        return f"transform_values({value}, (_, x) -> {_variant_to_struct_sql('x', data_type.valueType)})"
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"{_variant_to_struct_sql(f'{value}.{quoted(f.name)}', f.dataType)} AS {quoted(f.name)}"
            for f in data_type
        )
    else:
        fields = f"{_variant_kind_sql(value)} AS kind, string({value}) AS text"
    return f"nvl2({value}, struct({fields}), NULL)"


def _variant_kind_sql(variant: str) -> str:
    return f"coalesce({_VARIANT_KINDS}[left(schema_of_variant({variant}), 4)], 'real')"


def _has_rounded_number(value: str, data_type: DataType) -> str:
    """Build a SQL predicate for whether a variant may have rounded or retyped any number.

    It covers reals rounded to whole numbers and integers converted to reals.
    """
    if isinstance(data_type, ArrayType):
        return (
            f"exists({value}, x -> {_has_rounded_number('x', data_type.elementType)})"
        )
    if isinstance(data_type, MapType):
        return f"exists(map_values({value}), x -> {_has_rounded_number('x', data_type.valueType)})"
    if isinstance(data_type, StructType):
        predicates = (
            _has_rounded_number(f"{value}.{quoted(f.name)}", f.dataType)
            for f in data_type
        )
        return " OR ".join(predicates)
    may_be_rounded = (
        f"abs(double({value}.text)) >= {2**53} OR endswith({value}.text, '.0')"
    )
    return f"if({value}.kind = 'real', {may_be_rounded}, false)"
