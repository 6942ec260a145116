"""Expand extra fields, whose names are not known in advance, into typed columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    every,
    explode,
    expr,
    lit,
    map_filter,
    nvl,
    transform_values,
    when,
)

from placewise.functions import json_values
from placewise.functions.columns import quoted, sql_string_literal
from placewise.sources.listing_files import EXTRA_FIELDS_KEY

# Catch-all column for the fields that the caller does not expand into their own columns.
OTHER_FIELDS = "other_fields"

# The JSON types accepted by each primitive SQL type. Any other type is cast via a variant.
_JSON_TYPES_BY_SQL_TYPE = {
    "string": "'string'",
    "boolean": "'boolean'",
    "bigint": "'integer'",
    "double": "'integer', 'real'",
}


def discover_fields(
    records: DataFrame, most_common: int | None = None
) -> dict[str, str]:
    """Map each extra field that is non-null in any record to a type that fits all its values.

    The number of fields is unbounded unless `most_common` limits it to the most frequent ones.
    """
    cells = records.select(explode(EXTRA_FIELDS_KEY)).filter(
        col("value.kind") != "null"
    )
    fields = cells.groupBy("key").agg(
        _infer_narrowest_type(col("value")), count("*").alias("count")
    )
    if most_common is not None:
        fields = fields.orderBy(desc("count"), "key").limit(most_common)
    return dict(sorted(fields.drop("count").collect()))


def expand_fields(
    records: DataFrame,
    fields: Mapping[str, str],
    reserved: Iterable[str] = (),
    keeps_others: bool = False,
) -> DataFrame:
    """Replace the extra fields map with one column of the given type for each entry in `fields`.

    Missing values, nulls, empty strings and type mismatches become null. Columns are named by
    `resolve_column_names`. With `keeps_others`, the remaining values are kept in `OTHER_FIELDS`, a
    map of variants. This suits field names that are really data, such as dates or IDs.
    """
    base_columns = records.drop(EXTRA_FIELDS_KEY).columns
    catch_all = [OTHER_FIELDS] if keeps_others else []
    column_names = resolve_column_names(fields, [*base_columns, *reserved, *catch_all])
    columns = [
        _cast_field(field, fields[field], name) for field, name in column_names.items()
    ]
    if keeps_others:
        remaining = map_filter(
            EXTRA_FIELDS_KEY,
            lambda key, value: ~key.isin(*fields) & ~_is_missing(value),
        )
        variants = transform_values(
            remaining, lambda _, value: json_values.as_variant(value)
        )
        columns.append(variants.alias(OTHER_FIELDS))
    return records.select(*map(quoted, base_columns), *columns)


def resolve_column_names(
    fields: Iterable[str], reserved: Iterable[str]
) -> dict[str, str]:
    """Map fields to unique column names, appending underscores on case-insensitive collisions."""
    used_names = {name.lower() for name in ("", *reserved)}
    column_names = {}
    # Lowercase names are the norm, so they take priority in a collision.
    for field in sorted(fields, key=lambda name: name != name.lower()):
        name = field
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        column_names[field] = name
    return column_names


def _infer_narrowest_type(value: Column) -> Column:
    """Aggregate a field's values into the name of the narrowest type that fits them all.

    Objects, arrays and mixed types resolve to `variant`. Nulls and empty strings are ignored.
    """

    def all_match(condition: Column) -> Column:
        return every(coalesce(_is_missing(value) | condition, lit(False)))

    is_exact_double = (value["kind"] == "real") | (
        F.abs(json_values.as_number(value)) < 2**53
    )
    return (
        when(all_match(value["kind"] == "string"), "string")
        .when(all_match(value["kind"] == "boolean"), "boolean")
        .when(all_match(json_values.as_integer(value).isNotNull()), "bigint")
        .when(all_match(is_exact_double), "double")
        .otherwise("variant")
    )


def _cast_field(field: str, data_type: str, column_name: str) -> Column:
    """Extract an extra field and cast it to `data_type`.

    Primitive types use a SQL string, as building thousands of columns with the Column API is slow.
    """
    value_sql = f"{EXTRA_FIELDS_KEY}[{sql_string_literal(field)}]"
    if data_type in _JSON_TYPES_BY_SQL_TYPE:
        is_castable = f"{value_sql}.kind IN ({_JSON_TYPES_BY_SQL_TYPE[data_type]}) AND {value_sql}.text > ''"
        return expr(
            f"try_cast(if({is_castable}, {value_sql}.text, NULL) AS {data_type}) AS {quoted(column_name)}"
        )
    cast_value = json_values.as_variant(expr(value_sql)).try_cast(data_type)
    return when(~_is_missing(expr(value_sql)), cast_value).alias(column_name)


def _is_missing(value: Column) -> Column:
    return nvl(value["text"], lit("")) == ""
