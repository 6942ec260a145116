"""Clean raw listings. Apart from the column profile, every step is a filter or projection."""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnan,
    isnull,
    lit,
    nullif,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from placewise.config import ESTIMATE_COLUMNS, LISTING_RULES, ListingRules
from placewise.functions.columns import quoted, require_columns

_FLOAT_TYPES = (FloatType, DoubleType)
_PROBE_ROWS = 1000


def clean(raw_df: DataFrame, rules: ListingRules = LISTING_RULES) -> DataFrame:
    """Apply `clean_rows` and drop the columns returned by `find_empty_columns`."""
    return clean_rows(raw_df, rules).drop(*find_empty_columns(raw_df, rules))


def find_empty_columns(
    raw_df: DataFrame, rules: ListingRules = LISTING_RULES
) -> list[str]:
    """Return the columns that cleaning drops because they are entirely null or NaN.

    The check runs after test records are removed and before empty strings become null. A column
    populated only in test records is therefore dropped, while a column of empty strings is kept.
    """
    filtered_df = exclude_ids(raw_df, rules.id_column, rules.excluded_ids)
    pruned_df = drop_empty_columns(
        filtered_df, [*rules.required_columns, *rules.loader_columns, *ESTIMATE_COLUMNS]
    )
    return [name for name in raw_df.columns if name not in pruned_df.columns]


def clean_rows(raw_df: DataFrame, rules: ListingRules = LISTING_RULES) -> DataFrame:
    """Drop test records and rows without a city, decode codes and set missing values to null.

    The city filter also removes empty rows, avoiding a separate filter that reads every column.
    """
    require_columns(raw_df, rules.required_columns)
    cleaned_df = (
        exclude_ids(raw_df, rules.id_column, rules.excluded_ids)
        .transform(require_values, [rules.city_column])
        .transform(blank_to_null)
        .transform(unify_missing)
        .transform(cast_text, [rules.city_column, rules.neighbourhood_column])
    )
    for name, labels in rules.codes.items():
        cleaned_df = decode_codes(cleaned_df, name, labels)
    return cleaned_df


def get_rejected_rows(
    raw_df: DataFrame, rules: ListingRules = LISTING_RULES
) -> DataFrame:
    """Return the rows cleaning drops, with a `reason`: `excluded_id`, `empty_row` or `no_city`."""
    require_columns(raw_df, rules.required_columns)
    reason = (
        when(~_is_allowed(raw_df, rules.id_column, rules.excluded_ids), "excluded_id")
        .when(
            _is_empty_row(raw_df, [rules.row_column, *rules.loader_columns]),
            "empty_row",
        )
        .otherwise("no_city")
    )
    return raw_df.filter(~is_valid_row(raw_df, rules)).withColumn("reason", reason)


def is_valid_row(raw_df: DataFrame, rules: ListingRules = LISTING_RULES) -> Column:
    """Return a non-null predicate that is true for the rows that cleaning keeps."""
    is_allowed = _is_allowed(raw_df, rules.id_column, rules.excluded_ids)
    return is_allowed & _has_value(raw_df.schema[rules.city_column])


def profile_columns(
    raw_df: DataFrame, rules: ListingRules = LISTING_RULES
) -> DataFrame:
    """Count missing, empty and populated values per column in one pass, excluding test records."""
    require_columns(raw_df, rules.required_columns)

    def build_column_stats(field: StructField) -> Column:
        is_string = isinstance(field.dataType, StringType)
        is_empty = col(quoted(field.name)) == "" if is_string else lit(False)
        return struct(
            lit(field.name).alias("column_name"),
            count_if(_is_missing(field)).alias("n_missing"),
            count_if(is_empty).alias("n_empty"),
            count_if(_has_value(field)).alias("n_values"),
        )

    skipped_columns = [rules.row_column, *rules.loader_columns]
    counts = array(
        *(
            build_column_stats(field)
            for field in raw_df.schema
            if field.name not in skipped_columns
        )
    )
    is_all_missing = col("n_empty") + col("n_values") == 0
    return (
        exclude_ids(raw_df, rules.id_column, rules.excluded_ids)
        .agg(counts.alias("counts"))
        .select(inline("counts"))
        .withColumn(
            "dropped", is_all_missing & ~col("column_name").isin(rules.required_columns)
        )
    )


def exclude_ids(df: DataFrame, column: str, ids: Collection[int]) -> DataFrame:
    """Drop the rows whose `column` is in `ids`. Rows with a null ID are kept."""
    return df.filter(_is_allowed(df, column, ids))


def drop_empty_rows(
    df: DataFrame, ignored_columns: Collection[str] = ("row_idx",)
) -> DataFrame:
    """Drop the rows that are null or NaN in every column except `ignored_columns`."""
    return df.filter(~_is_empty_row(df, ignored_columns))


def drop_empty_columns(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Drop the columns that are null or NaN in every row, except those in `keep`.

    A single value rules a column out, so sampling the first rows eliminates most candidates. The
    full scan then reads only the remaining columns.
    """
    candidates = [field for field in df.schema if field.name not in keep]
    if candidates:
        missing_flags = array(*map(_is_missing, candidates))
        sample = [row[0] for row in df.select(missing_flags).take(_PROBE_ROWS)]
        candidates = [
            field for i, field in enumerate(candidates) if all(row[i] for row in sample)
        ]
    if candidates:
        non_missing_counts = df.agg(
            *(count_if(~_is_missing(field)) for field in candidates)
        ).first()
        candidates = [
            field for field, count in zip(candidates, non_missing_counts) if count == 0
        ]
    return df.drop(*(field.name for field in candidates))


def decode_codes(df: DataFrame, column: str, labels: Mapping[int, str]) -> DataFrame:
    """Map codes to their labels and cast unmapped values to strings.

    Codes are compared numerically, since exports may also write 1 as `1.0` or `"1"`.
    """
    code = col(quoted(column))
    text = code.cast("string")
    if not isinstance(df.schema[column].dataType, IntegralType):
        code, text = code.try_cast("double"), regexp_replace(
            text, r"^(-?[0-9]+)\.0+\z", "$1"
        )
    label_exprs = [when(code == number, label) for number, label in labels.items()]
    return df.withColumn(column, coalesce(*label_exprs, text))


def blank_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every column. Whitespace-only strings are preserved."""
    empty_string = lit("")
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: nullif(quoted(name), empty_string) for name in string_columns}
    )


def unify_missing(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {
            field.name: when(~isnan(quoted(field.name)), col(quoted(field.name)))
            for field in df.schema
            if isinstance(field.dataType, _FLOAT_TYPES)
        }
    )


def require_values(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the rows that are null, NaN or empty in any of the `columns`."""
    return reduce(
        lambda acc, name: acc.filter(_has_value(df.schema[name])), columns, df
    )


def cast_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast `columns` to strings, in case the reader inferred a numeric type for names."""
    non_string_columns = [
        name for name in columns if not isinstance(df.schema[name].dataType, StringType)
    ]
    return df.withColumns(
        {name: col(quoted(name)).cast("string") for name in non_string_columns}
    )


def _is_allowed(df: DataFrame, column: str, excluded_ids: Collection[int]) -> Column:
    if not excluded_ids:
        return lit(True)
    value = col(quoted(column))
    if not isinstance(df.schema[column].dataType, NumericType):
        value = value.try_cast("double")
    return value.isNull() | ~value.isin(*excluded_ids)


def _is_missing(field: StructField) -> Column:
    name = quoted(field.name)
    if isinstance(field.dataType, _FLOAT_TYPES):
        return isnull(name) | isnan(name)
    return isnull(name)


def _has_value(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return ~_is_missing(field) & (col(quoted(field.name)) != "")
    return ~_is_missing(field)


def _is_empty_row(df: DataFrame, ignored_columns: Collection[str]) -> Column:
    missing_flags = (
        _is_missing(field) for field in df.schema if field.name not in ignored_columns
    )
    return reduce(operator.and_, missing_flags, lit(True))
