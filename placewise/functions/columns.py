"""Small helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import create_map, explode, from_json, lit, to_date, trunc
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Backtick-quote a column name, so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Return `text` as a SQL string literal, hex-encoded so that nothing needs escaping."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def collection_literal(value: object, data_type: str) -> Column:
    """Build a literal from a list or dict. `F.lit` would make one JVM call per element."""
    return from_json(lit(json.dumps(value, ensure_ascii=False)), data_type)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a `ValueError` listing any required columns that are missing from `df`."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"Required columns are absent: {', '.join(missing_columns)}. "
            f"The table has: {', '.join(df.columns)}."
        )


def select_or_null(
    df: DataFrame, columns: Iterable[str], optional_ddl: str
) -> DataFrame:
    """Select `columns`, adding typed nulls for fields of `optional_ddl` missing from `df`."""
    missing_fields = [
        field
        for field in StructType.fromDDL(optional_ddl)
        if field.name not in df.columns
    ]
    null_columns = {
        field.name: lit(None).cast(field.dataType) for field in missing_fields
    }
    return df.withColumns(null_columns).select(*columns)


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return trunc(to_date(timestamp), "month")


def explode_place_fields(city: Column, neighbourhood: Column) -> Column:
    """Unpivot each row into two: `("cidade", city)` and `("bairro", neighbourhood)`."""
    return explode(create_map(lit("cidade"), city, lit("bairro"), neighbourhood))
