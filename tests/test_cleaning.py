"""Unit tests for the individual cleaning steps."""

import math

import pytest

from placewise.config import ListingRules
from placewise.operators import cleaning
from tests.helpers import get_physical_plan, table

CORE_SCHEMA = (
    "row_idx int, id int, id_modalidade int, status int, cidade string, bairro string"
)


def values(df):
    return [row[0] for row in df.collect()]


def test_exclude_ids_keeps_nulls_and_parses_string_ids(spark):
    df = table(spark, [("14",), ("14.0",), ("2",), ("s/n",), (None,)], "id string")
    assert values(cleaning.exclude_ids(df, "id", [14])) == ["2", "s/n", None]


def test_drop_empty_rows_drops_null_and_nan_but_keeps_empty_strings(spark):
    rows = [(1, None, math.nan), (2, "", None), (3, None, 0.0)]
    non_empty_df = cleaning.drop_empty_rows(
        table(spark, rows, "row_idx int, a string, b double")
    )
    assert values(non_empty_df) == [2, 3]


def test_keeps_column_populated_only_in_last_row(spark):
    df = spark.range(5000).selectExpr(
        "if(id = 4999, 1, NULL) AS late", "double('NaN') AS nan", "int(NULL) AS kept"
    )
    assert cleaning.drop_empty_columns(df, keep=["kept"]).columns == ["late", "kept"]


def test_empty_column_check_ignores_test_records_and_counts_empty_strings_as_values(
    spark,
):
    rows = [
        (0, 0, 1, 1, "Ipira", "Centro", "x", ""),
        (1, 2, None, None, "Ipira", None, None, ""),
    ]
    cleaned_df = cleaning.clean(
        table(spark, rows, f"{CORE_SCHEMA}, legado string, obs string")
    )
    assert cleaned_df.columns[-2:] == ["bairro", "obs"]
    assert cleaned_df.collect() == [(1, 2, None, None, "Ipira", None, None)]


@pytest.mark.parametrize(
    ("data_type", "codes", "decoded"),
    [
        ("bigint", [1, 9, None], ["Venda", "9", None]),
        ("double", [1.0, 9.0, 1.5], ["Venda", "9", "1.5"]),
        ("string", ["1.0", "9", "troca"], ["Venda", "9", "troca"]),
    ],
)
def test_codes_are_compared_as_numbers(spark, data_type, codes, decoded):
    df = table(spark, [(code,) for code in codes], f"code {data_type}")
    assert values(cleaning.decode_codes(df, "code", {1: "Venda"})) == decoded


def test_handles_special_characters_in_column_names_and_numeric_places(spark):
    ddl = "n int, `a.b` int, `c d` string, `e.` string"
    df = table(spark, [(1, 12, " ", ""), (2, None, "", "")], ddl)
    cleaned_df = cleaning.clean(df, ListingRules.places_only("n", "a.b", "c d"))
    assert cleaned_df.collect() == [(1, "12", " ", None)]


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="absent: status, bairro"):
        cleaning.clean(table(spark, [], CORE_SCHEMA).drop("status", "bairro"))


def test_clean_rows_allows_predicate_pushdown_and_column_pruning(spark, odd):
    listings_df = spark.read.parquet(f"{odd.folder}/listings.parquet")
    plan = get_physical_plan(cleaning.clean_rows(listings_df).select("cidade"))
    assert "ReadSchema: struct<id:bigint,cidade:string>" in plan
    assert "Not(In(id, [0,1,14,15]))" in plan and "Not(EqualTo(cidade,))" in plan
    assert "Exchange" not in plan
