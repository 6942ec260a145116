"""Test the text normalization functions against Python's string functions."""

import sys

from hypothesis import given, settings
from hypothesis import strategies as st

from placewise.functions.text import (
    fold_key,
    lookup_key,
    slugify,
    title_case,
    transliterate,
)
from tests.helpers import get_physical_plan, table
from tests.plain import text as plain


def compute_text_forms(spark, texts):
    return table(spark, [(text,) for text in texts], "text string").select(
        fold_key("text"),
        transliterate("text"),
        title_case(transliterate("text")),
        slugify("text"),
        lookup_key("text"),
    )


def expected_text_forms(text):
    ascii_text = plain.transliterate(text)
    return (
        plain.fold(text),
        ascii_text,
        ascii_text.title(),
        plain.slug(text),
        text.lower().rstrip(),
    )


def test_normalizes_example_strings(spark):
    assert compute_text_forms(
        spark, ["Pingo-d’Água 1º", " Straße\xa0\t", "", None]
    ).collect() == [
        (
            "pingo-dagua 1o",
            "Pingo-d'Agua 1o",
            "Pingo-D'Agua 1O",
            "pingo-d'agua-1o",
            "pingo-d’água 1º",
        ),
        (" strae \t", " Strasse \t", " Strasse \t", "-strasse-\t", " straße"),
        ("",) * 5,
        (None,) * 5,
    ]


def test_ascii_conversion_matches_python_for_all_unicode_characters(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    texts = [
        "|".join(characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    df = table(spark, [(text,) for text in texts], "text string").repartition(8)
    for text, *actual in df.select(
        "text", fold_key("text"), transliterate("text")
    ).collect():
        assert actual == [plain.fold(text), plain.transliterate(text)]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(st.characters(max_codepoint=0x52F)), min_size=30, max_size=60))
def test_normalization_matches_python_for_arbitrary_text(spark, texts):
    assert compute_text_forms(spark, texts).collect() == [
        expected_text_forms(text) for text in texts
    ]


def test_lookup_key_strips_same_whitespace_as_python(spark):
    characters = [chr(code) for code in range(0x10000) if not 0xD800 <= code <= 0xDFFF]
    whitespace_df = table(spark, zip(characters), "text string").filter(
        lookup_key("text") == ""
    )
    assert {row.text for row in whitespace_df.collect()} == set(
        filter(str.isspace, characters)
    )


def test_normalization_uses_no_python_udfs(spark):
    df = spark.range(1).selectExpr("string(id) AS text")
    assert "Python" not in get_physical_plan(
        df.select(fold_key("text"), slugify("text"), lookup_key("text"))
    )
