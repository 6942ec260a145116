"""Tests that token counts match the `tokenizers` library."""

import random
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from placewise.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY
from placewise.llm.models import resolve_tokenizer_path
from placewise.llm.token_counts import TokenCounter, count_tokens
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    sample_rows,
)

FRAGMENTS = [*" \n\t\xa0\x85'aé0=.,", "  ", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path(BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def counter(vocabulary):
    return TokenCounter(vocabulary)


@pytest.fixture(scope="module")
def plain_count(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_counts_match_reference_for_arbitrary_texts(counter, plain_count, texts):
    assert counter.count(pa.array(texts)).tolist() == list(map(plain_count, texts))


@pytest.mark.parametrize(
    "alphabet", [string.ascii_lowercase, string.digits, "東京都é", "=-"]
)
def test_count_matches_reference_for_very_long_word(counter, plain_count, alphabet):
    word = "".join(random.Random(0).choices(alphabet, k=100_000))
    assert counter.count(pa.array([word])).tolist() == [plain_count(word)]


def test_counts_match_reference_for_edge_case_and_sample_rows(
    spark, data_root, vocabulary, plain_count
):
    rows = (
        EDGE_CASE_ROWS
        + sample_rows(data_root, scale="sf0.001")
        + [(1, generate_text(500_000, "huge"))]
    )
    expected = [
        (doc_id, len((text or "").encode()), plain_count(text)) for doc_id, text in rows
    ]
    assert to_multiset(
        count_tokens(documents(spark, rows), vocabulary).collect()
    ) == to_multiset(expected)


def test_plan_prunes_columns_and_avoids_shuffle(spark, data_root, vocabulary):
    docs_df = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    plan = get_physical_plan(count_tokens(docs_df, vocabulary))
    assert "Exchange" not in plan and "struct<doc_id:bigint,text:string>" in plan


def test_handles_empty_table_and_rejects_non_byte_level_vocabulary(spark, vocabulary):
    assert count_tokens(documents(spark, []), vocabulary).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(resolve_tokenizer_path(WORD_VOCABULARY))
