"""Test that chunking is lossless and that the chunk cache is correct regardless of its capacity."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placewise.llm import chunks
from placewise.llm.chunks import ChunkCache, split_chunks
from tests.llm.corpus import generate_text


def shouted(texts):
    return [text.upper() for text in texts]


@settings(deadline=None)
@given(st.lists(st.text(" \n.,aAé\xa0"), min_size=1))
def test_concatenated_chunks_equal_original_text(texts):
    chunked = split_chunks(pa.array(texts))
    codes_per_text = np.split(chunked.codes, chunked.offsets[1:-1])
    assert [
        b"".join(chunked.distinct.take(codes).to_pylist()).decode()
        for codes in codes_per_text
    ] == texts


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_full_cache_returns_correct_results(monkeypatch, hashes_collide):
    monkeypatch.setattr(chunks, "_CACHE_BYTES", 6000)
    if hashes_collide:
        monkeypatch.setattr(
            chunks, "hash_strings", lambda values: np.arange(len(values)) % 3
        )
    cache = ChunkCache(shouted, pa.string())
    for seed in range(30):
        distinct_chunks = split_chunks(
            pa.array([generate_text(seed * seed, seed)])
        ).distinct
        assert cache(distinct_chunks).to_pylist() == shouted(
            distinct_chunks.cast(pa.string()).to_pylist()
        )


def test_cached_chunks_are_not_recomputed():
    computed = []
    cache = ChunkCache(lambda texts: computed.extend(texts) or texts, pa.string())
    for text in ("a b c b", "a c d"):
        cache(split_chunks(pa.array([text])).distinct)
    assert computed == ["a", " b", " c", " d"]
