"""Tests that pieces match the tokenizer's IDs and packing matches sequential best-fit decreasing."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from placewise.llm.best_fit import best_fit_decreasing
from placewise.llm.encoding import TOKEN_ID_DTYPE
from placewise.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY
from placewise.llm.models import resolve_tokenizer_path
from placewise.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tests.helpers import table
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, sample_rows


def reference_bin_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidate_bins := [
            i for i, load in enumerate(loads) if load + length <= capacity
        ]:
            loads[max(candidate_bins, key=loads.__getitem__)] += length
        else:
            loads.append(length)
    return sorted(loads)


def reference_chunks(rows, vocabulary, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), np.array(
                chunk, TOKEN_ID_DTYPE
            ).tobytes()


def get_contiguous_bin_loads(placements):
    """Return sorted bin loads from `(bin, offset, length)` rows, asserting contiguous offsets."""
    loads = defaultdict(int)
    for bin_id, offset, length in sorted(placements):
        assert offset == loads[bin_id]
        loads[bin_id] += length
    return sorted(loads.values())


@settings(deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
def test_batched_plan_matches_sequential_best_fit(case):
    capacity = case[0]
    lengths = case[1] * 3 + case[1][:4] * 11
    placements = [
        (
            plan.first_bin + i // plan.per_bin,
            plan.first_offset + i % plan.per_bin * size,
            size,
        )
        for plan in best_fit_decreasing(Counter(lengths), capacity)
        for i, size in enumerate([plan.length] * plan.n_items)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert get_contiguous_bin_loads(placements) == reference_bin_loads(
        lengths, capacity
    )


def test_plan_size_is_bounded_for_a_trillion_items():
    counts = {length: 10**12 // (length + 50) for length in range(1, 2049)}
    plan = list(best_fit_decreasing(counts, 2048))
    assert len(plan) < 20_000 and sum(entry.n_items for entry in plan) == sum(
        counts.values()
    )


@pytest.mark.parametrize(
    ("vocabulary", "capacity"), [(WORD_VOCABULARY, 2048), (BYTE_VOCABULARY, 300)]
)
def test_pieces_and_sequences_match_reference(
    spark, data_root, many_partitions, vocabulary, capacity
):
    rows = EDGE_CASE_ROWS + sample_rows(data_root, scale="sf0.001")
    rows += [(900 + delta, "a" + " a" * (capacity + delta)) for delta in (-3, -2, -1)]
    pieces_df = tokenize_and_split(
        documents(spark, rows), resolve_tokenizer_path(vocabulary), capacity, 0
    )
    packed_df = pack_pieces(pieces_df, capacity)
    actual = packed_df.collect()
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        reference_chunks(rows, vocabulary, capacity)
    )
    loads = get_contiguous_bin_loads(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert loads == reference_bin_loads([row.length for row in actual], capacity)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(len(ids) // 4 for ids in sequences.values()) == loads
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in actual
    )


def test_conflicting_columns_are_preserved_or_overwritten(spark):
    schema = (
        "doc_id long, piece int, length int, item string, row string, offset string"
    )
    pieces_df = table(
        spark, [(1, 0, 3, "a", "b", "c"), (1, 0, 3, "a", "b", "c")], schema
    )
    assert to_multiset(pack_pieces(pieces_df, 8).collect()) == to_multiset(
        (1, 0, 3, "a", "b", 0, offset) for offset in (0, 3)
    )


def test_handles_empty_table_and_rejects_invalid_lengths(spark):
    pieces_df = tokenize_and_split(
        documents(spark, []), resolve_tokenizer_path(WORD_VOCABULARY), 8, 0
    )
    assert pack_pieces(pieces_df, 8).collect() == []
    invalid_df = table(
        spark, [(1, 0, 9), (2, 0, None), (3, 0, 0)], "doc_id int, piece int, length int"
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(invalid_df, 8)
