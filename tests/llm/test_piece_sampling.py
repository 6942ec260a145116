"""Tests that subword sampling follows the lattice distribution, is reproducible, and round-trips."""

import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from placewise.llm.jobs import PIECE_MODEL
from placewise.llm.models import resolve_tokenizer_path
from placewise.llm.piece_lattice import PieceModel
from placewise.llm.piece_sampling import decode_pieces, sample_pieces
from tests.helpers import table
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel(path)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def enumerate_segmentations(text, processor):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if (piece_id := processor.piece_to_id(text[:end])) != processor.unk_id():
            yield from (
                (piece_id, *suffix_ids)
                for suffix_ids in enumerate_segmentations(text[end:], processor)
            )


@pytest.mark.parametrize("alpha", [0, 0.15, 0.5])
def test_sample_frequencies_match_enumerated_distribution(model, library, alpha):
    num_samples = 60_000
    segmentations = list(enumerate_segmentations("▁then▁até", library))
    weights = np.exp(
        [alpha * model.log_probabilities[list(ids)].sum() for ids in segmentations]
    )
    samples = model.sample(
        pa.array(["then até"] * num_samples), np.arange(num_samples), alpha
    )
    observed = Counter(map(tuple, samples.to_pylist()))
    assert set(observed) <= set(segmentations) and len(segmentations) > 50
    for ids, expected in zip(segmentations, num_samples * weights / weights.sum()):
        assert abs(observed[ids] - expected) <= 5 * np.sqrt(expected) + 2


def build_unigram_model(scores):
    """Serialize a unigram model with byte fallback and the given piece scores to protobuf bytes."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(f"<0x{n:02X}>", 0, byte_type) for n in range(256)),
    ]
    pieces += [encode_piece(text, score, normal_type) for text, score in scores.items()]
    return b"".join(pieces) + encode_field(2, unigram_with_byte_fallback)


@pytest.mark.parametrize("alpha", [0.2, 1.0])
def test_unigram_sampling_uses_model_scores(tmp_path, alpha):
    pieces = "▁ a b n ▁b an na ba ▁ba ana nan ▁ban anana ▁a".split()
    scores = dict(zip(pieces, -np.random.default_rng(0).uniform(1, 5, len(pieces))))
    (path := tmp_path / "unigram.model").write_bytes(build_unigram_model(scores))
    model = PieceModel(str(path))
    processor = SentencePieceProcessor(model_file=str(path))

    num_samples = 40_000
    segmentations = list(enumerate_segmentations("▁banana▁ana", processor))
    weights = np.exp(
        [alpha * sum(map(processor.get_score, ids)) for ids in segmentations]
    )
    samples = model.sample(
        pa.array(["banana ana"] * num_samples), np.arange(num_samples), alpha
    )
    observed = Counter(map(tuple, samples.to_pylist()))
    assert set(observed) <= set(segmentations) and len(segmentations) > 50
    for ids, expected in zip(segmentations, num_samples * weights / weights.sum()):
        assert abs(observed[ids] - expected) <= 5 * np.sqrt(expected) + 2

    texts = ["banana ana", "nabab é banana"]
    most_likely_ids = model.sample(pa.array(texts), np.arange(2), 1000)
    assert most_likely_ids.to_pylist() == processor.encode(texts)
    assert [
        text.decode() for text in model.decode(most_likely_ids).to_pylist()
    ] == texts


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text() | st.text(" ▁\nthe<s>é東"), min_size=1))
def test_arbitrary_text_round_trips(model, library, texts):
    ids = model.sample(pa.array(texts), np.arange(len(texts)), 0.1)
    assert [text.decode() for text in model.decode(ids).to_pylist()] == texts
    assert [library.decode(piece_ids) for piece_ids in ids.to_pylist()] == texts


def test_samples_long_lattice_without_split_points(model, library):
    texts = ["=" * 30_000, "short"]
    batch_samples = model.sample(pa.array(texts), np.arange(2), 0.5).to_pylist()
    assert library.decode(batch_samples) == texts and len(set(batch_samples[0])) > 2
    assert (
        batch_samples[:1]
        == model.sample(pa.array(texts[:1]), np.arange(1), 0.5).to_pylist()
    )


def test_samples_depend_on_key_and_seed_but_not_on_partitioning(spark, path):
    rows = EDGE_CASE_ROWS + [
        (100 + i, "Several considerably longer expressions") for i in range(30)
    ]

    def collect_samples(rows, partitions, seed):
        sampled_rows = sample_pieces(
            documents(spark, rows, partitions), path, 0.1, seed
        ).collect()
        return to_multiset((row.doc_id, tuple(row.ids)) for row in sampled_rows)

    baseline = collect_samples(rows, 1, seed=1)
    assert (
        baseline
        == collect_samples(rows[::-1], 4, seed=1)
        != collect_samples(rows, 1, seed=2)
    )
    assert len({ids for doc_id, ids in baseline if doc_id in range(100, 130)}) > 20


def test_edge_case_rows_round_trip(spark, path):
    decoded_df = decode_pieces(
        sample_pieces(documents(spark, EDGE_CASE_ROWS), path), path
    )
    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert to_multiset(decoded_df.select("doc_id", "text").collect()) == to_multiset(
        expected
    )


def test_decodes_sentencepiece_output_and_edge_case_ids(spark, path, library):
    piece_ids = library.encode("Olá  mundo")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    rows = [
        (None, "x"),
        ([], "x"),
        ([1, *piece_ids, None, 2], "x"),
        ([invalid_byte_id], "x"),
    ]
    decoded_rows = decode_pieces(
        table(spark, rows, "ids array<int>, text string"), path
    ).collect()
    assert [row.text for row in decoded_rows] == [None, "", "Olá  mundo", "�"]


def test_handles_empty_table(spark, path):
    assert (
        decode_pieces(sample_pieces(documents(spark, []), path), path).collect() == []
    )
