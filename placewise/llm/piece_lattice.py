"""Build the lattice of all SentencePiece segmentations and sample from it (Kudo, 2018).

A segmentation's probability is proportional to the product of its pieces' probabilities, raised to
the power `alpha`. Forward filtering sums this weight over all paths to each position. Backward
sampling then draws pieces from last to first. Both passes are vectorized across the words in a
batch, and the forward pass runs only on distinct words.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from placewise.llm.arrays import splitmix64, lengths_to_offsets, find_runs, spans
from placewise.llm.chunks import split_at_boundaries
from placewise.llm.texts import to_binary_array, flat_bytes

_SPACE_MARKER = "▁"


class Lattice(NamedTuple):
    """A segmentation lattice. Edges ending at byte `i` start at index `first_edge[i]`, longest first.

    `chance` is an edge's probability given its end node. Each node's last edge holds infinity as a
    sentinel, so sampling always stops there at the latest.
    """

    first_edge: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    chance: np.ndarray


class PieceModel:
    """The vocabulary of a SentencePiece model with byte fallback, indexed as a byte-level trie."""

    def __init__(self, model_path: str) -> None:
        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        self._byte_pieces = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(model.is_byte, self._byte_pieces.tolist())):
            raise ValueError(
                "Without byte fallback, a model cannot encode every text losslessly."
            )
        self._has_prefix = model.normalize("a").startswith(_SPACE_MARKER)

        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        surfaces = [
            (
                b""
                if any(check(i) for check in special_checks)
                else _piece_to_bytes(model.id_to_piece(i))
            )
            for i in ids
        ]
        self._is_character = np.array(
            [len(surface.decode()) == 1 for surface in surfaces]
        )
        self._index(surfaces)
        for byte, piece in enumerate(self._byte_pieces):
            surfaces[piece] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self.log_probabilities = _to_log_probabilities(
            np.array(list(map(model.get_score, ids)))
        )
        self.log_probabilities[self._byte_pieces] = self.log_probabilities.min()

    def _index(self, surfaces: list[bytes]) -> None:
        """Build the trie and record which byte pairs are adjacent within any piece."""
        transitions, node_to_piece = {}, {}
        self._joins = np.zeros((256, 256), bool)
        for piece, surface in enumerate(surfaces):
            node = 0
            for byte in surface:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            node_to_piece[node] = piece
            self._joins[list(surface[:-1]), list(surface[1:])] = True
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.array(
            [-1, *(node_to_piece.get(node, -1) for node in transitions.values())]
        )

    def sample(self, texts: pa.Array, keys: np.ndarray, alpha: float) -> pa.ListArray:
        """Sample a segmentation of each text. Each draw hashes the text's key and a byte position."""
        data, offsets = flat_bytes(texts)
        if self._has_prefix:
            has_text = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][has_text], ord(" "))
            offsets = offsets + lengths_to_offsets(has_text)
        # Split the lattice into independent chunks wherever no piece can span two adjacent bytes.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joins.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        chunks = split_at_boundaries(data, offsets, is_boundary)
        distinct_data, distinct_offsets = flat_bytes(chunks.distinct)
        lattice = self._filter_forward(distinct_data, distinct_offsets, alpha)

        # For each unfinished chunk, track where its next piece ends in the batch (`end`) and in the
        # lattice (`node`). `rng_base + end` is the text's hashed key plus the position in that text.
        end = np.flatnonzero(is_boundary)[1:]
        node = distinct_offsets[1:][chunks.codes] - 1
        rng_base = np.repeat(
            splitmix64(keys.view(np.uint64)).view(np.int64) - offsets[:-1],
            chunks.counts,
        )
        sampled_ids = np.full(len(data), -1, np.int32)
        while len(end):
            uniforms = (splitmix64((rng_base + end).view(np.uint64)) >> 11) * 2.0**-53
            edge = _sample_edges(lattice.first_edge[node], lattice.chance, uniforms)
            length = lattice.length[edge]
            end, node = end - length, node - length
            sampled_ids[end] = lattice.piece[edge]
            active = np.flatnonzero(~is_boundary[end])
            end = end[active]
            node = node[active]
            rng_base = rng_base[active]
        starts = np.flatnonzero(sampled_ids >= 0)
        return pa.ListArray.from_arrays(
            starts.searchsorted(offsets), sampled_ids[starts]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to bytes, stripping the model's dummy prefix space."""
        data, piece_offsets = flat_bytes(self._surfaces.take(ids.flatten()))
        offsets = piece_offsets[lengths_to_offsets(ids.value_lengths().fill_null(0))]
        starts = offsets[:-1][np.diff(offsets) > 0]
        prefixes = starts[(data[starts] == ord(" ")) & self._has_prefix]
        return to_binary_array(
            np.delete(data, prefixes), offsets - prefixes.searchsorted(offsets)
        )

    def _matches(
        self, data: np.ndarray, remaining: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the start positions and ids of matching pieces for each byte length 1, 2, ..."""
        matches = []
        is_covered = np.zeros(len(data), bool)
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        while len(start) or not matches:
            length = len(matches) + 1
            node = self._steps.get_indexer(node << 8 | data[start + length - 1]) + 1
            piece = self._piece_at[node]
            match_start = start[piece >= 0]
            piece = piece[piece >= 0]
            matches.append((match_start, piece))
            is_covered[
                match_start[self._is_character[piece], None] + np.arange(length)
            ] = True
            active = np.flatnonzero((node > 0) & (remaining[start] > length))
            start, node = start[active], node[active]
        # Use byte fallback for characters that have no piece of their own.
        uncovered = np.flatnonzero(~is_covered)
        matches[0] = tuple(
            map(np.append, matches[0], (uncovered, self._byte_pieces[data[uncovered]]))
        )
        return matches

    def _filter_forward(
        self, data: np.ndarray, offsets: np.ndarray, alpha: float
    ) -> Lattice:
        sizes = np.diff(offsets)
        depth = spans(np.zeros_like(sizes), sizes)
        matches = self._matches(data, np.repeat(sizes, sizes) - depth)

        # Order edges by end position within their chunk, so each step below uses a contiguous slice.
        nodes = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        in_degree, first_edge = np.zeros((2, len(data)), np.int64)
        for end_delta, (match_start, _) in enumerate(matches):
            in_degree[match_start + end_delta] += 1
        edge_offsets = lengths_to_offsets(in_degree[nodes])
        first_edge[nodes] = edge_offsets[1:]
        piece, source, length = np.zeros((3, edge_offsets[-1]), np.int32)
        for end_delta, (match_start, pieces) in enumerate(matches):
            first_edge[match_start + end_delta] = edge = (
                first_edge[match_start + end_delta] - 1
            )
            piece[edge], length[edge] = pieces, end_delta + 1
            source[edge] = np.where(depth[match_start] > 0, match_start - 1, len(data))

        # Log forward weight at the end of each byte; the last entry represents the start of a chunk.
        log_forward = np.zeros(len(data) + 1)
        log_weights = alpha * self.log_probabilities[piece]
        nodes = nodes[in_degree[nodes] > 0]
        starts = lengths_to_offsets(in_degree[nodes])
        for first, end in pairwise([*find_runs(depth[nodes])[0].tolist(), len(nodes)]):
            edges = slice(starts[first], starts[end])
            log_weights[edges] += log_forward[source[edges]]
            log_totals = np.logaddexp.reduceat(
                log_weights[edges], starts[first:end] - edges.start
            )
            log_forward[nodes[first:end]] = log_totals
        log_weights -= np.repeat(log_forward[nodes], in_degree[nodes])
        edge_probs = np.exp(log_weights, out=log_weights)
        edge_probs[starts[1:] - 1] = np.inf
        return Lattice(first_edge, piece, length, edge_probs)


def _piece_to_bytes(piece: str) -> bytes:
    return piece.replace(_SPACE_MARKER, " ").encode()


def _to_log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged, or convert BPE ranks to log probabilities by Zipf's law."""
    if (scores != scores.round()).any():
        return scores
    weights = 1 / (1 + np.minimum(-scores, len(scores)))
    return np.log(weights / np.unique(weights).sum())


def _sample_edges(
    edge: np.ndarray, edge_probs: np.ndarray, uniforms: np.ndarray
) -> np.ndarray:
    """Advance from each first edge until the cumulative probability exceeds its uniform draw."""
    uniforms = uniforms - edge_probs[edge]
    active = np.flatnonzero(uniforms >= 0)
    uniforms, cursor = uniforms[active], edge[active]
    while len(active):
        edge[active] = cursor = cursor + 1
        uniforms -= edge_probs[cursor]
        still_active = np.flatnonzero(uniforms >= 0)
        active = active[still_active]
        uniforms = uniforms[still_active]
        cursor = cursor[still_active]
    return edge
