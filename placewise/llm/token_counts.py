"""Count byte-level BPE tokens by applying vectorized merges to batches of words."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from placewise.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_runs,
)
from placewise.llm.chunks import ChunkCache, split_chunks
from placewise.llm.models import broadcast_model
from placewise.llm.texts import select_id_and_text, text_batches

_NO_MERGE = np.iinfo(np.int32).max


def count_tokens(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for every row, in one pass without a shuffle.

    Counts match the `tokenizers` library for the same `tokenizer.json`, without added special
    tokens, truncation or padding. A special token that appears in the text counts as one token.

    Null texts are treated as empty and have no tokens, and long texts are counted in full.
    Duplicate rows and null ids are kept, other columns are ignored, and empty input produces an
    empty result.
    """
    counter = broadcast_model(docs.sparkSession, TokenCounter(tokenizer_path))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": counter.value.count(batch["text"]),
                }
            )

    texts_df = select_id_and_text(docs, id_col, text_col)
    return texts_df.mapInArrow(
        count_partition, "doc_id long, n_bytes long, n_tokens long"
    )


class TokenCounter:
    """Counts tokens using the merge table of a byte-level BPE vocabulary."""

    def __init__(self, tokenizer_path: str) -> None:
        config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs]
        )
        self._merged = np.array([vocab[left + right] for left, right in pairs])

        # The pre-tokenizer maps each byte to one printable character.
        self._splitter = ByteLevel(add_prefix_space=False)
        alphabet = {ord(char): vocab[char] for char in ByteLevel.alphabet()}
        self._symbols = np.array(
            [alphabet.get(code, -1) for code in range(max(alphabet) + 1)]
        )

        # Lookup table of the adjacent character pairs that at least one merge rule joins.
        self._joins = np.zeros((len(self._symbols),) * 2, bool)
        for left, right in pairs:
            self._joins[ord(left[-1]), ord(right[0])] = True

        special_tokens = sorted(token["content"] for token in config["added_tokens"])[
            ::-1
        ]
        if len(split_chunks(pa.array(special_tokens, pa.string())).codes) > len(
            special_tokens
        ):
            raise ValueError("A special token must not span several words.")
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._chunk_counts = ChunkCache(self._count_chunks, pa.int32())

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        chunks = split_chunks(texts)
        counts = self._chunk_counts(chunks.distinct).to_numpy()
        return np.diff(lengths_to_offsets(counts[chunks.codes])[chunks.offsets])

    def _count_chunks(self, chunks: list[str]) -> list[int]:
        chunk_parts = [self._special.split(chunk) for chunk in chunks]
        split = self._splitter.pre_tokenize_str
        pre_tokens = [
            [token for part in parts for token, _ in split(part)]
            for parts in chunk_parts
        ]
        token_offsets = self._tokens_before(list(chain.from_iterable(pre_tokens)))
        n_special = _lengths(chunk_parts) - 1
        return (
            np.diff(token_offsets[lengths_to_offsets(_lengths(pre_tokens))]) + n_special
        ).tolist()

    def _tokens_before(self, pre_tokens: list[str]) -> np.ndarray:
        """Return the number of tokens before each pre-token, followed by the total.

        A sequence needs one iteration per merge rank it uses, so pre-tokens are first split between
        bytes that no merge rule joins. The two sides of such a split merge independently.
        """
        chars = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(_lengths(pre_tokens))
        is_split = np.ones(len(chars) + 1, bool)
        is_split[1:-1] = ~self._joins[chars[:-1], chars[1:]]
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        token_counts = self._surviving_symbols(
            self._symbols[chars], np.diff(split_points)
        )
        return lengths_to_offsets(token_counts)[split_points.searchsorted(offsets)]

    def _surviving_symbols(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge ragged sequences until no merge rule applies, and return their final lengths.

        In each iteration, every sequence merges all occurrences of its lowest-ranked pair.
        `ranks[i]` is the merge rank of symbols `i` and `i + 1`. Finished sequences are removed from
        the arrays.
        """
        seq_ids = lengths_to_parent_indices(lengths)
        final_lengths = lengths.copy()
        ranks = self._ranks(symbols, seq_ids, np.arange(len(symbols)))
        while len(symbols):
            starts, lengths = find_runs(seq_ids)
            final_lengths[seq_ids[starts]] = lengths
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            keep_mask = min_ranks != _NO_MERGE
            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == min_ranks))
            )
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            keep_mask[merge_idx + 1] = False

            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            seq_ids = seq_ids[keep_idx]
            ranks = ranks[keep_idx]
            new_symbol_idx = np.searchsorted(keep_idx, merge_idx)
            stale_idx = np.concatenate(
                (new_symbol_idx, new_symbol_idx[new_symbol_idx > 0] - 1)
            )
            ranks[stale_idx] = self._ranks(symbols, seq_ids, stale_idx)
        return final_lengths

    def _ranks(
        self, symbols: np.ndarray, seq_ids: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        right = np.minimum(left + 1, len(symbols) - 1)
        ranks = self._pairs.get_indexer(symbols[left] << 32 | symbols[right])
        is_mergeable = (ranks >= 0) & (right > left) & (seq_ids[left] == seq_ids[right])
        return np.where(is_mergeable, ranks, _NO_MERGE).astype(np.int32)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs, as in `aaaa`, starting from the left."""
    starts, lengths = find_runs(positions - np.arange(len(positions)))
    return positions[(np.arange(len(positions)) - np.repeat(starts, lengths)) % 2 == 0]


def _lengths(sequences: list) -> np.ndarray:
    return np.fromiter(map(len, sequences), np.int64, len(sequences))


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "end_of_word_suffix", "ignore_merges")),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("lstrip", "rstrip", "single_word")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only a byte-level BPE vocabulary without further options can be counted."
        )
