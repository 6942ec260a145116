"""Batch encoding of texts to token ids, using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from placewise.llm.chunks import ChunkCache, split_chunks
from placewise.llm.texts import flat_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

_RUN_CHUNKS = 256
_PROBE_TEXT = "It's  12 o'clock.\n\n  Olá, São João!\n x = (y)\n"


class CachedTokenizer:
    """Tokenizer wrapper that caches token ids per word and only tokenizes cache misses."""

    def __init__(self, tokenizer_path: str) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._chunk_ids = ChunkCache(self._encode_chunks, pa.binary())
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = " ".join([_PROBE_TEXT, *(token.content for token in added_tokens)])
        if [self.encode(pa.array([probe]))[0].tobytes()] != self._encode_run([probe]):
            raise ValueError("This tokenizer does not encode each word on its own.")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        chunks = split_chunks(texts)
        data, offsets = flat_bytes(self._chunk_ids(chunks.distinct).take(chunks.codes))
        return (
            data.view(TOKEN_ID_DTYPE),
            offsets[chunks.offsets] // TOKEN_ID_DTYPE.itemsize,
        )

    def control_ids(self, tokens: list[str]) -> np.ndarray:
        """Return each control token's id. Out-of-vocabulary tokens get the next unused ids."""
        unused_ids = count(max(self._tokenizer.get_vocab().values()) + 1)
        vocab_ids = map(self._tokenizer.token_to_id, tokens)
        return np.array(
            [
                next(unused_ids) if token_id is None else token_id
                for token_id in vocab_ids
            ],
            TOKEN_ID_DTYPE,
        )

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Encode chunks, batching those that are safe to concatenate to reduce per-call overhead."""
        breaks = [i for i, chunk in enumerate(chunks) if not " !" <= chunk[:2] <= " ~"]
        starts = sorted({*breaks, *range(0, len(chunks), _RUN_CHUNKS), len(chunks)})
        return [
            ids
            for run in pairwise(starts)
            for ids in self._encode_run(chunks[slice(*run)])
        ]

    def _encode_run(self, chunks: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode("".join(chunks), add_special_tokens=False)
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
        token_ends = [end for _, end in encoding.offsets]
        boundaries = (
            bisect_right(token_ends, end)
            for end in accumulate(map(len, chunks), initial=0)
        )
        return [ids[start:end].tobytes() for start, end in pairwise(boundaries)]
