"""Reference text normalization, embedding and nearest-neighbour search for single values."""

import hashlib
import math
import re
import unicodedata
from functools import cache

import numpy as np

EMBEDDING_DIM = 384
REPLACEMENTS = dict(zip("ßæÆøØłŁ‘’", ["ss", "ae", "AE", "o", "O", "l", "L", "'", "'"]))


def strip_non_ascii(text):
    return unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode()


def fold(text):
    return strip_non_ascii(text.lower())


def spelling(text):
    return None if text is None else fold(text).strip(" ")


def transliterate(text):
    return "".join(
        REPLACEMENTS.get(character) or strip_non_ascii(character) for character in text
    )


def slug(text):
    return transliterate(text).lower().replace(" ", "-")


@cache
def spelling_vector(text):
    padded = f" {spelling(text)} "
    counts = np.zeros(EMBEDDING_DIM)
    for start in range(max(len(padded) - 2, 1)):
        digest = hashlib.md5(padded[start : start + 3].encode()).hexdigest()
        counts[int(digest[:8], 16) % EMBEDDING_DIM] += 1
    return counts / np.linalg.norm(counts)


def embed_subwords(text, subword_vectors):
    """Return the subword count and the L2-normalized embedding (None if the vectors sum to zero)."""
    matched_vectors = []
    for word in re.findall("[a-z0-9]+", fold(text)):
        while word:
            subword = max(filter(word.startswith, subword_vectors), key=len, default="")
            matched_vectors += [subword_vectors[subword]] if subword else []
            word = word[len(subword) or 1 :]
    total = sum(matched_vectors, np.zeros(EMBEDDING_DIM))
    return len(matched_vectors), total / np.linalg.norm(total) if total.any() else None


def is_valid_vector(vector, dim=EMBEDDING_DIM):
    return len(vector or ()) == dim and all(
        x is not None and math.isfinite(x) for x in vector
    )


class BruteForceIndex:
    """Exhaustive nearest-neighbour search over `items`. Ties are broken by input order."""

    def __init__(self, items, get_vector=spelling_vector):
        self.items = list(items)
        self._matrix = np.array([get_vector(item) for item in self.items], dtype=float)
        self._lengths = np.array([row @ row for row in self._matrix])

    def distances(self, vector):
        vector = np.asarray(vector, dtype=float)
        distances = np.abs(
            self._lengths + vector @ vector - 2 * (self._matrix @ vector)
        )
        return np.floor(distances * 1e9 + 0.5) / 1e9

    def top(self, vector, k):
        if vector is None or not self.items:
            return []
        distances = self.distances(vector)
        top_indices = (
            distances.argsort(kind="stable")[:k] if k > 1 else [distances.argmin()]
        )
        return [(self.items[i], float(distances[i])) for i in top_indices]

    def nearest(self, vector):
        return next(iter(self.top(vector, 1)), (None, None))

    def match(self, text):
        return self.nearest(None if text is None else spelling_vector(text))
