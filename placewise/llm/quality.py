"""Score text quality with a weighted k-nearest-neighbours vote over labelled examples.

Texts are compared in a latent semantic (LSA) space: the top singular vectors of the examples'
TF-IDF matrix. The terms are words, word shapes and repetition counts, so the score reflects both
topic and writing style.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    xxhash64,
)

from placewise.functions.columns import quoted
from placewise.llm.arrays import lengths_to_offsets, lengths_to_parent_indices
from placewise.llm.models import broadcast_model
from placewise.llm.texts import (
    to_binary_array,
    flat_bytes,
    hash_strings,
    select_id_and_text,
    split_words,
    text_batches,
    use_small_batches,
)

MAX_EXAMPLES = 8192
MIN_GOOD_SCORE = 0.5

_WORD_TERMS = 1024
_SHAPE_TERMS = 512
_REPEAT_TERMS = 2
_TERMS = _WORD_TERMS + _SHAPE_TERMS + _REPEAT_TERMS
_BATCH_ROWS = 128
_POWER_ITERATIONS = 4
_TIE_TOLERANCE = 1e-9
_MIN_NORM = 1e-4

# Byte classes for word shapes: lowercase or non-ASCII, uppercase, digit. Other bytes are unchanged.
_BYTE_CLASSES = np.arange(256, dtype=np.uint8)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = ord("a")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class QualityModel:
    """A projection from term counts to the latent space, with the examples' normalized embeddings."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return _normalize_rows(np.sqrt(counts, dtype=np.float64) @ self.projection)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Average the labels of each row's nearest examples, weighted by positive cosine similarity."""
        if not len(self.labels):
            return np.full(len(counts), MIN_GOOD_SCORE)
        cosines = self.embed(counts) @ self.examples.T
        kth = -min(self.neighbours, len(self.labels))
        threshold = np.maximum(
            np.partition(cosines, kth, axis=1)[:, kth] - _TIE_TOLERANCE, _TIE_TOLERANCE
        )
        row_idx, example_idx = np.divmod(
            np.flatnonzero(cosines >= threshold[:, None]), len(self.labels)
        )
        weights = cosines[row_idx, example_idx]
        votes = np.bincount(row_idx, weights * self.labels[example_idx], len(counts))
        total_weight = np.bincount(row_idx, weights, len(counts))
        prior = np.full(len(counts), self.labels.mean())
        return np.divide(votes, total_weight, out=prior, where=total_weight > 0).round(
            9
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = 32,
    neighbours: int = 9,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit IDF weights, the latent space and example embeddings on documents labelled 0 or 1.

    At most `max_examples` labelled documents are sampled by id hash. This bounds both the data
    collected to the driver (6 KB per example) and the model (8 bytes per example per dimension).

    Other label values, null labels and labels with unknown or null ids are ignored. Multiple labels
    for one id are averaged. If multiple texts share an id, the lexicographically largest is used.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    label = col(quoted(label_col)).cast("double")
    sampled_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(col(quoted(id_col)).cast("long").alias("doc_id"))
        .agg(avg(label).alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = texts.join(broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "label"
    )

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, counts in _iter_term_count_batches(batches):
            serialized = to_binary_array(
                counts.astype(np.float32), np.arange(len(counts) + 1) * _TERMS
            )
            yield batch.drop_columns("text").append_column("counts", serialized)

    schema = "doc_id long, label double, counts binary"
    counts_df = labelled.agg(F.max("text").alias("text")).mapInArrow(
        count_terms, schema
    )
    return _fit_model(*_collect_examples(counts_df), dimensions, neighbours)


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add a `score` in [0, 1] by comparing each full text with all examples, without a shuffle.

    The score depends only on the text, and all examples tied for k-th nearest vote. A null or blank
    text, or one with no similar example, gets the examples' mean label, and a model with no examples
    returns 0.5. All rows and columns are kept, but an existing `score` column is replaced.
    """
    use_small_batches(docs.sparkSession)
    model_bc = broadcast_model(docs.sparkSession, model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = _iter_term_count_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [[], *(model_bc.value.score(counts) for _, counts in batches)]
            )
        )

    text = coalesce(col(quoted(text_col)).cast("string"), lit(""))
    return docs.withColumn("score", score(text))


def compute_term_counts(texts: pa.Array) -> np.ndarray:
    """Return a matrix of hashed term counts with one row per text."""
    words = split_words(texts)
    rows = lengths_to_parent_indices(words.counts)
    codes = words.codes

    def count_hashed_terms(terms: pa.Array, num_buckets: int) -> np.ndarray:
        bucket = (hash_strings(terms) % np.uint64(num_buckets)).astype(np.int64)
        flat_counts = np.bincount(
            rows * num_buckets + bucket[codes], minlength=len(texts) * num_buckets
        )
        return flat_counts.reshape(-1, num_buckets)

    bigram_starts = np.flatnonzero(rows[1:] == rows[:-1])
    row = rows[bigram_starts]
    first = codes[bigram_starts]
    second = codes[bigram_starts + 1]
    row_stride = max(len(words.distinct), 1) ** 2
    bigrams = np.sort(row * row_stride + first * np.int64(len(words.distinct)) + second)
    repeats = [
        row[first == second],
        bigrams[1:][bigrams[1:] == bigrams[:-1]] // row_stride,
    ]
    return np.column_stack(
        [
            count_hashed_terms(pc.ascii_lower(words.distinct), _WORD_TERMS),
            count_hashed_terms(_to_word_shapes(words.distinct), _SHAPE_TERMS),
            *(
                np.bincount(repeat_rows, minlength=len(texts))
                for repeat_rows in repeats
            ),
        ]
    )


def _collect_examples(counts_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the square-rooted term counts and the labels to the driver, ordered by `doc_id`."""
    examples = counts_df.toArrow()
    order = pc.sort_indices(examples["doc_id"])
    sqrt_counts = np.empty((len(examples), _TERMS), np.float32)
    for row, idx in zip(sqrt_counts, order.to_pylist()):
        np.sqrt(np.frombuffer(examples["counts"][idx].as_buffer(), np.float32), out=row)
    return sqrt_counts, examples["label"].take(order).to_numpy()


def _fit_model(
    sqrt_counts: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int
) -> QualityModel:
    idf = 1 + np.log(
        (1 + len(sqrt_counts)) / (1 + np.count_nonzero(sqrt_counts, axis=0))
    )
    tfidf = _normalize_rows(np.multiply(sqrt_counts, idf, out=sqrt_counts))
    basis = _top_singular_vectors(tfidf, dimensions).astype(np.float64)
    blocks = np.array_split(tfidf, len(tfidf) // _BATCH_ROWS + 1)
    embeddings = _normalize_rows(np.vstack([block @ basis for block in blocks]))
    return QualityModel(idf[:, None] * basis, embeddings, labels, neighbours)


def _to_word_shapes(words: pa.Array) -> pa.Array:
    """Map each byte to its class and collapse consecutive repeats: `Hello!!` becomes `Aa!`."""
    data, offsets = flat_bytes(words)
    classes = _BYTE_CLASSES[data]
    is_run_start = np.ones(len(classes) + 1, bool)
    is_run_start[1:-1] = classes[1:] != classes[:-1]
    is_run_start[offsets] = True
    return to_binary_array(
        classes[is_run_start[:-1]], lengths_to_offsets(is_run_start)[offsets]
    )


def _iter_term_count_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in text_batches(batches, max_rows=8 * _BATCH_ROWS):
        counts = compute_term_counts(batch["text"])
        for start in range(0, len(counts), _BATCH_ROWS):
            yield batch[start : start + _BATCH_ROWS], counts[
                start : start + _BATCH_ROWS
            ]


def _top_singular_vectors(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return the top right singular vectors as columns, by subspace iteration (Halko et al., 2011)."""
    subspace = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], 2 * k), matrix.dtype
    )
    for _ in range(_POWER_ITERATIONS):
        subspace = np.linalg.qr(matrix.T @ (matrix @ subspace)).Q
    _, singular_values, vt = np.linalg.svd(matrix @ subspace, full_matrices=False)
    return subspace @ vt[singular_values > _MIN_NORM][:k].T


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize the rows in place. Rows with a near-zero norm are set to zero."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    matrix /= np.where(norms > _MIN_NORM, norms, np.inf)[:, None]
    return matrix
