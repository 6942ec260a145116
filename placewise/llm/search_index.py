"""A sharded inverted index stored as two Parquet tables in one directory.

`shards` has one row and one file per shard of consecutive documents, holding their ids, lengths and
posting lists. `terms` holds each term's corpus-wide document frequency. A term is a lowercased
sequence of letters, marks and digits, stored as its 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    get,
    inline,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from placewise.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_runs,
    spans,
)
from placewise.llm.texts import (
    hash_strings,
    select_id_and_text,
    split_words,
    text_batches,
)

# Shards are hashed into buckets (the `lot` column) so that a search can start with a subset.
NUM_SHARD_BUCKETS = 64

_SHARD_SCHEMA = pa.schema(
    {
        "n_docs": pa.int64(),
        "n_words": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "terms": pa.list_(pa.int64()),
        "list_lengths": pa.list_(pa.int64()),
        "posted_docs": pa.binary(),
        "posted_counts": pa.binary(),
    }
)


class Postings(NamedTuple):
    """A batch's postings, sorted by row: `terms[code[i]]` occurs `count[i]` times in `row[i]`."""

    terms: np.ndarray
    row: np.ndarray
    code: np.ndarray
    count: np.ndarray


def build_index(
    docs: DataFrame,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_postings: int = 1 << 22,
) -> None:
    """Write an index of `docs` to a new directory. Shards are built per partition, with no shuffle.

    A shard is flushed once it reaches `shard_postings` entries; this does not affect search results.
    A null or blank text is a document with no terms, long texts are not truncated, and duplicate
    rows are separate documents. Rows with a null id are dropped, and other columns are ignored.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_ids, batch_postings, size = [], [], 0
        for batch in text_batches(batches):
            batch_ids.append(batch["doc_id"].to_numpy().copy())
            batch_postings.append(count_terms(batch["text"]))
            if (
                size := size + len(batch) + len(batch_postings[-1].row)
            ) >= shard_postings:
                yield _build_shard(batch_ids, batch_postings)
                batch_ids, batch_postings, size = [], [], 0
        if batch_ids:
            yield _build_shard(batch_ids, batch_postings)

    texts = select_id_and_text(docs, id_col, text_col).where(isnotnull("doc_id"))
    bucket = pmod(xxhash64(get("doc_ids", 0)), lit(NUM_SHARD_BUCKETS))
    shards = texts.mapInArrow(
        build_shards, from_arrow_schema(_SHARD_SCHEMA)
    ).withColumn("lot", bucket)
    shards.write.option("maxRecordsPerFile", 1).parquet(
        f"{path}/shards", compression="zstd"
    )

    stored_shards = docs.sparkSession.read.parquet(f"{path}/shards")
    doc_freqs = stored_shards.select(inline(arrays_zip("terms", "list_lengths"))).toDF(
        "term", "length"
    )
    doc_freqs.groupBy("term").agg(F.sum("length").alias("n_docs")).write.parquet(
        f"{path}/terms"
    )


def count_terms(texts: pa.Array) -> Postings:
    """Return the distinct terms of each text with their term frequencies."""
    words = split_words(texts)
    tokens = pc.split_pattern_regex(pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+")
    is_term = pc.binary_length(tokens.values).to_numpy() > 0
    terms = tokens.values.filter(is_term).dictionary_encode()
    offsets = lengths_to_offsets(is_term)[tokens.offsets.to_numpy()]

    terms_per_word = np.diff(offsets)[words.codes]
    codes = terms.indices.to_numpy()[spans(offsets[words.codes], terms_per_word)]
    packed_keys = np.sort(
        np.repeat(lengths_to_parent_indices(words.counts), terms_per_word) << 32 | codes
    )
    run_starts, counts = find_runs(packed_keys)
    columns = (packed_keys[run_starts] >> 32, packed_keys[run_starts], counts)
    hashes = hash_strings(terms.dictionary).view(np.int64)
    return Postings(hashes, *(column.astype(np.int32) for column in columns))


def _build_shard(
    batch_ids: list[np.ndarray], batch_postings: list[Postings]
) -> pa.RecordBatch:
    """Merge batches into posting lists, ordered by term and then by document."""
    doc_ids = np.concatenate(batch_ids)
    offsets = lengths_to_offsets(list(map(len, batch_ids))).tolist()
    terms = np.unique(np.concatenate([postings.terms for postings in batch_postings]))
    doc_indices = np.concatenate(
        [postings.row + offset for postings, offset in zip(batch_postings, offsets)]
    )
    counts = np.concatenate([postings.count for postings in batch_postings])
    order = np.concatenate(
        [
            terms.searchsorted(postings.terms)[postings.code]
            for postings in batch_postings
        ]
    )
    list_lengths = np.bincount(order, minlength=len(terms))
    order <<= 32
    order |= np.arange(len(order))
    order.sort()
    order = order.astype(np.int32)

    doc_lengths = np.bincount(doc_indices, counts, len(doc_ids)).astype(np.int64)
    shard = [len(doc_ids), doc_lengths.sum(), doc_ids, doc_lengths, terms, list_lengths]
    shard += [
        doc_indices[order].astype("<i4").tobytes(),
        counts[order].astype("<i4").tobytes(),
    ]
    return pa.record_batch([[value] for value in shard], schema=_SHARD_SCHEMA)
