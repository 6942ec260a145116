"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the
full output of the previous stage. Every stage except the last preserves its input columns. See
each stage's operator for how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from placewise.llm import jobs
from placewise.llm.models import resolve_tokenizer_path
from placewise.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    build_packing_manifest,
)
from placewise.llm.quality import fit_quality_model
from placewise.llm.secret_scan import redact_secrets, load_vocabulary_words
from placewise.llm.stages import drop_low_quality, drop_near_duplicates
from placewise.sources.tables import Tables
from placewise.storage.outputs import publish_table
from placewise.storage.scratch import resolve_work_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those that a nearest-neighbour classifier rates as low quality."""
    return drop_low_quality(
        docs, fit_quality_model(docs, jobs.read_training_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars` if the column exists."""
    words = load_vocabulary_words(resolve_tokenizer_path(jobs.BYTE_VOCABULARY))
    length_columns = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return redact_secrets(docs, words=words).withColumns(length_columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence and a position within it."""
    tokenizer_path = resolve_tokenizer_path(jobs.WORD_VOCABULARY)
    return build_packing_manifest(
        docs, tokenizer_path, jobs.SEQUENCE_TOKENS, jobs.END_OF_DOCUMENT_ID
    )


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Like `pack`, but return the token sequences instead of the packing manifest."""
    tokenizer_path = resolve_tokenizer_path(jobs.WORD_VOCABULARY)
    chunks_df = tokenize_and_split(
        docs, tokenizer_path, jobs.SEQUENCE_TOKENS, jobs.END_OF_DOCUMENT_ID
    )
    return assemble_sequences(pack_pieces(chunks_df, jobs.SEQUENCE_TOKENS))


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_dedup", deduplicate),
    ("secret_redaction", redact),
    ("best_fit_packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    work_dir: str | None = None,
    with_tokens: bool = False,
) -> DataFrame:
    """Run all stages on `documents`, writing each output to `work_dir` under the stage's name.

    Return the packing manifest, or the token id sequences if `with_tokens` is set.
    """
    output_dir = resolve_work_folder(spark, work_dir)
    docs = Tables(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        stage_fn = pack_tokens if with_tokens and stage is pack else stage
        docs = publish_table(stage_fn(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
