"""Predefined jobs that run each operator on a full table with production settings.

Each job takes `(spark, data_dir)`, where `data_dir` contains the input tables as `<name>.parquet`.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from placewise.llm.jaccard import jaccard_join
from placewise.llm.models import resolve_tokenizer_path
from placewise.llm.packing import build_packing_manifest
from placewise.llm.piece_sampling import decode_pieces, sample_pieces
from placewise.llm.quality import MIN_GOOD_SCORE, fit_quality_model, score_quality
from placewise.llm.search import search
from placewise.llm.search_index import build_index
from placewise.llm.secret_scan import (
    SECRET_KINDS,
    PATTERN_KINDS,
    scan_secrets,
    load_vocabulary_words,
)
from placewise.llm.sharding import shard_documents
from placewise.llm.token_counts import count_tokens
from placewise.llm.vector_dedup import cosine_join
from placewise.llm.warc_archive import archive_pages, describe_records, read_archive
from placewise.sources.tables import Tables
from placewise.storage.scratch import resolve_work_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

NUM_SHARDS = 40
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
TOKEN_LIMIT = 1024
QUERY_INTERVAL = 100
HITS_PER_QUERY = 10


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, keeping identical texts in one shard."""
    manifest = shard_documents(_read_documents(spark, data_dir), NUM_SHARDS)
    return manifest.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return (
        jaccard_join(_read_documents(spark, data_dir))
        .components()
        .withColumnRenamed("id", "doc_id")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack documents into training sequences and return the placement of each piece."""
    tokenizer_path = resolve_tokenizer_path(WORD_VOCABULARY)
    docs = _read_documents(spark, data_dir)
    return build_packing_manifest(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )


def related_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Index all documents and query the index with the full text of every 100th document."""
    docs = _read_documents(spark, data_dir)
    index_path = f"{resolve_work_folder(spark, work_dir)}/index"
    build_index(docs, index_path)
    queries = docs.filter(col("doc_id") % QUERY_INTERVAL == 0)
    return search(queries, index_path, HITS_PER_QUERY, id_col="doc_id")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts and positions of each document's secrets without exposing their values.

    `base_sha256` hashes the pattern-based spans, which do not depend on the dictionary. The span
    of an assignment covers the full match, from the name to the end of the value.
    """
    words = load_vocabulary_words(resolve_tokenizer_path(BYTE_VOCABULARY))
    scanned_df = scan_secrets(_read_documents(spark, data_dir), words=words)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def to_sortable_entry(span: Column) -> Column:
        text = concat_ws(":", span.kind, span.match_start, span.end).alias("text")
        return struct(
            span.match_start, array_position(lit(list(SECRET_KINDS)), span.kind), text
        )

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_entry))["text"], ",")

    return scanned_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings by cosine similarity and flag the lowest id in each cluster as `kept`."""
    groups = cosine_join(Tables(spark, data_dir).read("embeddings")).groups()
    is_kept = (col("id") == col("component_id")).alias("kept")
    return groups.select(col("id").alias("vec_id"), "n_links", "component_id", is_kept)


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those over the context limit."""
    counts = count_tokens(
        _read_documents(spark, data_dir), resolve_tokenizer_path(BYTE_VOCABULARY)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out a third of the labels for evaluation."""
    docs = _read_documents(spark, data_dir)
    scored_df = score_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, data_dir))
    )
    predicted = (col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a segmentation of each document and check that it decodes to the original text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    decoded_df = decode_pieces(
        sample_pieces(_read_documents(spark, data_dir), model_path), model_path
    )
    return decoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_pieces"),
        "ids",
        crc32("text").alias("decoded_crc32"),
        (sha2("text", 256) == col("text_sha256")).alias("round_trip"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the web pages to a WARC archive, then read it back and describe its records."""
    archive_path = f"{resolve_work_folder(spark, work_dir)}/archive"
    archive_pages(Tables(spark, data_dir).read("pages"), archive_path)
    return describe_records(read_archive(spark, archive_path)).drop(
        "target_uri", "record_bytes"
    )


def duckdb_sql(job_name: str) -> str:
    """Return a job's reference DuckDB query, which reads views named after the input tables."""
    return (files(__package__) / "sql" / f"{job_name}.sql").read_text(encoding="utf-8")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return Tables(spark, data_dir).read("labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read_spread("documents")
