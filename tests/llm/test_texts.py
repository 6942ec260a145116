"""Tests that Python workers receive texts in small Arrow batches, regardless of partition size."""

import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql.functions import col, format_string, repeat

import corpus_pipeline
from placewise.llm import packing, quality, secret_scan, shingle_census
from placewise.llm.texts import BATCH_BYTES, select_id_and_text, text_batches
from tests.llm.test_pipeline import write_tables

ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXTS, TEXT_BYTES = 1000, 6000


@pytest.fixture
def docs(spark, configure):
    """Return three batches' worth of text in one partition, with Spark's default Arrow batch limit."""
    configure({ARROW_BYTES: "64m"})
    spark.conf.unset(ARROW_BYTES)
    text = repeat(format_string("w%04d ", "id"), TEXT_BYTES // 6).alias("text")
    return spark.range(TEXTS, numPartitions=1).select(col("id").alias("doc_id"), text)


@pytest.fixture
def arrivals(spark):
    """Return an accumulator that collects the row count of each batch a task receives."""
    return spark.sparkContext.accumulator((), AddingAccumulatorParam(()))


@pytest.mark.parametrize(
    ("stage", "module"),
    [
        (corpus_pipeline.filter_quality, quality),
        (corpus_pipeline.deduplicate, shingle_census),
        (corpus_pipeline.pack, packing),
    ],
)
def test_stage_respects_batch_size_limit(
    spark, tmp_path, monkeypatch, docs, arrivals, stage, module
):
    def record_batch_sizes(batches, **kwargs):
        for batch in batches:
            arrivals.add((len(batch),))
            yield from text_batches([batch], **kwargs)

    monkeypatch.setattr(module, "text_batches", record_batch_sizes)
    write_tables(spark, tmp_path, [], [])
    stage(spark, docs, str(tmp_path)).collect()
    assert (
        sum(arrivals.value) == TEXTS and max(arrivals.value) * TEXT_BYTES <= BATCH_BYTES
    )


def test_redaction_respects_batch_size_limit(spark, monkeypatch, docs, arrivals):
    def record_batch_size(texts, original_suspects=secret_scan._suspects):
        arrivals.add((len(texts),))
        return original_suspects(texts)

    monkeypatch.setattr(secret_scan, "_suspects", record_batch_size)
    assert corpus_pipeline.redact(spark, docs, "").collect() == docs.collect()
    assert (
        sum(arrivals.value) == TEXTS and max(arrivals.value) * TEXT_BYTES <= BATCH_BYTES
    )


def test_text_exceeding_batch_size_is_not_truncated(docs):
    oversized_df = docs.limit(2).withColumn("text", repeat("text", 500))
    assert secret_scan.redact_secrets(oversized_df).collect() == oversized_df.collect()


def test_preserves_session_configured_batch_size_limit(spark, configure, docs):
    configure({ARROW_BYTES: "16m"})
    select_id_and_text(docs, "doc_id", "text")
    assert spark.conf.get(ARROW_BYTES) == "16m"
