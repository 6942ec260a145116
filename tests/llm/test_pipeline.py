"""Tests that each pipeline stage is applied. The low-quality texts and the secret are synthetic."""

import zlib
from itertools import pairwise

import corpus_pipeline
from placewise.llm import jobs
from placewise.llm.stages import drop_near_duplicates
from tests.helpers import table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import reference_chunks
from tests.llm.test_quality import generate_labelled_rows
from tests.llm.test_secret_scan import reference_spans

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, texts, labels):
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    docs_df = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return docs_df


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    labelled_rows = generate_labelled_rows(range(100, 300))
    original = generate_text(200, "original")
    text_with_secret = f'{generate_text(90, "leak")} token = "0123456789abcdef0123" end'
    injected_rows = [
        (400, original),
        (401, original),
        (402, f"{original} w1"),
        (403, text_with_secret),
    ]
    texts = [row[:2] for row in labelled_rows] + injected_rows + EDGE_CASE_ROWS
    docs_df = write_tables(spark, tmp_path, texts, [row[::2] for row in labelled_rows])

    packed_rows = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "work")
    ).collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/work/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    filtered, deduplicated, redacted = (
        {r.doc_id: r for r in df.collect()} for df in stage_dfs[:-1]
    )

    assert all((doc_id in filtered) == quality for doc_id, _, quality in labelled_rows)
    assert {400, 401, 402, 403} <= set(filtered) and set(filtered) - set(
        deduplicated
    ) - {3} == {401, 402}
    changed_ids = {
        doc_id
        for doc_id in deduplicated
        if deduplicated[doc_id].text != redacted[doc_id].text
    }
    assert changed_ids == {
        doc_id for doc_id in deduplicated if reference_spans(deduplicated[doc_id].text)
    }
    assert redacted[403].text.endswith('token = "[REDACTED]" end')
    assert redacted[403].n_chars == len(redacted[403].text)
    expected_chunks = reference_chunks(
        [row[:2] for row in redacted.values()], jobs.WORD_VOCABULARY, 2048
    )
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(
        (*fields, zlib.crc32(ids)) for *fields, ids in expected_chunks
    )


def test_deduplicates_edge_case_rows(spark):
    duplicate_id_rows = [
        (20, "twice"),
        (20, "twice"),
        (21, "b"),
        (21, "a"),
        (22, None),
        (22, None),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, EDGE_CASE_ROWS + duplicate_id_rows + [(None, "twice")])
    )
    expected = [row for row in EDGE_CASE_ROWS if row[0] != 3]
    expected += [(20, "twice"), (21, "a"), (22, None), (None, "twice")]
    assert to_multiset(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_multiset(expected)


def test_deduplication_is_independent_of_row_order(spark):
    rows = [(1, "the same text", lang, "web", 13) for lang in ("pt", "en", "fr")]
    for ordered_rows in (rows, rows[::-1]):
        assert drop_near_duplicates(
            table(spark, ordered_rows, DOCUMENTS_SCHEMA)
        ).collect() == [rows[1]]


def test_redaction_does_not_add_columns(spark):
    docs_df = table(spark, [(1, "text")], "doc_id long, text string")
    assert corpus_pipeline.redact(spark, docs_df, "").columns == docs_df.columns


def test_packing_skips_blank_texts_and_outputs_token_ids(spark, tmp_path):
    texts = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, generate_text(3000, 0)),
        (5, "one more"),
    ]
    write_tables(spark, tmp_path, texts, [])
    sequences = corpus_pipeline.run(spark, str(tmp_path), with_tokens=True).collect()
    actual = [
        (doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in sequences
        for doc_id, (start, end) in zip(row.doc_ids, pairwise([*row.offsets, 2048]))
    ]
    expected_chunks = reference_chunks(texts[3:], jobs.WORD_VOCABULARY, 2048)
    assert to_multiset(actual) == to_multiset(
        (doc_id, ids) for doc_id, *_, ids in expected_chunks
    )


def test_handles_empty_table(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
