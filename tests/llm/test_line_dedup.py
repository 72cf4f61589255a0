"""Test line deduplication against its SQL definition and hand-computed results."""

from __future__ import annotations

from haulyard.llm import jobs
from haulyard.llm.line_dedup import remove_repeated_lines
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    run_sql_definition,
    collect_ordered_by_id,
    create_documents_df,
)
from tests.support import assert_rows_equal, create_df


def test_job_matches_sql_definition(spread_spark, corpus_dir):
    expected = run_sql_definition(corpus_dir, "repeated_lines")
    assert_rows_equal(jobs.repeated_lines(spread_spark, corpus_dir), expected)


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\n\n b\nc\nd\ny\nb\nc\nd",
        "a\nb\nz\nc\nd",
        "a\nb\nc\nd",
        None,
    ]
    deduped_df = remove_repeated_lines(create_documents_df(spark, texts))
    assert collect_ordered_by_id(deduped_df, "text") == [
        texts[0],
        "x\ny",
        texts[2],
        "",
        None,
    ]
    assert collect_ordered_by_id(deduped_df, "removed_spans")[1] == [
        {"start": 1, "stop": 6},
        {"start": 7, "stop": 10},
    ]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [(None, "a\nb\nc", None), (7, "a\nb\nc", None), (7, "a\nb\nc", None)]
    deduped_df = remove_repeated_lines(create_df(spark, rows, DOCUMENTS_SCHEMA))
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(None, ""), (7, "a\nb\nc"), (7, "a\nb\nc")],
    )
