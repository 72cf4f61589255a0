"""Operators preserve all rows and passthrough columns on null, empty, long or duplicate input."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit, make_valid_utf8

from haulyard.llm.cross_entropy import score_cross_entropy
from haulyard.llm.decontamination import detect_contamination
from haulyard.llm.html_text import extract_text
from haulyard.llm.line_dedup import remove_repeated_lines
from haulyard.llm.mixing import plan_mix, assign_cyclic_weights
from haulyard.llm.near_dedup import find_near_duplicates
from haulyard.llm.quality import apply_rules
from haulyard.llm.sharding import assign_shards
from haulyard.llm.suffix_dedup import remove_repeated_substrings
from haulyard.llm.token_counts import count_tokens
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    get_tokenizer_path,
)
from tests.support import create_df

# Maps each name to (operator, output column to check, expected value for null text).
OPERATORS = {
    "decontamination": (
        lambda docs: detect_contamination(
            docs, docs.selectExpr("doc_id AS item_id", "text")
        ),
        "contaminated",
        False,
    ),
    "cross_entropy": (lambda docs: score_cross_entropy(docs, docs), "n_tokens", 1),
    "token_counts": (
        lambda docs: count_tokens(docs, get_tokenizer_path()),
        "n_tokens",
        0,
    ),
    "mixing": (
        lambda docs: plan_mix(docs, assign_cyclic_weights(docs, [2, 1])),
        "copies",
        0,
    ),
    "quality": (apply_rules, "kept", False),
    "suffix_dedup": (remove_repeated_substrings, "n_removed", 0),
    "shared_words": (
        lambda docs: remove_repeated_substrings(docs, report_words=2),
        "n_shared_words",
        0,
    ),
    "line_dedup": (remove_repeated_lines, "n_lines", 0),
    "sharding": (assign_shards, "n_bytes", 0),
    "near_dedup": (find_near_duplicates, "kept", True),
    "html_text": (
        lambda docs: extract_text(docs.withColumn("html", docs.text)),
        "text",
        None,
    ),
}

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "id digest _input_0 _input_1 spans lines bytes hash slot bucket found first node group block "
    "weight priority uniform rank _slice _summary_id text_digest runs a.b `c`"
).split()


def create_edge_case_documents_df(spark):
    rows = [
        (doc_id, text, None if doc_id % 2 else "web")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, None, None),
        (None, generate_text(1), ""),
        (-(2**63), generate_text(2), "web"),
    ]
    rows += [(50, generate_text(3), "web")] * 3 + [(50, generate_text(4), "web")]
    # Synthetic bytes that are deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 60L, CAST(X'61FF20C3' AS string), 'web'")
    return create_df(spark, rows, DOCUMENTS_SCHEMA).union(invalid_utf8_df)


@pytest.fixture(scope="module")
def results(spread_spark):
    """Run each operator on edge-case and empty input in a thread pool, and yield the futures."""
    docs = create_edge_case_documents_df(spread_spark)

    def run_operator(name, df):
        operator, column, _ = OPERATORS[name]
        extra_columns = [*CONFLICTING_COLUMN_NAMES, *({column.upper()} - {"TEXT"})]
        result_df = operator(df.select("*", *(lit(c).alias(c) for c in extra_columns)))
        return (
            result_df.withColumn("text", make_valid_utf8("text")).drop("html").toArrow()
        )

    with ThreadPoolExecutor(5) as pool:
        yield {
            name: [pool.submit(run_operator, name, df) for df in (docs, docs.limit(0))]
            for name in OPERATORS
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_all_rows_and_passthrough_columns(spark, results, name):
    _, column, expected_for_null = OPERATORS[name]
    table = results[name][0].result()
    rows = table.to_pylist()
    input_rows = (
        create_edge_case_documents_df(spark).select("doc_id", "source").collect()
    )
    assert sorted(repr((r["doc_id"], r["source"])) for r in rows) == sorted(
        repr(tuple(row)) for row in input_rows
    )
    assert all(row[c] == c for row in rows for c in CONFLICTING_COLUMN_NAMES)
    assert [c.lower() for c in table.schema.names].count(column) == 1
    assert [row[column] for row in rows if row["doc_id"] == 0] == [expected_for_null]
    assert len({repr(row) for row in rows if row["doc_id"] == 50}) == 2


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output_with_same_schema(results, name):
    populated, empty = (future.result() for future in results[name])
    assert empty.num_rows == 0
    assert (empty.schema.names, empty.schema.types) == (
        populated.schema.names,
        populated.schema.types,
    )
