"""Test the output of each pipeline stage, including on edge-case input. All texts are synthetic."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from haulyard.sources.inputs import source_path
from tests.llm.samples import DOCUMENTS_SCHEMA, generate_text
from tests.support import create_arrow_table, create_df

BENCHMARK_ITEM = generate_text("item", 20)
ROWS = [
    (0, None, None),
    (1, "", "a"),
    (2, generate_text("long", 20_000), None),
    (3, generate_text(3), "a"),
    (3, generate_text(3), "a"),
    (4, generate_text(3) + " more", "a"),
    (5, f"{generate_text(5)} {BENCHMARK_ITEM}", None),
    (None, generate_text(6), "a"),
]
# Input column names that collide with the operators' output columns.
CONFLICTING_COLUMN_NAMES = [
    "kept",
    "rejected_by",
    "component_id",
    "contaminated",
    "leaks",
    "size",
    "copies",
    "id",
]


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("pipeline"))
    pq.write_table(
        create_df(spark, ROWS, DOCUMENTS_SCHEMA).toArrow(),
        source_path(data_dir, "documents"),
    )
    benchmark_table = create_arrow_table(
        [{"item_id": 1, "text": BENCHMARK_ITEM}], "item_id bigint, text string"
    )
    pq.write_table(benchmark_table, source_path(data_dir, "benchmark"))
    return data_dir


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_rules", [2, 3, 3, 4, 5, None]),
        ("near_dedup", [0, 1, 2, 3, 5, None]),
        ("decontamination", [0, 1, 2, 3, 3, 4, None]),
        ("source_mixing", [3, 3, 4, None] * 3),
        ("sharding", [row[0] for row in ROWS]),
    ],
)
def test_stage_handles_edge_case_and_empty_input(spark, source_dir, name, ids):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = create_df(spark, ROWS, DOCUMENTS_SCHEMA).withColumns(
        {column: lit("own") for column in CONFLICTING_COLUMN_NAMES}
    )
    result_df = stage(spark, docs, source_dir)
    added_columns = ["n_bytes", "shard_id", "shard_depth"] if name == "sharding" else []
    assert result_df.columns == docs.columns + added_columns
    rows = [
        row
        for row in result_df.collect()
        if name != "source_mixing" or row.source == "a"
    ]
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    assert {row[column] for row in rows for column in CONFLICTING_COLUMN_NAMES} == {
        "own"
    }
    assert stage(spark, docs.limit(0), source_dir).isEmpty()


def test_pipeline_end_to_end(spark, source_dir):
    rows = corpus_pipeline.run(spark, source_dir).collect()
    assert Counter(row.doc_id for row in rows) == {2: 1, 3: 3, None: 3}
    assert {row.shard_id for row in rows} == {"h"}
