"""Test shard assignment against a reference that splits buckets one hash bit at a time."""

from __future__ import annotations

import random

import pytest

from haulyard.llm import jobs
from haulyard.llm.sharding import assign_shards, write_shards
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    collect_ordered_by_id,
    create_documents_df,
    read_texts,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan


def split(rows, max_bytes, prefix=""):
    """Return (doc_id, shard_id, shard_depth) for each (doc_id, hash bits, size) row."""
    if len(rows) <= 1 or sum(size for _, _, size in rows) <= max_bytes:
        return [(doc_id, f"h{prefix}", len(prefix)) for doc_id, _, _ in rows]
    buckets = {
        prefix + bit: [r for r in rows if r[1].startswith(prefix + bit)] for bit in "01"
    }
    return [
        assignment
        for child_prefix, bucket in buckets.items()
        for assignment in split(bucket, max_bytes, child_prefix)
    ]


@pytest.mark.parametrize("limit", [100, 2_000])
def test_only_oversized_buckets_split(spread_spark, limit):
    rng = random.Random(limit)
    docs = create_documents_df(
        spread_spark, ["é" * rng.choice([0, 1, 30, 30, 70]) for _ in range(400)]
    )
    hash_bits_expr = "lpad(bin(xxhash64(0, doc_id, xxhash64(text))), 64, '0')"
    rows = docs.selectExpr("doc_id", hash_bits_expr, "octet_length(text)").collect()
    sharded_df = assign_shards(docs, limit)
    assert_rows_equal(
        sharded_df.select("doc_id", "shard_id", "shard_depth"), split(rows, limit)
    )
    assert "Python" not in get_physical_plan(sharded_df)


def test_corpus_growth_only_splits_existing_shards(spark):
    before, after = (
        collect_ordered_by_id(
            assign_shards(create_documents_df(spark, ["0123456789"] * n), 300),
            "shard_id",
        )
        for n in (100, 300)
    )
    assert len(set(before)) < len(set(after))
    assert all(new.startswith(old) for old, new in zip(before, after))


def test_heavily_duplicated_row_spans_overflow_shards(spread_spark):
    rows = [(1, "0123456789")] * 95 + [(n, "abc") for n in range(2, 30)]
    sharded_pdf = assign_shards(
        create_df(spread_spark, rows, DOCUMENTS_SCHEMA), 100
    ).toPandas()
    assert (
        len(sharded_pdf) == len(rows)
        and sharded_pdf.groupby("shard_id").n_bytes.sum().max() == 100
    )
    assert sharded_pdf[sharded_pdf.doc_id == 1].shard_id.nunique() == 10


def test_each_shard_is_written_as_one_file(spark, tmp_path):
    sharded_df = assign_shards(create_documents_df(spark, ["0123456789"] * 50), 200)
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(stored_df.select(*sharded_df.columns), sharded_df.toArrow())
    assert (
        len(stored_df.inputFiles())
        == len(set(collect_ordered_by_id(sharded_df, "shard_id")))
        > 2
    )


def test_corpus_under_size_limit_uses_single_shard(spark, corpus_dir):
    expected = [(len((text or "").encode()), "h") for text in read_texts(corpus_dir)]
    assert (
        collect_ordered_by_id(
            jobs.document_shards(spark, corpus_dir), "n_bytes", "shard_id"
        )
        == expected
    )
