"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the output of the previous stage, and the source directory.
Every stage except the last preserves its input columns, regardless of their names, and every
stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from haulyard.llm.corpus import Corpus
from haulyard.llm.decontamination import detect_contamination
from haulyard.llm.jobs import SOURCE_WEIGHTS, read_table
from haulyard.llm.mixing import plan_mix, assign_cyclic_weights, replicate_rows
from haulyard.llm.near_dedup import drop_near_duplicates
from haulyard.llm.quality import apply_rules
from haulyard.llm.sharding import assign_shards
from haulyard.operators.lineage import materialize


def _select_rows(
    docs: DataFrame, selector: Callable[[DataFrame], DataFrame], *input_columns: str
) -> DataFrame:
    """Filter or replicate rows with `selector` on `input_columns`, preserving the original columns."""
    corpus = Corpus(docs)
    return corpus.result(
        selector(
            corpus.rows.withColumns({name: corpus[name] for name in input_columns})
        )
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including null and empty texts. Duplicates are kept."""
    return _select_rows(docs, lambda df: apply_rules(df).where("kept"), "text")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (similarity >= 0.8).

    Duplicate rows collapse to one, null ids sort last, and texts without words never match.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing at least half of a benchmark item. Null and empty texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _select_rows(
        docs,
        lambda df: detect_contamination(df, benchmark).where("NOT contaminated"),
        "text",
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times so that every source, including null, meets its weight.

    Texts without words are dropped, and duplicate rows are sampled the same number of times.
    """
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return _select_rows(
        docs,
        lambda df: replicate_rows(plan_mix(df, weights)),
        "doc_id",
        "text",
        "source",
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the `assign_shards` columns and cluster the rows by shard."""
    return (
        assign_shards(docs)
        .hint("rebalance", "shard_id")
        .sortWithinPartitions("shard_id")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results."""
    docs = read_table(spark, sf_dir, "documents")
    for index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize(docs) if index else docs, sf_dir)
    return docs
