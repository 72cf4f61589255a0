"""Jobs that run each operator with production settings on a full table from a source directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    size,
)

from haulyard.llm import quality
from haulyard.llm.cross_entropy import score_cross_entropy
from haulyard.llm.decontamination import detect_contamination
from haulyard.llm.html_text import extract_text
from haulyard.llm.line_dedup import remove_repeated_lines
from haulyard.llm.mixing import plan_mix, assign_cyclic_weights
from haulyard.llm.near_dedup import BBitMinHash, find_near_duplicates
from haulyard.llm.sharding import assign_shards
from haulyard.llm.suffix_dedup import remove_repeated_substrings
from haulyard.llm.token_counts import count_tokens
from haulyard.sources.inputs import source_path

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `benchmark`, `labels` or `pages` Parquet table."""
    return spark.read.parquet(source_path(data_dir, name))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and list the matched items."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    containment = coalesce(array_max("leaks.containment"), lit(0.0)).alias(
        "containment"
    )
    return detect_contamination(docs, benchmark).select(
        "doc_id", "contaminated", containment, "leaks"
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, targeting high-quality, non-toxic text."""
    target_labels = read_table(spark, data_dir, "labels").where(
        "quality = 1 AND toxic = 0"
    )
    scored = score_cross_entropy(
        read_table(spark, data_dir, "documents"), target_labels
    )
    return scored.select(
        "doc_id", "n_tokens", "target_loss", "background_loss", "score"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(read_table(spark, data_dir, "documents"), path).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling through 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics and whether it passes all quality rules."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality.apply_rules(
        read_table(spark, data_dir, "documents"), report=metric_names
    )
    metrics = {name: col(name) for name in metric_names}
    base_failed = quality.TOO_SHORT.rejects(metrics) | quality.REPEATED_PHRASES.rejects(
        metrics
    )
    return evaluated.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 400-byte substrings and return per-document statistics.

    `n_bytes` is the size before removal, and `has_repeats` indicates whether anything was removed.
    `n_shared_words` counts the words in passages of over 50 words shared with another document,
    including passages that are retained because they are shorter than 400 bytes.
    """
    docs = read_table(spark, data_dir, "documents")
    cleaned = remove_repeated_substrings(
        docs, min_bytes=400, keep_first=False, report_words=51
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        (col("n_removed") > 0).alias("has_repeats"),
        "n_shared_words",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows across the corpus, keeping the first occurrence."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed_lines", "text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards with at most 64 MiB of text."""
    sharded = assign_shards(read_table(spark, data_dir, "documents"))
    return sharded.select("doc_id", "n_bytes", "shard_id", "shard_depth")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at 85 percent Jaccard similarity over five-word shingles."""
    clustered = find_near_duplicates(
        read_table(spark, data_dir, "documents"), BBitMinHash(percent=85)
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text from each web page."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )
