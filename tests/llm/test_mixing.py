"""Test source mixing against hand-computed targets, sample sizes and inclusion odds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from haulyard.llm import jobs
from haulyard.llm.mixing import plan_mix, assign_cyclic_weights, replicate_rows
from tests.llm.samples import DOCUMENTS_SCHEMA, read_texts, split_words
from tests.support import assert_rows_equal, create_df, get_physical_plan

WEIGHTS_SCHEMA = "source string, weight double"


def create_corpus_df(spark, **word_counts):
    """Create ten-word documents that add up to the given word count for each source."""
    sources = [
        source for source, n_words in word_counts.items() for _ in range(n_words // 10)
    ]
    return create_df(
        spark,
        [(doc_id, "w " * 10, source) for doc_id, source in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = create_df(
        spark,
        [(1, "", source) for source in (None, "é", "a", "B", "a")],
        DOCUMENTS_SCHEMA,
    )
    expected = [("B", 5.0), ("a", 2.0), ("é", 1.0), (None, 5.0)]
    assert_rows_equal(assign_cyclic_weights(docs_df, [5, 2, 1]), expected)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spread_spark):
    # Source b starts below its cap but exceeds it once source a's excess is redistributed.
    docs_df = create_corpus_df(spread_spark, a=10, b=100, c=800, unweighted=90)
    weights_df = create_df(
        spread_spark,
        [("a", 5.0), ("b", 2.0), ("c", 1.0), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    mixed_df = replicate_rows(plan_mix(docs_df, weights_df))
    totals_df = mixed_df.groupBy("source", "source_size", "target").agg(F.sum("size"))
    assert_rows_equal(
        totals_df, [("a", 10, 30.0, 30), ("b", 100, 300.0, 300), ("c", 800, 670.0, 670)]
    )
    assert "Python" not in get_physical_plan(mixed_df)


def test_inclusion_odds_follow_priority_after_guaranteed_copies(spread_spark):
    docs_df = create_corpus_df(spread_spark, a=40_000).withColumn(
        "liking", expr("IF(doc_id % 2 = 0, 9, 1)")
    )
    plan_pdf = plan_mix(
        docs_df, assign_cyclic_weights(docs_df, [1]), share=1.5, priority="liking"
    ).toPandas()
    assert set(plan_pdf.copies) == {1, 2} and plan_pdf.copies.sum() == 6_000
    # Odds of 3 and 1/3 give an odds ratio of 9 and select half the documents for an extra copy.
    assert list(plan_pdf.groupby("liking").copies.mean()) == pytest.approx(
        [1.25, 1.75], abs=0.03
    )


def test_null_priority_documents_only_fill_remaining_quota(spark):
    docs_df = create_corpus_df(spark, a=1_000).withColumn(
        "liking", expr("IF(doc_id < 20, 1, NULL)")
    )
    plan_df = plan_mix(
        docs_df, assign_cyclic_weights(docs_df, [1]), share=0.5, priority="liking"
    )
    assert_rows_equal(
        plan_df.groupBy("liking").agg(F.sum("copies")), [(1, 20), (None, 30)]
    )


def test_job_meets_targets_within_tolerance_and_is_deterministic(
    spark, spread_spark, corpus_dir
):
    result = jobs.source_mix(spark, corpus_dir).toArrow()
    assert_rows_equal(jobs.source_mix(spread_spark, corpus_dir), result)
    mix_pdf = result.to_pandas().sort_values("doc_id")
    assert list(mix_pdf["size"]) == [
        len(split_words(text)) for text in read_texts(corpus_dir)
    ]
    assert (mix_pdf.taken <= 3 * mix_pdf["size"]).all()
    by_source = mix_pdf.groupby("source", dropna=False)
    assert by_source.target.first().sum() == pytest.approx(mix_pdf["size"].sum())
    assert (
        abs(by_source.taken.sum() - by_source.target.first())
        <= by_source["size"].max() / 2
    ).all()
