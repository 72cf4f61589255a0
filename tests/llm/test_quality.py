"""Test quality metrics, rule results and rule evaluation order. All texts are synthetic."""

from __future__ import annotations

from unittest.mock import patch

from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit, md5, raise_error, sequence

from haulyard.llm import jobs
from haulyard.llm.quality import (
    METRICS,
    TOO_SHORT,
    Rule,
    RuleProfile,
    apply_rules,
    profile_rules,
)
from tests.llm.samples import (
    run_sql_definition,
    collect_ordered_by_id,
    create_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, get_physical_plan


def test_job_matches_sql_definition(spark, corpus_dir):
    expected = run_sql_definition(corpus_dir, "quality_verdicts")
    assert_rows_equal(jobs.quality_verdicts(spark, corpus_dir), expected)


def test_metrics_match_hand_computed_values(spark):
    docs = create_documents_df(
        spark, ["a b c d\n \na b c d\n \nÉ# 12 a b c", "x x x x", "x x x"]
    )
    metrics_df = docs.select(
        "doc_id", *(metric(col("text")).alias(name) for name, metric in METRICS.items())
    )
    assert collect_ordered_by_id(metrics_df, *METRICS) == [
        (13, 15, 1, 3, 1, 11, 1, 1),
        (4, 4, 0, 1, 0, 4, 0, 0),
        (3, 3, 0, 1, 0, 0, 0, 0),
    ]


def test_each_rule_rejects_violating_text(spark):
    cases = {
        None: f"{generate_text(0)} trash",
        "too_short": generate_text(1, 49),
        "repeated_phrases": f"{generate_text(2, 30)} " * 2,
        "repeated_lines": generate_text(3) + "\nHome page" * 4,
        "odd_word_length": generate_text(4).replace(" ", "zzzzzz "),
        "symbols": generate_text(5).replace(" ", "# ", 9),
        "few_letters": " ".join([generate_text(6), *map(str, range(1000, 1021))]),
        "shouting": generate_text(7).upper(),
        "abuse": f"{generate_text(8)} stupid Moron!",
    }
    result_df = apply_rules(create_documents_df(spark, cases.values()))
    assert collect_ordered_by_id(result_df, "rejected_by", "kept") == [
        (name, not name) for name in cases
    ]
    assert "Python" not in get_physical_plan(result_df)


def test_rules_are_ordered_by_marginal_rejections_per_second():
    seconds = {"idle": 0.5, "dear": 10.0, "twin": 1.1, "cheap": 1.0, "rare": 1.0}
    rejections = {("cheap", "twin"): 30, ("dear",): 40, ("rare",): 5, (): 25}
    profile = RuleProfile(
        seconds, {frozenset(names): n for names, n in rejections.items()}
    )
    assert profile.best_order() == ["cheap", "rare", "dear", "idle", "twin"]


def test_profiling_measures_cost_and_selectivity(spark):
    slow_predicate = exists(
        sequence(col("id"), lit(1_000_000)), lambda n: md5(F.bin(n)) == ""
    )
    profile = profile_rules(
        spark.range(0, 10, 1, 1), {"slow": slow_predicate, "quick": col("id") < 3}
    )
    assert profile.rejections == {frozenset(["quick"]): 3, frozenset(): 7}
    assert profile.seconds["slow"] > profile.seconds["quick"]


def test_rules_short_circuit_after_first_rejection(spark):
    raising_rule = Rule(
        "trap", lambda metrics: raise_error(metrics["text"]).cast("boolean")
    )
    profile = RuleProfile(
        {"trap": 1.0, "too_short": 1.0}, {frozenset(["too_short"]): 1}
    )
    with patch("haulyard.llm.quality.profile_rules", return_value=profile):
        result_df = apply_rules(
            create_documents_df(spark, ["short"]), [raising_rule, TOO_SHORT]
        )
    assert collect_ordered_by_id(result_df, "rejected_by") == ["too_short"]
