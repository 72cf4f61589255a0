"""Tests for reports without an exact SQL definition, and for how reports scan storage."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest

from haulyard.maintenance import silver
from haulyard.maintenance.jobs import audits, layers, reports
from haulyard.maintenance.notes import NOTE_INPUTS, extract_note_themes
from haulyard.maintenance.readers import read_events
from haulyard.sources.warehouse import ROOT_SETTING, Warehouse
from tests.support import (
    assert_rows_equal,
    run_sql_with_definitions,
    make_bronze_event,
    make_failure_event,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    parse_utc,
    write_sources,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_column_profile_has_exact_null_counts_and_approximate_distinct_counts(
    spark, data_dir
):
    profile = audits.bronze_column_profile(spark, data_dir).collect()
    assert len(profile) == 12
    for path, row_count, null_count, approx_distinct in profile:
        query = (
            f"SELECT count(*), count({path}), count(DISTINCT {path}) FROM bronze_events"
        )
        [(total, non_null, distinct)] = collect_sorted_rows(
            run_sql_with_definitions(data_dir, query)
        )
        assert (row_count, null_count) == (total, total - non_null)
        assert approx_distinct == pytest.approx(distinct, rel=0.03)


def test_budget_quantiles_are_within_rank_tolerance(spark, data_dir):
    query = "SELECT * FROM repair_costs WHERE duration_hours IS NOT NULL"
    repairs = run_sql_with_definitions(data_dir, query).to_pylist()
    budgets = reports.repair_budget_quantiles(spark, data_dir).collect()
    assert sum(budget.repair_count for budget in budgets) == len(repairs)
    for budget in budgets:
        group = [
            row for row in repairs if row["repair_category"] == budget.repair_category
        ]
        for metric, column in (("duration", "duration_hours"), ("cost", "parts_cost")):
            for percentile in (50, 90):
                estimate, rank = (
                    budget[f"{metric}_p{percentile}"],
                    len(group) * percentile / 100,
                )
                assert sum(row[column] < estimate - 1e-9 for row in group) <= rank + 1
                assert sum(row[column] <= estimate + 1e-9 for row in group) >= rank - 1


def test_note_themes_are_full_phrases_and_shared_bigrams(spark, tmp_path):
    texts = [
        "At the gate the Slack  adjuster jammed; slack adjuster rattled, no leak after 2 hours ✓",
        "road run\n" * 5000 + "très fort",
        "the - 45",
    ]
    events = [
        make_bronze_event(str(n), notes={"driver_note": text})
        for n, text in enumerate(texts)
    ]
    clean_df = read_events(
        spark, write_sources(tmp_path, bronze_events=events), *NOTE_INPUTS
    )
    phrases = [
        "gate",
        "slack adjuster jammed",
        "slack adjuster rattled",
        "no leak",
        "hours",
    ]
    expected = [
        (theme, 1) for theme in (*phrases, "slack adjuster", "road run", "très fort")
    ]
    assert_rows_equal(
        extract_note_themes(clean_df, min_notes=1).select("theme", "note_count"),
        expected,
    )


def test_note_insights_deduplicate_events_and_report_trends(spark, tmp_path):
    def make_event_with_note(index, timestamp, text):
        return make_failure_event(
            f"e{index}",
            f"f{index}",
            timestamp,
            ingested=timestamp,
            notes={"driver_note": text},
        )

    events = [
        make_event_with_note(n, "2025-01-01", "Flat tire, flat tire") for n in range(3)
    ]
    events += [
        make_event_with_note(n, "2025-12-01", "the hose burst") for n in (3, 4, 5, 5)
    ]
    events += [
        make_event_with_note(6, "2025-12-01", "odd noise"),
        make_event_with_note(7, "2025-01-01", "x"),
        make_bronze_event("silent"),
    ]
    source_dir = write_sources(tmp_path, bronze_events=events)
    insights = reports.maintenance_note_insights(spark, source_dir)
    january = parse_utc("2025-01-01")
    december = parse_utc("2025-12-01")
    assert_rows_equal(
        insights.drop("problem_rank", "problem_score", "system_lift", "severity_lift"),
        [
            ("cab", "flat tire", 3, 3 / 8, "TIRE", 1.0, 0.0, january, january),
            ("cab", "hose burst", 3, 3 / 8, "TIRE", 1.0, 2.0, december, december),
        ],
    )


def test_problem_themes_rank_above_more_frequent_boilerplate(spark, tmp_path):
    events = []
    for index in range(200):
        is_problem = index % 25 == 0
        text = "watch; next service" + "; smoke from hub" * is_problem
        severity = "CRITICAL" if is_problem or index % 7 == 0 else "LOW"
        events.append(
            make_failure_event(
                str(index), "f", severity=severity, notes={"driver_note": text}
            )
        )
    source_dir = write_sources(tmp_path, bronze_events=events)
    insights = reports.maintenance_note_insights(spark, source_dir)
    expected = [
        (1, "hub", 8),
        (2, "smoke", 8),
        (3, "next service", 200),
        (4, "watch", 200),
    ]
    assert_rows_equal(insights.select("problem_rank", "theme", "note_count"), expected)


def test_report_reads_stored_clean_events_from_populated_warehouse(spark, awkward_dir):
    session = spark.newSession()
    warehouse = Warehouse.scratch(session, "maintenance")
    session.conf.set(ROOT_SETTING, warehouse.root)
    with patch.object(Warehouse, "of_session", return_value=warehouse):
        clean_df = layers.maintenance_events_clean(session, awkward_dir)
        costs = reports.repair_costs(session, awkward_dir)
    assert set(costs.inputFiles()) == set(clean_df.inputFiles())
    assert_rows_equal(
        costs, run_sql_with_definitions(awkward_dir, "SELECT * FROM repair_costs")
    )


def test_deduplication_breaks_ties_by_content_not_row_order(spark):
    rows = [
        make_bronze_event("e", truck=None),
        make_bronze_event("e", tags=["a"]),
        make_bronze_event("e", tags=["b"]),
    ]
    forward_result, reversed_result = (
        silver.clean_candidates(create_df(spark, ordered_rows, "bronze_events")).first()
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result and forward_result.truck_id == "T1"


def test_report_prunes_unused_nested_fields(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = get_physical_plan(reports.mtbf_by_truck(session, sample_dir))
    [read_schema] = re.findall("ReadSchema: (.*)", plan)
    assert "truck:struct<truck_id:string>" in read_schema
    assert not re.search(
        "notes|diagnostics|parts_used|producer|_rescued_data", read_schema
    )


def test_failures_and_repairs_share_one_bronze_scan(spark, sample_dir):
    costs = reports.repair_costs(spark, sample_dir)
    costs.collect()
    final_plan = get_physical_plan(costs).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan
