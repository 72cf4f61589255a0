"""Clusters against brute force, and estimates against held-out outcomes."""

from __future__ import annotations

import math
from datetime import date, timedelta
from functools import partial

import numpy as np
import pytest

from haulyard.jobs import JOBS
from haulyard.ml import clusters, jobs
from haulyard.ml.forecast import forecast_failures
from haulyard.session import run_concurrently
from tests.support import (
    assert_rows_equal,
    run_sql_with_definitions,
    make_failure_event,
    create_df,
    make_repair_event,
    collect_sorted_rows,
    parse_utc,
    write_sources,
)

CUTOFF = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"
FROM_REPAIRS_WITH_DURATION = "FROM repair_costs WHERE duration_hours IS NOT NULL"


def query_single_row(data_dir, query):
    [row] = collect_sorted_rows(run_sql_with_definitions(data_dir, query))
    return row


def compute_nearest_centroid_agreement(points, labels):
    means = points.groupby(labels).mean()
    distances = np.linalg.norm(points.values[:, None] - means.values, axis=2)
    return (means.index[distances.argmin(axis=1)] == labels).mean()


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_repair_categories_are_a_tight_fixed_point_of_k_means(spark, data_dir):
    repairs = jobs.repair_clusters(spark, data_dir).toPandas()
    points = repairs[["duration_hours", "cost_usd"]]
    assert (len(repairs),) == query_single_row(
        data_dir, f"SELECT count(*) {FROM_REPAIRS_WITH_DURATION}"
    )
    assert set(repairs.cluster) == {0, 1, 2}
    assert compute_nearest_centroid_agreement(points, repairs.cluster) >= 0.99
    within = (points - points.groupby(repairs.cluster).transform("mean")) ** 2
    assert within.values.sum() <= 0.4 * ((points - points.mean()) ** 2).values.sum()


def test_three_distinct_points_use_all_clusters(spark):
    points = create_df(spark, [(0.0,)] * 500 + [(1.0,), (1000.0,)], "x double")
    assert (
        clusters.with_cluster(points, ["x"]).select("cluster").distinct().count() == 3
    )


def test_the_cluster_summary_adds_up_to_all_repairs(spark, awkward_dir):
    summary = jobs.repair_cluster_summary(spark, awkward_dir).toPandas()
    count = summary.event_count.sum()
    cost = summary.event_count @ summary.avg_cost_usd
    totals = f"SELECT count(*), sum(parts_cost), min(duration_hours), max(duration_hours) {FROM_REPAIRS_WITH_DURATION}"
    found = (count, cost, summary.min_duration.min(), summary.max_duration.max())
    assert found == pytest.approx(query_single_row(awkward_dir, totals))


def test_the_farthest_hundredth_are_outliers(spark, sample_dir):
    repairs = jobs.repair_outliers(spark, sample_dir).toPandas()
    offsets = (
        repairs.duration_hours - repairs.centre_hours,
        repairs.parts_cost - repairs.centre_cost,
    )
    np.testing.assert_allclose(repairs.distance, np.hypot(*offsets))
    assert repairs.is_outlier.sum() == pytest.approx(len(repairs) / 100, abs=1)
    assert (
        repairs.distance[repairs.is_outlier].min()
        > repairs.distance[~repairs.is_outlier].max()
    )


def test_truck_profiles_cluster_the_standardised_logarithms(spark, data_dir):
    trucks = jobs.truck_behaviour_profiles(spark, data_dir).toPandas()
    totals = f"SELECT count(DISTINCT truck_id), count(*) {FROM_REPAIRS_WITH_DURATION}"
    assert (len(trucks), trucks.repair_count.sum()) == query_single_row(
        data_dir, totals
    )
    logs = np.log1p(
        trucks[["repair_count", "avg_duration_hours", "avg_parts_cost"]].clip(lower=0)
    )
    assert set(trucks.profile) == {0, 1, 2}
    assert (
        compute_nearest_centroid_agreement(
            (logs - logs.mean()) / logs.std(), trucks.profile
        )
        >= 0.95
    )


def test_cost_estimates_beat_the_mean_on_later_repairs(spark, sample_dir):
    mean, later = query_single_row(
        sample_dir,
        f"""SELECT avg(parts_cost) FILTER (repair_end_timestamp < {CUTOFF}),
                   count(*) FILTER (repair_end_timestamp >= {CUTOFF}) FROM repair_costs""",
    )
    rows = jobs.repair_cost_regression(spark, sample_dir).toPandas()
    assert len(rows) == later
    error = np.linalg.norm(rows.actual_cost - rows.predicted_cost)
    assert error <= 0.9 * np.linalg.norm(rows.actual_cost - mean)


def test_duration_estimates_beat_the_mean_on_later_repairs(spark, sample_dir):
    mean, later = query_single_row(
        sample_dir,
        f"""SELECT avg(duration_hours) FILTER (repair_end_timestamp < {CUTOFF}),
                   count(*) FILTER (repair_end_timestamp >= {CUTOFF}) {FROM_REPAIRS_WITH_DURATION}""",
    )
    rows = jobs.repair_duration_regression(spark, sample_dir).toPandas()
    assert len(rows) == later
    error = abs(rows.actual_hours - rows.predicted_hours).mean()
    assert error <= 0.8 * abs(rows.actual_hours - mean).mean()


def test_remaining_life_estimates_beat_the_mean_on_later_days(spark, sample_dir):
    mean, later = query_single_row(
        sample_dir,
        """SELECT avg(days_to_next_failure) FILTER (next_failure_date < '2025-07-01'),
                  count(*) FILTER (feature_date >= '2025-07-01') FROM failure_labels""",
    )
    rows = jobs.remaining_life_regression(spark, sample_dir).toPandas()
    assert len(rows) == later
    assert (
        abs(rows.actual_days - rows.predicted_days).mean()
        < abs(rows.actual_days - mean).mean()
    )


def test_priorities_of_later_failures_are_mostly_right(spark, sample_dir):
    later = f"SELECT count(*) FROM failure_events WHERE failure_timestamp >= {CUTOFF}"
    rows = jobs.failure_priority_classifier(spark, sample_dir).toPandas()
    assert (len(rows),) == query_single_row(sample_dir, later)
    assert set(rows.predicted_priority) == {"HIGH", "MEDIUM", "LOW"}
    known = rows.dropna()
    assert (known.actual_priority == known.predicted_priority).mean() >= 0.65


@pytest.mark.parametrize(
    "job, least",
    [
        (jobs.repair_cost_regression, 0),
        (jobs.repair_duration_regression, 0),
        (jobs.remaining_life_regression, 1),
        (jobs.failure_volume_forecast, 0),
    ],
)
def test_estimates_stay_in_range_despite_nulls_and_new_codes(
    spread_spark, awkward_dir, job, least
):
    estimates = (
        job(spread_spark, awkward_dir).toPandas().filter(like="predicted").values
    )
    assert estimates.size and np.isfinite(estimates).all() and estimates.min() >= least


def test_the_forecast_follows_the_season_and_ignores_the_future(spark):
    start = date(2025, 10, 1)

    def usual(day):
        return round(12 + 8 * math.sin(2 * math.pi * day / 365.25))

    days = [day for day in range(-500, 0) for _ in range(usual(day))] + [3] * 900
    rows = [("SEASONAL", parse_utc("2025-10-01") + timedelta(day)) for day in days]
    rows += [("NEW", parse_utc("2025-10-02")), (None, parse_utc("2025-09-01"))]
    failures = create_df(
        spark, rows, "failure_type string, failure_timestamp timestamp"
    )
    forecast = (
        forecast_failures(failures, start).toPandas().sort_values("forecast_date")
    )
    assert list(forecast.forecast_date) == [start + timedelta(day) for day in range(30)]
    assert list(forecast.actual_failures) == [900 * (day == 3) for day in range(30)]
    np.testing.assert_allclose(
        forecast.predicted_failures, list(map(usual, range(30))), atol=1
    )


def test_a_rare_type_from_the_first_days_keeps_its_history(spark):
    start = parse_utc("2025-10-01")
    rows = [("RARE", start - timedelta(360))] * 8
    rows += [("COMMON", start - timedelta(day)) for day in range(1, 300)] * 40
    failures = create_df(
        spark, rows, "failure_type string, failure_timestamp timestamp"
    )
    rare = (
        forecast_failures(failures, start.date())
        .where("failure_type = 'RARE'")
        .toPandas()
    )
    assert rare.predicted_failures.sum() > 0


def test_open_failures_do_not_fade_and_a_misdated_event_resets_no_other_truck(
    spark, tmp_path
):
    events = [
        make_failure_event(
            "a", "a", "2024-01-01", "CRITICAL", truck={"truck_id": "neglected"}
        ),
        make_failure_event(
            "b", "b", "2025-03-01", "HIGH", truck={"truck_id": "mended"}
        ),
        make_repair_event("r", "b", truck={"truck_id": "mended"}),
    ]

    def scores(last_event):
        stray = make_repair_event("stray", "other", event_timestamp=last_event)
        (folder := tmp_path / last_event).mkdir()
        data_dir = write_sources(folder, bronze_events=[*events, stray])
        return jobs.equipment_health_scores(spark, data_dir)

    usual = scores("2025-02-01")
    assert_rows_equal(scores("2035-02-01"), usual.toArrow())
    neglected = usual.where("truck_id = 'neglected'").first()
    assert (neglected.health_band, neglected.main_concern) == ("POOR", "open_failures")


def test_health_falls_with_severe_recent_and_open_failures(spark, tmp_path):
    def broke(truck, at, severity):
        return make_failure_event(truck, truck, at, severity, truck={"truck_id": truck})

    events = [
        broke("long_ago", "2024-01-01", "CRITICAL"),
        broke("mild", "2025-03-01", "LOW"),
        broke("severe", "2025-03-01", "CRITICAL"),
        broke("still_down", "2025-03-01", "CRITICAL"),
        *(
            make_repair_event(f"r-{t}", t, truck={"truck_id": t})
            for t in ("long_ago", "mild", "severe")
        ),
    ]
    register = [{"truck_sk": 1, "truck_id": "spotless"}]
    folder = write_sources(tmp_path, bronze_events=events, truck_master=register)
    scores = (
        jobs.equipment_health_scores(spark, folder)
        .toPandas()
        .sort_values("health_score")
    )
    assert list(scores.truck_id) == [
        "still_down",
        "severe",
        "mild",
        "long_ago",
        "spotless",
    ]
    assert scores.health_score.is_unique
    best = scores.iloc[-1]
    assert (best.health_score, best.health_band, best.main_concern) == (
        100,
        "GOOD",
        None,
    )


def test_every_known_truck_has_one_health_score(spark, data_dir):
    known = """
        SELECT truck_id FROM failure_events UNION SELECT truck_id FROM repair_events
        UNION SELECT truck_id FROM truck_master UNION SELECT equipment_id FROM equipment_readings"""
    scores = jobs.equipment_health_scores(spark, data_dir).toPandas()
    assert sorted(scores.truck_id) == sorted(
        run_sql_with_definitions(data_dir, known)["truck_id"].to_pylist()
    )
    assert (
        scores.health_score.between(0, 100).all() and scores.health_band.notna().all()
    )


def test_all_models_cope_with_empty_tables(spark, empty_dir):
    fixed_sizes = {
        "failure_risk_feature_importance": 4,
        "failure_odds_logistic": 5,
        "failure_model_holdout": 3,
        "monthly_model_retraining": 5,
    }
    names = [name for name, job in JOBS.items() if job.__module__ == jobs.__name__]

    def size(name):
        return len(JOBS[name](spark, empty_dir).collect())

    sizes = run_concurrently(spark, [partial(size, name) for name in names])
    assert dict(zip(names, sizes)) == dict.fromkeys(names, 0) | fixed_sizes
