"""Tests for failure classifier training, evaluation and scoring."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql.functions import col, count

from haulyard.ml import breakdowns, evaluation, jobs, risk, serving, tables
from haulyard.sources.inputs import read_source, source_path
from haulyard.sources.upsert import BatchWriter
from haulyard.streaming.runner import read_source_stream
from tests.support import (
    assert_rows_equal,
    run_sql_with_definitions,
    create_df,
    stop_after,
)

FEATURES = list(risk.FEATURES)


def load_complete_readings(data_dir):
    return (
        run_sql_with_definitions(data_dir, "SELECT * FROM equipment_readings")
        .to_pandas()
        .dropna(subset=FEATURES)
    )


def load_labelled_readings(data_dir):
    return load_complete_readings(data_dir).query("will_fail in (0, 1)")


def compute_roc_auc(scored):
    """Return the fraction of positive/negative pairs ranked correctly, counting ties as half."""
    positive_scores, negative_scores = (
        scored.failure_probability[scored.will_fail == label].values for label in (1, 0)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_random_forest_scores_all_complete_readings_after_spark_observation(
    spark, data_dir
):
    spark.range(1).observe(Observation(), count("*")).collect()
    readings = load_complete_readings(data_dir)
    scored = jobs.failure_risk_forest(spark, data_dir).toPandas()
    assert sorted(scored.reading_id) == sorted(readings.reading_id)
    scored = scored.merge(readings)
    assert compute_roc_auc(scored) >= 0.85
    assert (scored.prediction == (scored.failure_probability > 0.5)).all()
    assert (
        scored.failure_risk == scored.prediction.map({1: "HIGH RISK", 0: "LOW RISK"})
    ).all()
    assert scored.groupby(FEATURES).failure_probability.nunique().max() == 1


def test_random_forest_is_independent_of_partitioning_and_row_order(
    spark, spread_spark, sample_dir
):
    readings = read_source(spread_spark, sample_dir, "equipment_readings").repartition(
        5
    )
    scores = jobs.failure_risk_forest(spark, sample_dir)
    repartitioned_scores = risk.score(risk.train(readings), readings).select(
        *scores.columns
    )
    assert_rows_equal(scores, repartitioned_scores.toArrow())


def test_random_forest_trained_without_failures_predicts_zero_probability(spark):
    rows = [(n, "T1", date(2025, 1, 1), n, 70.0, 1.0, 0, 0) for n in range(5)]
    readings = create_df(spark, rows, "equipment_readings")
    scored = risk.score(risk.train(readings), readings)
    assert_rows_equal(scored.select("failure_probability").distinct(), [(0.0,)])


def test_vibration_has_highest_feature_importance(spark, data_dir):
    ranking = jobs.failure_risk_feature_importance(spark, data_dir).toPandas()
    assert list(ranking.importance_rank) == [1, 2, 3, 4]
    assert ranking.feature[0] == "vibration_level"
    assert ranking.importance.is_monotonic_decreasing
    assert ranking.importance.sum() == pytest.approx(1)


def test_logistic_coefficients_match_newtons_method(spark, data_dir):
    readings = load_labelled_readings(data_dir)
    x = np.c_[np.ones(len(readings)), readings[FEATURES]]
    y = readings.will_fail.values
    coefficients = np.zeros(5)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ coefficients))
        coefficients += np.linalg.solve(x.T * (p * (1 - p)) @ x, x.T @ (y - p))
    odds = jobs.failure_odds_logistic(spark, data_dir).toPandas()
    assert list(odds.term) == ["intercept", *FEATURES] and set(odds.training_rows) == {
        len(y)
    }
    np.testing.assert_allclose(odds.coefficient, coefficients, rtol=1e-8)


def test_principal_components_match_svd(spark, data_dir):
    readings = load_complete_readings(data_dir).sort_values("reading_id")
    x = readings[FEATURES]
    x = ((x - x.mean()) / x.std()).values
    axes = np.linalg.svd(x, full_matrices=False).Vh[:2]
    components = [axis * np.sign(max(axis, key=abs)) for axis in axes]
    actual = (
        jobs.reading_principal_components(spark, data_dir)
        .toPandas()
        .sort_values("reading_id")
    )
    np.testing.assert_allclose(
        actual[["pc1", "pc2"]], x @ np.transpose(components), atol=1e-9
    )


def test_holdout_metrics_match_stored_scores(spark, warehouse, sample_dir):
    readings = read_source(spark, sample_dir, "equipment_readings")
    results = evaluation.compare_models(
        warehouse, readings, jobs.HOLDOUT_START
    ).collect()
    stored = warehouse.read(tables.HOLDOUT_SCORES).toPandas()
    is_holdout = load_labelled_readings(sample_dir).reading_date >= jobs.HOLDOUT_START
    assert len(results) == 3
    for result in results:
        scored = stored[stored.model == result.model]
        predicted_failure = scored.failure_probability > 0.5
        actual_failure = scored.will_fail == 1
        assert (result.train_rows, result.test_rows) == (
            sum(~is_holdout),
            sum(is_holdout),
        )
        assert result.true_positives == sum(predicted_failure & actual_failure)
        assert result.false_positives == sum(predicted_failure & ~actual_failure)
        assert result.false_negatives == sum(~predicted_failure & actual_failure)
        assert result.accuracy == pytest.approx(
            (predicted_failure == actual_failure).mean()
        )
        assert (
            result.auc == pytest.approx(compute_roc_auc(scored))
            and 0.75 < result.auc < 0.97
        )


def test_frozen_model_is_accurate_before_sensor_drift(spark, sample_dir):
    eval_readings = load_labelled_readings(sample_dir)
    eval_readings = eval_readings[eval_readings.reading_date >= date(2025, 1, 1)]
    readings_by_month = eval_readings.groupby(
        eval_readings.reading_date.map(lambda day: day.replace(day=1))
    )
    metrics = (
        jobs.prediction_accuracy_monthly(spark, sample_dir)
        .orderBy("month_start")
        .toPandas()
    )
    assert list(metrics.reading_count) == list(readings_by_month.size())
    assert list(metrics.failure_count) == list(readings_by_month.will_fail.sum())
    np.testing.assert_allclose(
        metrics.avg_vibration, readings_by_month.vibration_level.mean()
    )
    misclassified = (
        metrics.predicted_failures + metrics.failure_count - 2 * metrics.true_positives
    )
    np.testing.assert_allclose(
        metrics.accuracy, 1 - misclassified / metrics.reading_count
    )
    assert metrics[metrics.month_start < date(2025, 9, 1)].accuracy.min() >= 0.7


def test_each_monthly_model_is_saved_and_evaluated_on_its_month(
    spark, warehouse, sample_dir
):
    months = [date(2025, 7, 1), date(2030, 1, 1)]
    readings = read_source(spark, sample_dir, "equipment_readings")
    july_metrics, future_metrics = evaluation.retrain_monthly(
        warehouse, readings, months
    ).collect()
    labelled = load_labelled_readings(sample_dir)
    assert (
        future_metrics.train_rows,
        future_metrics.test_rows,
        future_metrics.auc,
    ) == (len(labelled), 0, None)

    saved_model = serving.load_model(warehouse, "failure_risk_monthly/2025-07")
    july_readings = risk.filter_labelled(readings).where(
        "reading_date BETWEEN '2025-07-01' AND '2025-07-31'"
    )
    scored = risk.score(saved_model, july_readings).toPandas()
    assert (july_metrics.train_rows, july_metrics.test_rows) == (
        sum(labelled.reading_date < months[0]),
        len(scored),
    )
    assert (
        july_metrics.auc == pytest.approx(compute_roc_auc(scored))
        and july_metrics.auc > 0.75
    )


def test_evaluation_jobs_use_default_split_dates(spark, sample_dir):
    dates = load_labelled_readings(sample_dir).reading_date
    month_starts = [date(2025, month, 1) for month in range(7, 13)]
    split_sizes = [
        (start, sum(dates < start), sum(dates < end) - sum(dates < start))
        for start, end in zip(month_starts, month_starts[1:])
    ]
    monthly = jobs.monthly_model_retraining(spark, sample_dir)
    assert_rows_equal(
        monthly.select("month_start", "train_rows", "test_rows"), split_sizes
    )
    assert [dtype for _, dtype in monthly.dtypes] == [
        "date",
        *["bigint"] * 3,
        "double",
        "double",
    ]
    holdout = jobs.failure_model_holdout(spark, sample_dir).select(
        "train_rows", "test_rows"
    )
    assert_rows_equal(
        holdout, [(split_sizes[0][1], len(dates) - split_sizes[0][1])] * 3
    )


def test_streaming_and_nightly_scores_match_random_forest(spark, awkward_dir):
    columns = ("reading_id", "failure_probability", "failure_risk")
    batch_scores = jobs.failure_risk_forest(spark, awkward_dir).select(*columns)
    assert_rows_equal(
        jobs.stream_risk_scoring(spark, awkward_dir).select(*columns),
        batch_scores.toArrow(),
    )

    readings = read_source(spark, awkward_dir, "equipment_readings")
    model = risk.train(readings.where("reading_date < '2025-12-01'"))
    nightly_scores = jobs.nightly_risk_scores(spark, awkward_dir)
    for score_date in ("2025-12-30", "2025-12-31"):
        latest = serving.latest_readings(
            readings.where(col("reading_date") <= score_date)
        )
        expected = risk.score(model, latest).select(*columns).toArrow()
        assert_rows_equal(
            nightly_scores.where(col("score_date") == score_date).select(*columns),
            expected,
        )


def test_monthly_breakdown_scores_rank_failures_and_match_observed_rate(
    spark, sample_dir
):
    labels_query = """
        SELECT snapshot_date AS score_date, truck_id, EXISTS (
            SELECT 1 FROM failure_recurrence f WHERE f.truck_id = s.truck_id AND
                (failure_timestamp AT TIME ZONE 'UTC')::DATE - snapshot_date BETWEEN 0 AND 29
        )::INT AS actual_failure
        FROM fleet_as_of_snapshots s WHERE snapshot_date BETWEEN '2025-07-01' AND '2025-12-01'"""
    scores = jobs.maintenance_risk_scores(spark, sample_dir)
    assert_rows_equal(
        scores.select(*scores.columns[:3]),
        run_sql_with_definitions(sample_dir, labels_query),
    )
    scored = scores.withColumnRenamed("actual_failure", "will_fail").toPandas()
    assert compute_roc_auc(scored) >= 0.65
    assert scored.failure_probability.mean() == pytest.approx(
        scored.will_fail.mean(), abs=0.08
    )


def test_breakdown_features_do_not_leak_data_on_or_after_score_date(spark):
    score_date = date(2025, 7, 1)
    snapshot_schema = (
        "truck_id string, snapshot_date date, status string, in_service_date date"
    )

    def build_example(*dates):
        totals_schema = (
            "truck_id string, feature_date date, failures long, repairs long"
        )
        readings = [
            (1, "T1", day, 1, 70.0, vibration, 0, 1)
            for day in dates
            for vibration in (1.0, 3.0)
        ]
        return breakdowns.build_monthly_examples(
            create_df(spark, [("T1", score_date)], snapshot_schema),
            create_df(spark, [("T1", day, 1, 1) for day in dates], totals_schema),
            create_df(spark, readings, "equipment_readings"),
        ).first()

    past_only = build_example(date(2025, 6, 30))
    with_future = build_example(date(2025, 6, 30), score_date, date(2025, 8, 1))
    assert (past_only.actual_failure, with_future.actual_failure) == (
        0,
        1,
    ) and past_only[3:] == with_future[3:]


def test_partially_saved_model_is_never_loaded(spark, warehouse, awkward_dir):
    readings = read_source(spark, awkward_dir, "equipment_readings")
    with pytest.raises(LookupError):
        serving.load_model(warehouse)
    saved_model = serving.train_and_save(warehouse, readings.limit(0))
    with stop_after(PipelineModel, "save"):
        serving.train_and_save(warehouse, readings)
    assert serving.load_model(warehouse).uid == saved_model.uid


def test_nightly_rerun_overwrites_only_its_score_date(spark, warehouse, awkward_dir):
    readings = read_source(spark, awkward_dir, "equipment_readings")
    serving.train_and_save(warehouse, readings)
    score_dates = [date(2025, 7, 1), date(2025, 12, 1)]
    for score_date in (*score_dates, score_dates[0]):
        stored = serving.score_fleet(warehouse, readings, score_date)

    complete_readings = load_complete_readings(awkward_dir).sort_values(
        ["reading_date", "reading_id"]
    )
    latest_by_date = {
        day: complete_readings[complete_readings.reading_date <= day]
        .groupby("equipment_id")
        .last()
        for day in score_dates
    }
    expected = [
        (score_date, *pair)
        for score_date in score_dates
        for pair in latest_by_date[score_date].reading_id.items()
    ]
    assert_rows_equal(
        stored.select("score_date", "equipment_id", "reading_id"), expected
    )
    at_risk = stored.where("failure_probability > 0.5").toArrow()
    assert at_risk.num_rows
    assert_rows_equal(warehouse.read(tables.ALERTS).select(*stored.columns), at_risk)


def test_restarted_stream_matches_batch_scores_without_duplicates(
    spark, warehouse, awkward_dir, tmp_path
):
    readings = read_source(spark, awkward_dir, "equipment_readings")
    serving.train_and_save(warehouse, readings)

    def append_and_score(df):
        df.write.mode("append").parquet(
            source_path(str(tmp_path), "equipment_readings")
        )
        stream = read_source_stream(spark, str(tmp_path), "equipment_readings")
        return serving.score_stream(warehouse, stream)

    with stop_after(BatchWriter, "write"):
        append_and_score(readings.where("reading_id < 200"))
    stored = append_and_score(readings.where("reading_id >= 200"))
    batch_scores = risk.score(serving.load_model(warehouse), readings)
    assert_rows_equal(stored, batch_scores.select(*stored.columns).toArrow())
