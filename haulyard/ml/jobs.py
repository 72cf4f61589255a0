"""Jobs that build feature tables, models and scores from a directory of source tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, trunc

from haulyard.fleet.history import build_monthly_snapshots
from haulyard.maintenance import readers
from haulyard.maintenance.reliability import get_dated_failures
from haulyard.maintenance.repairs import filter_known_duration
from haulyard.ml import (
    breakdowns,
    clusters,
    estimates,
    evaluation,
    features,
    health,
    risk,
    serving,
    tables,
)
from haulyard.ml.components import with_principal_components
from haulyard.ml.forecast import forecast_failures
from haulyard.operators.lineage import materialize
from haulyard.sources.inputs import read_source
from haulyard.sources.warehouse import Warehouse
from haulyard.streaming.runner import read_source_stream

# Default train/test cutoff: models train on data before this date and are evaluated on the rest.
HOLDOUT_START = date(2025, 7, 1)


def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.of_session(spark, "maintenance")


def _read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "equipment_readings")


def _read_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    extract = readers.extract_events(spark, data_dir, *features.ACTIVITY_INPUT_COLUMNS)
    return features.daily_activity(
        get_dated_failures(extract.failures), extract.repairs
    )


def _read_timed_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("event_id", "truck_id", "duration_hours", "parts_cost")
    return filter_known_duration(readers.read_repairs(spark, data_dir, *columns))


def _clustered_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.cluster_repairs(_read_timed_repairs(spark, data_dir))


def failure_risk_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest and score each complete reading with a probability and risk label."""
    readings = _read_readings(spark, data_dir)
    return risk.score(risk.train(readings), readings).select(
        "reading_id",
        "equipment_id",
        "prediction",
        "failure_probability",
        "failure_risk",
    )


def failure_risk_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the four features by their importance in the failure risk random forest."""
    return risk.feature_importance(_read_readings(spark, data_dir))


def failure_odds_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's effect on failure odds with unregularised logistic regression."""
    return risk.failure_log_odds(_read_readings(spark, data_dir))


def failure_model_holdout(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Compare logistic regression, decision tree and random forest models on held-out readings."""
    return evaluation.compare_models(
        _warehouse(spark), _read_readings(spark, data_dir), cutoff
    )


def prediction_accuracy_monthly(
    spark: SparkSession, data_dir: str, frozen_on: date = date(2025, 1, 1)
) -> DataFrame:
    """Track the monthly performance of a frozen random forest to detect model drift."""
    train_df, test_df = evaluation.split_train_test(
        _read_readings(spark, data_dir), frozen_on
    )
    return evaluation.accuracy_by_month(risk.score(risk.train(train_df), test_df))


def monthly_model_retraining(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[date] = tuple(date(2025, month, 1) for month in range(7, 12)),
) -> DataFrame:
    """Retrain and save the random forest monthly; evaluate each version on the following month."""
    results = evaluation.retrain_monthly(
        _warehouse(spark), _read_readings(spark, data_dir), months
    )
    return results.select(
        "month_start", "train_rows", "test_rows", "test_positives", "accuracy", "auc"
    )


def nightly_risk_scores(
    spark: SparkSession,
    data_dir: str,
    trained_on: date = date(2025, 12, 1),
    nights: Sequence[date] = (date(2025, 12, 30), date(2025, 12, 31)),
) -> DataFrame:
    """Train and save a random forest, batch score all trucks nightly and return the stored scores.

    The last night is run twice. The rerun is idempotent: it overwrites that night's scores.
    """
    warehouse = Warehouse.scratch(spark, "maintenance")
    readings = _read_readings(spark, data_dir)
    serving.train_and_save(warehouse, readings.where(col("reading_date") < trained_on))
    for run_date in nights:
        serving.score_fleet(warehouse, readings, run_date)
    return serving.score_fleet(warehouse, readings, nights[-1])


def stream_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest, then use it to score the readings stream."""
    warehouse = _warehouse(spark)
    serving.train_and_save(warehouse, _read_readings(spark, data_dir))
    return serving.score_stream(
        warehouse, read_source_stream(spark, data_dir, "equipment_readings")
    )


def maintenance_risk_scores(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[date] = tuple(date(2025, month, 1) for month in range(7, 13)),
    cutoff: date = HOLDOUT_START,
) -> DataFrame:
    """Train a 30-day failure model on recorded failures and score trucks for each month.

    The training data covers every month between the first failure and `cutoff`.
    """
    warehouse = _warehouse(spark)
    activity = materialize(_read_activity(spark, data_dir))
    first_month = add_months(trunc(F.min("feature_date"), "month"), 1)
    train_start = (
        activity.where("failures > 0").select(first_month).first()[0] or cutoff
    )
    truck_master = read_source(spark, data_dir, "truck_master")
    snapshots = build_monthly_snapshots(
        truck_master, min(train_start, *months), max(months)
    )
    readings = _read_readings(spark, data_dir)
    examples = materialize(
        breakdowns.build_monthly_examples(snapshots, activity, readings)
    )
    breakdowns.train_and_save(warehouse, examples, cutoff)
    return breakdowns.score_months(warehouse, examples, months)


def reading_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the four features of each complete reading onto two principal components."""
    readings = risk.filter_complete(_read_readings(spark, data_dir))
    return with_principal_components(readings, risk.FEATURES, 2).select(
        "reading_id", "pc1", "pc2"
    )


def repair_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each repair to one of three k-means clusters."""
    return _clustered_repairs(spark, data_dir).select(
        "event_id", "duration_hours", col("parts_cost").alias("cost_usd"), "cluster"
    )


def repair_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, duration and cost statistics for the three repair clusters."""
    return clusters.summarize_clusters(_clustered_repairs(spark, data_dir))


def repair_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the 1% of repairs farthest from their nearest cluster centroid."""
    return clusters.flag_outliers(_clustered_repairs(spark, data_dir))


def truck_behaviour_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trucks by repair count, average duration and average cost."""
    return clusters.profile_trucks(_read_timed_repairs(spark, data_dir))


def truck_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rolling failure counts, repair costs and age for each truck and event date."""
    rolling = features.rolling_features(_read_activity(spark, data_dir))
    feature_df = features.with_equipment_age(
        rolling, read_source(spark, data_dir, "truck_master")
    )
    return _warehouse(spark).replace(tables.TRUCK_FEATURES, feature_df)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join labelled readings to truck features from before the reading date, avoiding leakage."""
    reading_cols = ("reading_id", "equipment_id", "reading_date", "will_fail")
    feature_cols = ("failures_7d", "failures_30d", "repairs_30d", "avg_cost_30d")
    readings = (
        _read_readings(spark, data_dir).dropna(subset="will_fail").select(*reading_cols)
    )
    rolling = features.rolling_features(_read_activity(spark, data_dir))
    return features.with_point_in_time_features(
        readings, rolling.select(*features.FEATURE_KEY, *feature_cols)
    ).select(*reading_cols, "feature_date", "feature_age_days", *feature_cols)


def failure_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training labels: days to the next failure and whether it occurred within 30 days."""
    return features.failure_labels(materialize(_read_activity(spark, data_dir)))


def repair_cost_regression(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict parts cost for held-out repairs with a linear model trained on earlier repairs."""
    columns = ("vendor_id", "repair_end_timestamp", "parts_cost")
    costs = readers.read_repair_costs(spark, data_dir, *columns)
    return estimates.estimate_repair_cost(costs, cutoff)


def repair_duration_regression(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict the duration of held-out repairs from features available at booking time."""
    columns = ("vendor_id", "repair_end_timestamp", "duration_hours")
    costs = readers.read_repair_costs(spark, data_dir, *columns)
    return estimates.estimate_repair_duration(filter_known_duration(costs), cutoff)


def remaining_life_regression(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict the days until each truck's next failure from its maintenance history to date."""
    rolling = features.rolling_features(
        features.with_next_failure(_read_activity(spark, data_dir))
    )
    history = features.with_equipment_age(
        rolling, read_source(spark, data_dir, "truck_master")
    )
    return estimates.estimate_remaining_life(history, cutoff)


def failure_priority_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Classify held-out failures as high, medium or low priority from their sensor readings."""
    return estimates.classify_priority(readers.read_failures(spark, data_dir), cutoff)


def failure_volume_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 12, 1)
) -> DataFrame:
    """Forecast daily failure counts by type for 30 days, alongside the actual counts."""
    return forecast_failures(readers.read_dated_failures(spark, data_dir), start)


def equipment_health_scores(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Write one health score per truck based on failures, repairs, age and condition readings."""
    extract = readers.extract_events(
        spark, data_dir, *health.HEALTH_INPUT_COLUMNS
    ).stored()
    scores = health.health_scores(
        extract.failures,
        extract.repairs,
        read_source(spark, data_dir, "truck_master"),
        _read_readings(spark, data_dir),
        as_of,
    )
    return _warehouse(spark).replace(tables.HEALTH_SCORES, scores)
