"""Models that predict repair cost, repair duration, remaining life and failure priority.

Each model trains on data available before a cutoff date and predicts rows on or after it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    avg,
    count,
    create_map,
    datediff,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    row_number,
)

from haulyard.functions.numbers import or_zero
from haulyard.functions.times import utc_midnight
from haulyard.ml.features import FEATURE_KEY
from haulyard.ml.fitting import SEED, class_label, fit
from haulyard.operators.joins import join_aggregate
from haulyard.operators.lineage import materialize
from haulyard.sources.schemas import SENSORS

# Maps failure severity to priority class.
PRIORITY_BY_SEVERITY = {
    "LOW": "LOW",
    "MEDIUM": "MEDIUM",
    "HIGH": "HIGH",
    "CRITICAL": "HIGH",
}

# A category with this many repairs is shrunk halfway towards the global mean.
_TARGET_ENCODING_SMOOTHING = 20
_MISSING_READING_SENTINEL = -1e9


def _build_linear_regression() -> Estimator:
    """Build a single-pass linear regression, lightly regularised to handle constant features."""
    return GeneralizedLinearRegression(family="gaussian", regParam=1e-3)


def _fit_predict(
    estimator: Estimator,
    feature_cols: Sequence[str],
    train_df: DataFrame,
    test_df: DataFrame,
) -> DataFrame:
    """Add a `prediction` of `label` to `test_df`, defaulting to 0 if `train_df` is empty."""
    model = fit(estimator, feature_cols, train_df)
    return (
        model.transform(test_df)
        if model.stages
        else test_df.withColumn("prediction", lit(0.0))
    )


def _estimate_repairs(costs: DataFrame, target: Column, cutoff: date) -> DataFrame:
    """Predict `target` from target-encoded failure type, severity and vendor.

    Each category is encoded as its smoothed deviation from the training mean. This needs one
    feature per column regardless of cardinality, and unseen or null categories encode to 0.
    """
    is_train = F.col("repair_end_timestamp") < utc_midnight(cutoff)
    dataset = materialize(
        costs.withColumn("label", target).drop(
            "addresses_failure_id", "failure_timestamp"
        )
    )
    train_df = dataset.where(is_train)
    mean = train_df.agg(avg("label")).first()[0] or 0.0
    encoding = F.sum(F.col("label") - mean) / (count("*") + _TARGET_ENCODING_SMOOTHING)

    encoded_cols = {
        col: f"{col}_record" for col in ("failure_type", "severity", "vendor_id")
    }
    for col, encoded_col in encoded_cols.items():
        dataset = join_aggregate(
            dataset, train_df.groupBy(col).agg(encoding.alias(encoded_col)), [col]
        )
    # Add an interaction term: severity has a larger effect on cost for expensive failure types.
    dataset = dataset.fillna(0.0, list(encoded_cols.values())).withColumn(
        "interaction", F.col("failure_type_record") * F.col("severity_record")
    )
    feature_cols = [*encoded_cols.values(), "interaction"]
    return _fit_predict(
        _build_linear_regression(),
        feature_cols,
        dataset.where(is_train),
        dataset.where(~is_train),
    )


def estimate_repair_cost(costs: DataFrame, cutoff: date) -> DataFrame:
    """Return actual and predicted parts cost for repairs that ended on or after `cutoff`."""
    return _estimate_repairs(costs, F.col("parts_cost"), cutoff).select(
        "event_id",
        F.col("parts_cost").alias("actual_cost"),
        greatest("prediction", lit(0.0)).alias("predicted_cost"),
    )


def estimate_repair_duration(timed_costs: DataFrame, cutoff: date) -> DataFrame:
    """Return actual and predicted hours for repairs that ended on or after `cutoff`.

    The target is log-transformed so that a few stalled repairs do not inflate every prediction.
    """
    return _estimate_repairs(timed_costs, log1p("duration_hours"), cutoff).select(
        "event_id",
        F.col("duration_hours").alias("actual_hours"),
        greatest(expm1("prediction"), lit(0.0)).alias("predicted_hours"),
    )


def estimate_remaining_life(history: DataFrame, cutoff: date) -> DataFrame:
    """Return actual and predicted days to the next failure for dates on or after `cutoff`.

    `history` holds the features and next failure per truck and day. The strongest predictor is the
    truck's average interval between maintenance events to date.
    """
    window = Window.partitionBy("truck_id").orderBy("feature_date")
    days_observed = datediff("feature_date", F.min("feature_date").over(window))
    features = {
        # Smooth by adding 90 days so that a truck's first event does not imply a high event rate.
        "pace": log((days_observed + 90) / row_number().over(window)),
        "failures_in_week": log1p("failures_7d"),
        "failures_in_month": log1p("failures_30d"),
        "repairs_in_month": log1p("repairs_30d"),
        "age": log1p(greatest("equipment_age_days", lit(0))),
        "age_unknown": F.col("equipment_age_days").isNull().cast("double"),
    }
    dataset = materialize(
        history.withColumns({**features, "label": log("days_to_next_failure")}).select(
            *FEATURE_KEY,
            "next_failure_date",
            "days_to_next_failure",
            "label",
            *features,
        )
    )
    predictions = _fit_predict(
        _build_linear_regression(),
        list(features),
        dataset.where(F.col("next_failure_date") < cutoff),
        dataset.where(F.col("feature_date") >= cutoff),
    )
    return predictions.select(
        *FEATURE_KEY,
        F.col("days_to_next_failure").alias("actual_days"),
        greatest(exp("prediction"), lit(1.0)).alias("predicted_days"),
    )


def classify_priority(failures: DataFrame, cutoff: date) -> DataFrame:
    """Return actual and predicted priority for failures on or after `cutoff`.

    The random forest uses sensor readings, fault code count, engine hours and weather. Missing
    values are imputed with a sentinel far below the valid range so that trees can split on them.
    """
    # MEDIUM is class 0, which makes it the default prediction when there is no training data.
    priorities = lit(["MEDIUM", "HIGH", "LOW"])
    priority_map = create_map(
        *(lit(x) for pair in PRIORITY_BY_SEVERITY.items() for x in pair)
    )
    feature_cols = (
        *SENSORS,
        "fault_code_count",
        "truck_engine_hours",
        "weather_temperature_f",
    )
    dataset = materialize(
        failures.withColumn("fault_code_count", or_zero(array_size("fault_codes")))
        .withColumn("actual_priority", priority_map[F.col("severity")])
        .select("event_id", "failure_timestamp", "actual_priority", *feature_cols)
        .fillna(_MISSING_READING_SENTINEL, subset=feature_cols)
    )
    is_train = F.col("failure_timestamp") < utc_midnight(cutoff)
    label = class_label(array_position(priorities, F.col("actual_priority")) - 1, 3)
    forest = RandomForestClassifier(
        numTrees=20, maxDepth=6, featureSubsetStrategy="0.6", seed=SEED
    )
    predictions = _fit_predict(
        forest,
        feature_cols,
        dataset.where(is_train & F.col("actual_priority").isNotNull()).select(
            *feature_cols, label
        ),
        dataset.where(~is_train),
    )
    return predictions.select(
        "event_id",
        "actual_priority",
        priorities[F.col("prediction").cast("int")].alias("predicted_priority"),
    )
