"""Predict the probability that a truck breaks down within 30 days from historical failures.

Features are computed as of the first of each month, using only data known before that day. Events
and readings are pre-aggregated per truck and day, so window partitions have at most one row per day.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    cos,
    count,
    date_add,
    date_from_unix_date,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sin,
    sqrt,
    unix_date,
)

from haulyard.functions.numbers import or_zero
from haulyard.ml import risk
from haulyard.ml.features import LABEL_DAYS
from haulyard.ml.fitting import fit
from haulyard.ml.serving import load_model, save_model
from haulyard.ml.tables import BREAKDOWN_EXAMPLES, BREAKDOWN_SCORES
from haulyard.operators.joins import join_aggregate
from haulyard.sources.warehouse import Warehouse

MODEL_NAME = "breakdown_risk"

FEATURES = (
    "failure_rate",
    "recent_failures",
    "recent_repairs",
    "vibration",
    "temperature",
    "age",
    "is_active",
    "season_sine",
    "season_cosine",
)

# Smoothing priors that shrink estimates toward typical values for trucks with little history.
_PRIOR_FAILURES = 2.0
_PRIOR_DAYS = 90
_PRIOR_READINGS = 2


def _normalize_readings(readings: DataFrame) -> DataFrame:
    """Center readings on the daily fleet median to remove drift and seasonality; apply asinh."""
    measures = {"vibration": "vibration_level", "temperature": "avg_temperature"}
    complete_readings = readings.dropna(subset=list(measures.values()))
    daily_medians = complete_readings.groupBy("reading_date").agg(
        *(
            percentile_approx(column, 0.5).alias(name)
            for name, column in measures.items()
        )
    )
    return join_aggregate(complete_readings, daily_medians, ["reading_date"]).select(
        col("equipment_id").alias("truck_id"),
        col("reading_date").alias("feature_date"),
        *(
            asinh(col(column) - col(name)).alias(name)
            for name, column in measures.items()
        ),
    )


def build_monthly_examples(
    snapshots: DataFrame, activity: DataFrame, readings: DataFrame
) -> DataFrame:
    """Build `FEATURES` and the forward-looking `actual_failure` label per truck and score date."""
    truck_attributes = snapshots.select(
        "truck_id",
        col("snapshot_date").alias("feature_date"),
        col("status").eqNullSafe("ACTIVE").cast("double").alias("is_active"),
        datediff("snapshot_date", "in_service_date").alias("age_days"),
    )
    sources = [truck_attributes, activity, _normalize_readings(readings)]
    sum_columns = (
        "is_active",
        "age_days",
        "failures",
        "repairs",
        "vibration",
        "temperature",
    )
    daily_totals = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
        .groupBy("truck_id", unix_date("feature_date").alias("day"))
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            count("vibration").alias("readings"),
        )
    )
    truck_window = Window.partitionBy("truck_id").orderBy("day")
    unbounded = Window.unboundedPreceding

    def rolling_sum(column: str, start_offset: int, end_offset: int = -1) -> Column:
        return or_zero(
            F.sum(column).over(truck_window.rangeBetween(start_offset, end_offset))
        )

    history_days = col("day") - F.min("day").over(truck_window)
    season_angle = col("day") * (2 * math.pi / 365.25)
    feature_exprs = [
        log(
            (rolling_sum("failures", unbounded) + _PRIOR_FAILURES)
            / (history_days + _PRIOR_DAYS)
        ),
        log1p(rolling_sum("failures", -LABEL_DAYS)),
        log1p(rolling_sum("repairs", -LABEL_DAYS)),
        rolling_sum("vibration", unbounded)
        / (rolling_sum("readings", unbounded) + _PRIOR_READINGS),
        rolling_sum("temperature", unbounded)
        / (rolling_sum("readings", unbounded) + _PRIOR_READINGS),
        sqrt(greatest("age_days", lit(0)) / 365.25),
        col("is_active"),
        sin(season_angle),
        cos(season_angle),
    ]
    return daily_totals.select(
        date_from_unix_date("day").alias("score_date"),
        "truck_id",
        (rolling_sum("failures", 0, LABEL_DAYS - 1) > 0)
        .cast("int")
        .alias("actual_failure"),
        *(expr.alias(name) for name, expr in zip(FEATURES, feature_exprs, strict=True)),
    ).where(col("is_active").isNotNull())


def train_and_save(warehouse: Warehouse, examples: DataFrame, cutoff: date) -> None:
    """Store examples whose label window ends before `cutoff`; fit and save a logistic model."""
    labeled_examples = examples.where(date_add("score_date", LABEL_DAYS) <= cutoff)
    training = warehouse.replace(BREAKDOWN_EXAMPLES, labeled_examples)
    estimator = GeneralizedLinearRegression(family="binomial", regParam=1e-3)
    model = fit(
        estimator, FEATURES, training.withColumnRenamed("actual_failure", "label")
    )
    save_model(warehouse, model, MODEL_NAME)


def score_months(
    warehouse: Warehouse, examples: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Score `dates` with the saved model, overwrite their partitions and return all scores."""
    model = load_model(warehouse, MODEL_NAME)
    scores = risk.with_risk(model, examples).select(
        "score_date",
        "truck_id",
        "actual_failure",
        "failure_probability",
        "failure_risk",
    )
    for score_date in dates:
        warehouse.replace_partition(
            BREAKDOWN_SCORES, score_date, scores.where(col("score_date") == score_date)
        )
    return warehouse.read(BREAKDOWN_SCORES).select(*scores.columns)
