"""An explainable health score from 0 to 100 for each truck, for use in maintenance planning.

Five penalty components are normalised to [0, 1], with the fleet mean mapped to 0.5. The score is
100 * (1 - weighted mean of the truck's non-null penalties). Past events decay with a 90-day
half-life. Open failures do not decay, and a severe one caps the truck's health band until it is
repaired.
"""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    datediff,
    expr,
    greatest,
    least,
    lit,
    struct,
    tanh,
    when,
)

from haulyard.functions.numbers import or_zero, safe_divide
from haulyard.functions.times import utc_date
from haulyard.maintenance.availability import SEVERITIES
from haulyard.maintenance.facts import open_failures
from haulyard.maintenance.reliability import deduplicate_failures
from haulyard.ml.features import get_in_service_dates
from haulyard.ml.serving import latest_readings
from haulyard.operators.lineage import materialize

HALF_LIFE_DAYS = 90

# Weight of each penalty component in the score.
WEIGHTS = {
    "failures": 0.30,
    "open_failures": 0.20,
    "repair_cost": 0.15,
    "age": 0.10,
    "condition": 0.25,
}

# Minimum score for each health band.
BANDS = {"GOOD": 70, "FAIR": 50, "POOR": 30, "CRITICAL": 0}

# Score multiplier for a truck with an open failure of the given severity.
OPEN_FAILURE_FACTORS = {"HIGH": 0.69, "CRITICAL": 0.49}

# Silver columns required by `health_scores`.
HEALTH_INPUT_COLUMNS = (
    "event_id",
    "event_timestamp",
    "_ingestion_timestamp",
    "truck_id",
    "failure_id",
    "failure_timestamp",
    "severity",
    "addresses_failure_id",
    "repair_end_timestamp",
    "parts_cost",
)

_BURDEN_COLUMNS = ("failure_burden", "open_failure_burden", "recent_parts_cost")


def _get_latest_event_date(failures: DataFrame, repairs: DataFrame) -> date | None:
    """Return the latest event date, ignoring events timestamped after their ingestion time."""
    ts_cols = ("event_timestamp", "_ingestion_timestamp")
    valid_event_ts = expr(
        "IF(event_timestamp <= _ingestion_timestamp, event_timestamp, NULL)"
    )
    latest = coalesce(F.max(valid_event_ts), F.max("_ingestion_timestamp"))
    return (
        failures.select(*ts_cols)
        .union(repairs.select(*ts_cols))
        .agg(utc_date(latest))
        .first()[0]
    )


def _compute_truck_metrics(
    failures: DataFrame,
    repairs: DataFrame,
    trucks: DataFrame,
    readings: DataFrame,
    as_of: Column,
) -> DataFrame:
    """Aggregate health metrics for every truck that appears in any source."""

    def decay(timestamp_col: str) -> Column:
        days_ago = datediff(as_of, utc_date(coalesce(timestamp_col, "event_timestamp")))
        return F.pow(0.5, greatest(days_ago, lit(0)) / HALF_LIFE_DAYS)

    # The weight doubles with each severity level; unknown severities default to the lowest.
    level = greatest(array_position(lit(list(SEVERITIES)), col("severity")), lit(1))
    weight = F.pow(2.0, level - 1)
    factors = OPEN_FAILURE_FACTORS.items()
    factor = coalesce(
        *(when(col("severity") == name, value) for name, value in factors)
    )
    cost = greatest("parts_cost", lit(0.0)) * decay("repair_end_timestamp")
    deduped = deduplicate_failures(failures)
    sources = [
        deduped.select(
            "truck_id", (weight * decay("failure_timestamp")).alias("failure_burden")
        ),
        open_failures(deduped, repairs).select(
            "truck_id", weight.alias("open_failure_burden")
        ),
        open_failures(failures, repairs).select(
            "truck_id", factor.alias("open_failure_factor")
        ),
        repairs.select("truck_id", cost.alias("recent_parts_cost")),
        get_in_service_dates(trucks),
        latest_readings(readings).select(
            col("equipment_id").alias("truck_id"), "vibration_level", "avg_temperature"
        ),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
        .groupBy("truck_id")
        .agg(
            as_of.alias("as_of_date"),
            *(or_zero(F.sum(name)).alias(name) for name in _BURDEN_COLUMNS),
            datediff(as_of, F.min("in_service_date")).alias("age_days"),
            F.max("vibration_level").alias("vibration_level"),
            F.max("avg_temperature").alias("avg_temperature"),
            least(F.min("open_failure_factor"), lit(1.0)).alias("open_failure_factor"),
        )
    )


def _compute_penalties(metrics: DataFrame) -> dict[str, Column]:
    columns = metrics.drop("truck_id", "as_of_date").columns
    fleet_stats = metrics.agg(
        *(array(avg(c), F.stddev(c)).alias(c) for c in columns)
    ).first()

    def scale_by_mean(name: str) -> Column:
        mean = max(fleet_stats[name][0] or 0.0, 0.0)
        value = col(name)
        return when(value > 0, value / (value + mean)).when(value <= 0, 0.0)

    def z_score(name: str) -> Column:
        mean, stddev = fleet_stats[name]
        return (col(name) - mean) / stddev if stddev else col(name) * 0.0

    mean_z_score = (z_score("vibration_level") + z_score("avg_temperature")) / 2
    return {
        "failures": scale_by_mean("failure_burden"),
        "open_failures": scale_by_mean("open_failure_burden"),
        "repair_cost": scale_by_mean("recent_parts_cost"),
        "age": scale_by_mean("age_days"),
        "condition": (1 + tanh(mean_z_score)) / 2,
    }


def health_scores(
    failures: DataFrame,
    costed_repairs: DataFrame,
    trucks: DataFrame,
    readings: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Return each truck's health score, band, main penalty component and underlying metrics.

    Ages are relative to `as_of`, which defaults to the latest valid event date.
    """
    as_of_col = lit(as_of or _get_latest_event_date(failures, costed_repairs)).cast(
        "date"
    )
    metrics = materialize(
        _compute_truck_metrics(failures, costed_repairs, trucks, readings, as_of_col)
    )
    losses = {
        name: WEIGHTS[name] * penalty
        for name, penalty in _compute_penalties(metrics).items()
    }
    total_weight = sum(
        when(x.isNull(), 0.0).otherwise(WEIGHTS[n]) for n, x in losses.items()
    )
    score = 100 * (1 - safe_divide(sum(map(or_zero, losses.values())), total_weight))
    max_loss = greatest(
        *(
            struct(x.alias("loss"), lit(name).alias("concern"))
            for name, x in losses.items()
        )
    )
    bands = (
        when(col("health_score") >= min_score, band)
        for band, min_score in BANDS.items()
    )
    factor = col("open_failure_factor")
    concern = when(factor < 1, "open_failures").when(
        max_loss["loss"] > 0, max_loss["concern"]
    )
    return metrics.withColumn("health_score", score * factor).select(
        "truck_id",
        "health_score",
        coalesce(*bands).alias("health_band"),
        concern.alias("main_concern"),
        *metrics.columns[1:],
    )
