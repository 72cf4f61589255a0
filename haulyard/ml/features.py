"""Daily features and labels for each truck, derived from its failures and repairs.

Events are pre-aggregated by truck and day, which limits each window partition to one row per day
regardless of the truck's event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, lit, unix_date, when

from haulyard.functions.numbers import or_zero, safe_divide
from haulyard.functions.times import utc_date
from haulyard.operators.ordered import asof_join

LABEL_DAYS = 30

# Silver columns required by `daily_activity` and its inputs.
ACTIVITY_INPUT_COLUMNS = (
    "event_id",
    "truck_id",
    "failure_id",
    "failure_type",
    "failure_timestamp",
    "repair_end_timestamp",
    "parts_cost",
)

FEATURE_KEY = ("truck_id", "feature_date")
_ACTIVITY_METRICS = ("failures", "repairs", "cost")


def daily_activity(dated_failures: DataFrame, costed_repairs: DataFrame) -> DataFrame:
    """Aggregate `failures`, completed `repairs` and repair `cost` by truck and event date."""
    failures = dated_failures.select(
        "truck_id",
        utc_date("failure_timestamp").alias("feature_date"),
        lit(True).alias("failed"),
    )
    repairs = costed_repairs.dropna(subset="repair_end_timestamp").select(
        "truck_id", utc_date("repair_end_timestamp").alias("feature_date"), "parts_cost"
    )
    return (
        failures.unionByName(repairs, allowMissingColumns=True)
        .groupBy(*FEATURE_KEY)
        .agg(
            count("failed").alias("failures"),
            count("parts_cost").alias("repairs"),
            or_zero(F.sum("parts_cost")).alias("cost"),
        )
    )


def rolling_features(activity: DataFrame) -> DataFrame:
    """Replace daily totals with trailing 7-day and 30-day features, using no future data."""
    window = Window.partitionBy("truck_id").orderBy("_day")

    def rolling_sum(column: str, days: int, lag_days: int = 0) -> Column:
        return F.sum(column).over(window.rangeBetween(1 - days - lag_days, -lag_days))

    def mean_cost(days: int, lag_days: int = 0) -> Column:
        return safe_divide(
            rolling_sum("cost", days, lag_days), rolling_sum("repairs", days, lag_days)
        )

    last_repair_day = F.max(when(col("repairs") > 0, col("_day"))).over(window)
    features = {
        "failures_7d": rolling_sum("failures", 7),
        "failures_30d": rolling_sum("failures", 30),
        "repairs_30d": rolling_sum("repairs", 30),
        "avg_cost_7d": mean_cost(7),
        "avg_cost_30d": mean_cost(30),
        "cost_trend": safe_divide(mean_cost(30), mean_cost(30, lag_days=30)),
        "days_since_last_repair": col("_day") - last_repair_day,
    }
    with_epoch_day = activity.withColumn("_day", unix_date("feature_date"))
    return with_epoch_day.withColumns(features).drop("_day", *_ACTIVITY_METRICS)


def get_in_service_dates(trucks: DataFrame) -> DataFrame:
    """Return the earliest `in_service_date` for each truck in the truck master."""
    return trucks.groupBy("truck_id").agg(
        F.min("in_service_date").alias("in_service_date")
    )


def with_equipment_age(features: DataFrame, trucks: DataFrame) -> DataFrame:
    """Add the days since the truck entered service, or null if its in-service date is unknown."""
    return (
        features.join(get_in_service_dates(trucks), "truck_id", "left")
        .withColumn("equipment_age_days", datediff("feature_date", "in_service_date"))
        .drop("in_service_date")
    )


def with_next_failure(activity: DataFrame) -> DataFrame:
    """Add the date of the truck's next failure after each day, and the days until then."""
    # Sort descending: Spark evaluates a growing frame in one pass but a shrinking one once per row.
    desc_window = Window.partitionBy("truck_id").orderBy(desc("feature_date"))
    failure_date = when(col("failures") > 0, col("feature_date"))
    next_failure = F.min(failure_date).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return activity.withColumn("next_failure_date", next_failure).withColumn(
        "days_to_next_failure", datediff("next_failure_date", "feature_date")
    )


def failure_labels(activity: DataFrame) -> DataFrame:
    """Label whether the truck fails within 30 days of each date, or null if right-censored.

    `activity` is scanned twice, so it should be materialized.
    """
    observation_end = (
        activity.where(col("failures") > 0).agg(F.max("feature_date")).scalar()
    )
    label = when(col("days_to_next_failure") <= LABEL_DAYS, 1).when(
        datediff(observation_end, "feature_date") >= LABEL_DAYS, 0
    )
    return (
        with_next_failure(activity)
        .withColumn("fails_within_30_days", label)
        .drop(*_ACTIVITY_METRICS)
    )


def with_point_in_time_features(readings: DataFrame, features: DataFrame) -> DataFrame:
    """As-of join each reading to its truck's latest features from before the reading date."""
    renamed = features.withColumnRenamed("truck_id", "equipment_id")
    joined = asof_join(
        readings, renamed, ["equipment_id"], "reading_date", "feature_date"
    )
    return joined.withColumn(
        "feature_age_days", datediff("reading_date", "feature_date")
    )
