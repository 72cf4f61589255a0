"""Repair metrics: cost, duration, vendor performance and effectiveness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from haulyard.functions.numbers import or_zero, safe_divide
from haulyard.functions.times import hours_between, previous_month_value, utc_month
from haulyard.maintenance.facts import parts_cost, with_unambiguous_keys
from haulyard.maintenance.reliability import deduplicate_failures
from haulyard.operators.joins import join_aggregate, with_dimension_key
from haulyard.operators.lineage import checkpoint
from haulyard.operators.ordered import asof_join
from haulyard.operators.ranking import first_per_key

RECURRENCE_HOURS = 30 * 24
HOURLY_LABOR_RATE = 100.0


def with_cost_and_duration(repairs: DataFrame) -> DataFrame:
    """Add `parts_cost` (0 without parts) and `duration_hours` (null if unknown or negative)."""
    hours = hours_between("repair_start_timestamp", "repair_end_timestamp")
    return repairs.withColumns(
        {"duration_hours": when(hours >= 0, hours), "parts_cost": or_zero(parts_cost())}
    )


def with_addressed_failure(repairs: DataFrame, failures: DataFrame) -> DataFrame:
    """Add the type, severity and timestamp of the failure each repair addresses, if known."""
    failure_lookup = deduplicate_failures(failures).select(
        col("failure_id").alias("addresses_failure_id"),
        "failure_type",
        "severity",
        "failure_timestamp",
    )
    return join_aggregate(repairs, failure_lookup, ["addresses_failure_id"])


def fact_repair_total_cost(
    repair_costs: DataFrame,
    failures: DataFrame,
    trucks: DataFrame,
    sites: DataFrame,
    failure_types: DataFrame,
    vendors: DataFrame,
    hourly_rate: float = HOURLY_LABOR_RATE,
) -> DataFrame:
    """Build exactly one row per repair id from its latest event, with parts and labor costs."""
    latest_first = [desc("event_timestamp"), desc("event_id")]
    latest_repairs = with_addressed_failure(
        first_per_key(repair_costs, ["repair_id"], latest_first), failures
    )
    keyed_repairs = with_unambiguous_keys(
        latest_repairs, "repair_start_timestamp", trucks, sites, failure_types
    )
    labor_cost = or_zero("labor_hours") * hourly_rate
    return with_dimension_key(keyed_repairs, vendors, "vendor_sk", "vendor_id").select(
        col("repair_id").alias("repair_event_id"),
        *("date_key", "truck_sk", "site_sk", "vendor_sk", "failure_type_sk"),
        col("duration_hours").alias("repair_duration_hours"),
        "labor_hours",
        "parts_cost",
        labor_cost.alias("labor_cost"),
        (col("parts_cost") + labor_cost).alias("total_cost"),
    )


def filter_known_duration(repair_costs: DataFrame) -> DataFrame:
    """Return repairs with a non-null duration."""
    return repair_costs.where(col("duration_hours").isNotNull())


def with_end_month(repairs: DataFrame) -> DataFrame:
    """Keep repairs with an end timestamp and add its month as `month_start`."""
    completed_repairs = repairs.where(col("repair_end_timestamp").isNotNull())
    return completed_repairs.withColumn(
        "month_start", utc_month("repair_end_timestamp")
    )


def mttr_by_failure_type(repair_costs: DataFrame) -> DataFrame:
    """Compute mean time to repair per month and failure type, excluding waiting time."""
    return (
        with_end_month(filter_known_duration(repair_costs))
        .groupBy("month_start", "failure_type")
        .agg(
            count("*").alias("repair_count"),
            avg("duration_hours").alias("mttr_hours"),
            F.min("duration_hours").alias("min_hours"),
            F.max("duration_hours").alias("max_hours"),
        )
    )


def vendor_scorecard(repair_costs: DataFrame) -> DataFrame:
    """Summarize repair duration and cost per vendor.

    An index above 1 is worse than the fleet average for the same mix of failure types.
    """
    vendor_stats = checkpoint(
        repair_costs.groupBy("vendor_id", "failure_type").agg(
            F.max(struct("event_timestamp", "event_id", "vendor_name")).alias("latest"),
            count("*").alias("repairs"),
            F.sum("parts_cost").alias("cost"),
            count("duration_hours").alias("timed"),
            F.sum("duration_hours").alias("hours"),
        )
    )
    mean_cost = safe_divide(F.sum("cost"), F.sum("repairs"))
    mean_hours = safe_divide(F.sum("hours"), F.sum("timed"))
    fleet_averages = vendor_stats.groupBy("failure_type").agg(
        mean_cost.alias("usual_cost"), mean_hours.alias("usual_hours")
    )
    expected_cost = F.sum(col("repairs") * col("usual_cost"))
    expected_hours = F.sum(col("timed") * col("usual_hours"))
    return (
        join_aggregate(
            vendor_stats.dropna(subset="vendor_id"),
            fleet_averages,
            ["failure_type"],
            null_safe=True,
        )
        .groupBy("vendor_id")
        .agg(
            F.max("latest")["vendor_name"].alias("vendor_name"),
            F.sum("repairs").alias("repair_count"),
            mean_hours.alias("mttr_hours"),
            F.sum("cost").alias("total_parts_cost"),
            mean_cost.alias("avg_parts_cost"),
            safe_divide(F.sum("cost"), expected_cost).alias("cost_index"),
            safe_divide(F.sum("hours"), expected_hours).alias("duration_index"),
        )
    )


def repair_effectiveness(
    repair_costs: DataFrame, dated_failures: DataFrame
) -> DataFrame:
    """Match each repair to the truck's next failure of the same type in `dated_failures`."""
    repairs = repair_costs.dropna(
        subset=["repair_end_timestamp", "failure_type"]
    ).select(
        "event_id",
        "truck_id",
        "vendor_id",
        "failure_type",
        "repair_end_timestamp",
        greatest("repair_end_timestamp", "failure_timestamp").alias("fixed_at"),
    )
    joined = asof_join(
        repairs,
        dated_failures,
        ["truck_id", "failure_type"],
        probe_time="fixed_at",
        candidate_time="failure_timestamp",
        forward=True,
        tie_break=["failure_id"],
    )
    hours = hours_between("repair_end_timestamp", "failure_timestamp")
    return joined.select(
        "event_id",
        "truck_id",
        "vendor_id",
        "failure_type",
        col("failure_id").alias("next_failure_id"),
        hours.alias("hours_to_recurrence"),
        coalesce(hours <= RECURRENCE_HOURS, lit(False)).alias(
            "recurred_within_30_days"
        ),
    )


def cost_trend(repair_costs: DataFrame) -> DataFrame:
    """Compute monthly repair cost per truck, with the previous month's cost and a running total."""
    monthly_costs = (
        with_end_month(repair_costs)
        .groupBy("truck_id", "month_start")
        .agg(
            count("*").alias("repair_count"),
            F.sum("parts_cost").alias("parts_cost"),
            or_zero(F.sum("labor_hours")).alias("labor_hours"),
        )
    )
    # Each window partition has at most one row per calendar month.
    truck_window = Window.partitionBy("truck_id").orderBy("month_start")
    return monthly_costs.withColumns(
        {
            "previous_month_parts_cost": or_zero(
                previous_month_value("parts_cost", truck_window)
            ),
            "cumulative_parts_cost": F.sum("parts_cost").over(truck_window),
        }
    )


def parts_usage(repairs: DataFrame) -> DataFrame:
    """Aggregate demand and spend per spare part and month."""
    line_items = (
        with_end_month(repairs)
        .select(
            "month_start",
            "vendor_id",
            col("parts_used.part_id").alias("listed"),
            posexplode("parts_used").alias("index", "part"),
        )
        .select("*", "part.*")
        .where(col("part_id").isNotNull())
    )
    # Count a part's first occurrence in each repair to count repairs without shuffling their ids.
    is_first_occurrence = array_position("listed", col("part_id")) == col("index") + 1
    return line_items.groupBy("part_id", "month_start").agg(
        or_zero(F.sum("quantity")).alias("total_quantity"),
        or_zero(F.sum(col("quantity") * col("unit_cost"))).alias("total_spend"),
        count_if(is_first_occurrence).alias("repair_count"),
        count_distinct("vendor_id").alias("vendor_count"),
        F.min("unit_cost").alias("min_unit_cost"),
        F.max("unit_cost").alias("max_unit_cost"),
    )


def budget_quantiles(repair_costs: DataFrame) -> DataFrame:
    """Estimate the median and 90th percentile of duration and cost per repair category."""
    quantiles = [
        percentile_approx(column, [0.5, 0.9])[index].alias(f"{name}_{label}")
        for name, column in (("duration", "duration_hours"), ("cost", "parts_cost"))
        for index, label in enumerate(("p50", "p90"))
    ]
    return (
        filter_known_duration(repair_costs)
        .groupBy("repair_category")
        .agg(count("*").alias("repair_count"), *quantiles)
    )
