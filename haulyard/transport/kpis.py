"""Revenue, margin and productivity KPIs. Every ratio is a ratio of sums, never a mean of ratios."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    expr,
    get,
    grouping_id,
    lit,
    trunc,
    when,
)

from haulyard.functions.numbers import MONEY_TYPE, money, or_zero, percent, safe_divide
from haulyard.functions.times import (
    MICROS_PER_HOUR,
    hours_between,
    previous_month_value,
)
from haulyard.maintenance.downtime import monthly_unplanned_downtime
from haulyard.maintenance.repairs import with_end_month
from haulyard.operators.intervals import (
    gap_micros,
    non_overlapping_micros,
    with_max_prior_end,
)
from haulyard.operators.versions import join_one_version
from haulyard.transport.star import compute_job_totals
from haulyard.transport.trips import build_financial_aggregates

# Maps each ratio in the truck report to its numerator and denominator columns.
_TRUCK_RATIOS = {
    "revenue_per_day": ("revenue", "active_days"),
    "cost_per_day": ("cost", "active_days"),
    "margin_per_day": ("margin", "active_days"),
    "loads_per_day": ("trip_count", "active_days"),
    "revenue_per_trip": ("revenue", "trip_count"),
    "cost_per_load": ("cost", "trip_count"),
    "revenue_per_mile": ("revenue", "miles"),
    "cost_per_mile": ("cost", "miles"),
    "fuel_cost_per_mile": ("fuel_cost", "miles"),
}


def _with_month_start(trips: DataFrame) -> DataFrame:
    return trips.withColumn("month_start", trunc("trip_date", "month"))


def _aggregate_truck_months(trips: DataFrame) -> DataFrame:
    """Aggregate trips per truck and month. A bitmask counts working days without a distinct."""
    day_bit = expr("shiftleft(1L, day(trip_date))")
    return (
        _with_month_start(trips)
        .groupBy("truck_id", "month_start")
        .agg(
            count("*").alias("trips"),
            bit_count(bit_or(day_bit)).alias("days"),
            *build_financial_aggregates(),
            F.sum("fuel_cost").alias("fuel_cost"),
            F.sum("trip_miles").alias("miles"),
        )
    )


def truck_kpis(trips: DataFrame) -> DataFrame:
    """Compute each truck's revenue, cost and margin, with ratios per working day, load and mile."""
    return (
        _aggregate_truck_months(trips)
        .groupBy("truck_id")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum("days").alias("active_days"),
            *build_financial_aggregates("revenue", "cost"),
            F.sum("miles").alias("miles"),
            F.sum("fuel_cost").alias("fuel_cost"),
        )
        .withColumns(
            {name: safe_divide(*operands) for name, operands in _TRUCK_RATIOS.items()}
        )
        .withColumn("margin_pct", percent("margin", "revenue"))
        .drop("fuel_cost")
    )


def monthly_summary(trips: DataFrame) -> DataFrame:
    """Compute fleet-wide monthly KPIs, including month-over-month revenue growth."""
    monthly_totals = (
        _aggregate_truck_months(trips)
        .groupBy("month_start")
        .agg(
            F.sum("trips").alias("trip_count"),
            count("*").alias("active_trucks"),
            F.sum("days").alias("truck_days"),
            *build_financial_aggregates("revenue", "cost"),
            F.sum("miles").alias("miles"),
        )
    )
    # The unpartitioned window is safe: it holds only one row per calendar month.
    previous_revenue = previous_month_value("revenue", Window.orderBy("month_start"))
    return monthly_totals.withColumns(
        {
            "margin_pct": percent("margin", "revenue"),
            "revenue_per_truck_day": safe_divide("revenue", "truck_days"),
            "margin_per_truck_day": safe_divide("margin", "truck_days"),
            "cost_per_mile": safe_divide("cost", "miles"),
            "revenue_growth_pct": percent(
                col("revenue") - previous_revenue, previous_revenue
            ),
        }
    ).drop("miles")


def margin_by_pricing_and_job_type(trips: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute margin by pricing model, by job type, by both and in total, labeled by `grain`."""
    grain_labels = lit(["both", "pricing_model", "job_type", "total"])
    return (
        compute_job_totals(trips)
        .join(orders, "job_id")
        .cube("pricing_model_id", "job_type")
        .agg(
            get(grain_labels, grouping_id().cast("int")).alias("grain"),
            count("*").alias("job_count"),
            F.sum("trip_count").alias("trip_count"),
            *build_financial_aggregates("revenue", "cost"),
        )
        .select(
            "grain",
            "pricing_model_id",
            "job_type",
            "job_count",
            "trip_count",
            "revenue",
            "cost",
            "margin",
            percent("margin", "revenue").alias("margin_pct"),
        )
    )


def revenue_variance(trips: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare billed and estimated revenue for each completed job; a shortfall is negative."""
    variance = (money("revenue") - col("estimated_revenue")).cast(MONEY_TYPE)
    return (
        orders.dropna(subset=["completed_at", "estimated_revenue"])
        .join(compute_job_totals(trips), "job_id", "left")
        .select(
            "job_id",
            "customer_id",
            "pricing_model_id",
            or_zero("trip_count").alias("trip_count"),
            money("estimated_revenue").alias("estimated_revenue"),
            money("revenue").alias("actual_revenue"),
            variance.alias("revenue_variance"),
            percent(variance, "estimated_revenue").alias("variance_pct"),
        )
    )


def revenue_per_capacity(trips: DataFrame, trucks: DataFrame) -> DataFrame:
    """Compute revenue per capacity ton and load factor, using capacity as of the trip date."""
    trips_with_capacity = join_one_version(
        trips,
        trucks,
        "truck_id",
        "trip_date",
        "truck_sk",
        ["truck_type", "capacity_tons"],
    )
    weighed_trip_capacity = when(col("load_tons").isNotNull(), col("capacity_tons"))
    return (
        _with_month_start(trips_with_capacity.where(col("capacity_tons") > 0))
        .groupBy("month_start", "truck_type")
        .agg(
            count("*").alias("trip_count"),
            money(F.sum("trip_revenue")).alias("revenue"),
            F.sum("capacity_tons").alias("capacity_tons"),
            safe_divide(F.sum("trip_revenue"), F.sum("capacity_tons")).alias(
                "revenue_per_capacity_ton"
            ),
            safe_divide(F.sum("load_tons"), F.sum(weighed_trip_capacity)).alias(
                "load_factor"
            ),
        )
    )


def idle_time(trips: DataFrame) -> DataFrame:
    """Compute busy and idle hours per truck and working day, from first trip start to last end."""
    truck_day_key = ("truck_id", "trip_date")
    timed_trips = trips.where(col("ended_at") > col("started_at")).select(
        *truck_day_key, "trip_id", "started_at", "ended_at"
    )
    return (
        with_max_prior_end(timed_trips, truck_day_key, "trip_id")
        .groupBy(*truck_day_key)
        .agg(
            count("*").alias("trip_count"),
            hours_between(F.min("started_at"), F.max("ended_at")).alias("span_hours"),
            (F.sum(non_overlapping_micros()) / MICROS_PER_HOUR).alias("busy_hours"),
            (F.sum(gap_micros()) / MICROS_PER_HOUR).alias("idle_hours"),
            (F.max(gap_micros()) / MICROS_PER_HOUR).alias("longest_idle_hours"),
        )
    )


def compute_net_margin(
    trips: DataFrame, costed_repairs: DataFrame, downtime_intervals: DataFrame
) -> DataFrame:
    """Compute hauling margin net of repair parts, and unplanned downtime, per truck and month.

    The three sources are unioned and aggregated rather than joined, to avoid double counting.
    """
    grain = ("truck_id", "month_start")
    sources = [
        _with_month_start(trips).select(*grain, "trip_revenue", "trip_cost"),
        with_end_month(costed_repairs).select(*grain, "parts_cost"),
        monthly_unplanned_downtime(downtime_intervals),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
        .groupBy(*grain)
        .agg(
            *build_financial_aggregates(),
            or_zero(F.sum("parts_cost")).alias("parts_cost"),
            or_zero(F.sum("unplanned_downtime_hours")).alias(
                "unplanned_downtime_hours"
            ),
        )
        .select(
            *grain,
            "revenue",
            col("margin").alias("haul_margin"),
            "parts_cost",
            (col("margin").cast("double") - col("parts_cost")).alias("net_margin"),
            "unplanned_downtime_hours",
        )
    )
