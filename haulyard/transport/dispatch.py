"""Dispatch conflict detection and estimates of revenue and margin lost to downtime."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    unix_date,
    when,
)

from haulyard.functions.numbers import money, or_zero, safe_divide
from haulyard.functions.times import MICROS_PER_HOUR, utc_date
from haulyard.operators.intervals import (
    split_by_day,
    non_overlapping_micros,
    with_max_prior_end,
)
from haulyard.operators.ordered import sort_into_slices, with_running_totals

BASELINE_DAYS = 30

_SPELL_COLUMNS = ("truck_id", "spell_id", "started_at", "ended_at")


def _to_boundary_events(
    intervals: DataFrame, owner_key: Column, *extra_cols: Column | str
) -> DataFrame:
    """Unpivot each interval into a start event (`step` = 1) and an end event (`step` = -1)."""
    stack_expr = "stack(2, started_at, 1, ended_at, -1) AS (instant, step)"
    return intervals.select(owner_key.alias("owner"), *extra_cols, expr(stack_expr))


def dispatch_conflicts(trips: DataFrame, downtime_intervals: DataFrame) -> DataFrame:
    """Find trips that overlap another trip by the same driver or truck, or the truck's downtime.

    Uses a sweep line to avoid a pairwise join. Start and end events are sorted by driver or truck
    and by time, and a trip's metrics are differences between the running totals at its end and start.
    """
    timed_trips = trips.where(col("ended_at") > col("started_at"))
    downtime = with_max_prior_end(
        downtime_intervals.select(*_SPELL_COLUMNS), ["truck_id"], "spell_id"
    ).where(non_overlapping_micros() > 0)
    disjoint_downtime = downtime.withColumn(
        "started_at", greatest("started_at", "reach")
    )
    truck_key = expr("struct(truck_id, bigint(NULL) AS driver_id)")
    driver_key = expr(
        "IF(driver_id IS NULL, NULL, struct(string(NULL) AS truck_id, driver_id))"
    )
    bookings = timed_trips.withColumn(
        "booked", explode(array_compact(array(truck_key, driver_key)))
    )
    boundary_events = _to_boundary_events(bookings, col("booked"), "trip_id").union(
        _to_boundary_events(disjoint_downtime, truck_key, lit(None))
    )

    event_micros_sql = "cast(unix_micros(instant) AS decimal(20, 0))"
    running_totals = with_running_totals(
        sort_into_slices(boundary_events, ["owner"], ["instant", "step", "trip_id"]),
        begun=expr("int(trip_id IS NOT NULL AND step = 1)"),
        ended=expr("int(trip_id IS NOT NULL AND step = -1)"),
        is_down=expr("IF(trip_id IS NULL, step, 0)"),
        down_balance=expr(f"IF(trip_id IS NULL, -step * {event_micros_sql}, 0)"),
    )
    overlap_term = expr("IF(step = 1, -ended - 1, begun)")
    cumulative_downtime = expr(f"down_balance + IF(is_down = 1, {event_micros_sql}, 0)")
    downtime_micros = F.sum(
        when(col("step") == 1, -cumulative_downtime).otherwise(cumulative_downtime)
    )
    is_driver_event = col("owner.truck_id").isNull()
    return (
        running_totals.where(col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(
            F.max("owner.truck_id").alias("truck_id"),
            F.max("owner.driver_id").alias("driver_id"),
            utc_date(F.min("instant")).alias("trip_date"),
            or_zero(F.sum(when(is_driver_event, overlap_term))).alias(
                "driver_overlaps"
            ),
            F.sum(when(~is_driver_event, overlap_term)).alias("truck_overlaps"),
            (downtime_micros.cast("double") / MICROS_PER_HOUR).alias("downtime_hours"),
        )
        .where("driver_overlaps > 0 OR truck_overlaps > 0 OR downtime_hours > 0")
    )


def estimate_lost_margin(trips: DataFrame, downtime_intervals: DataFrame) -> DataFrame:
    """Estimate revenue and margin lost to unplanned downtime per truck and day.

    The baseline is the truck's average over recent days without unplanned downtime. Downtime and
    trips are aggregated per truck and day first, so a window partition has at most one row per day.
    """
    truck_day_key = ("truck_id", "date_key")
    unplanned = downtime_intervals.where("NOT is_planned").select(*_SPELL_COLUMNS)
    daily_downtime = with_max_prior_end(
        split_by_day(unplanned, "date_key"), truck_day_key, "spell_id"
    )
    trip_financials = trips.selectExpr(
        "truck_id", "trip_date AS date_key", "trip_revenue", "trip_cost"
    )
    daily_totals = (
        daily_downtime.select(*truck_day_key, non_overlapping_micros().alias("micros"))
        .unionByName(trip_financials, allowMissingColumns=True)
        .groupBy(*truck_day_key)
        .agg(
            (F.sum("micros") / MICROS_PER_HOUR).alias("unplanned_hours"),
            F.sum("trip_revenue").alias("revenue"),
            F.sum(col("trip_revenue") - col("trip_cost")).alias("margin"),
        )
    )
    truck_window = Window.partitionBy("truck_id").orderBy(unix_date("date_key"))
    baseline_window = truck_window.rangeBetween(-BASELINE_DAYS, -1)
    unplanned_hours = col("unplanned_hours")
    amount_cols = ("revenue", "margin")
    baselines = (
        money(F.sum(when(unplanned_hours.isNull(), col(name))).over(baseline_window))
        for name in amount_cols
    )
    return (
        daily_totals.select(
            *truck_day_key,
            unplanned_hours,
            (BASELINE_DAYS - count(unplanned_hours).over(baseline_window))
            .cast("int")
            .alias("baseline_days"),
            *(
                total.alias(f"baseline_{name}")
                for name, total in zip(amount_cols, baselines)
            ),
        )
        .where(unplanned_hours.isNotNull())
        .withColumns(
            {
                f"lost_{name}": safe_divide(f"baseline_{name}", "baseline_days")
                * unplanned_hours
                / 24
                for name in amount_cols
            }
        )
    )
