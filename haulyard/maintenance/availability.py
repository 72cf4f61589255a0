"""Daily fleet availability and repair priority for trucks with open failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    bool_or,
    col,
    count_distinct,
    date_add,
    date_from_unix_date,
    desc,
    explode,
    get,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from haulyard.functions.numbers import or_zero, safe_divide
from haulyard.functions.times import hours_between, last_date_before, utc_date
from haulyard.operators.ordered import with_row_number
from haulyard.operators.versions import END, START

# Ordered from least to most severe.
SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")

_COUNT_COLUMNS = ("fleet_size", "trucks_down")


def _step(
    day: Column, versions: int = 0, failures: int = 0, occurred: bool = False
) -> Column:
    return struct(
        unix_date(day).alias("day"),
        lit(versions).alias("versions"),
        lit(failures).alias("failures"),
        lit(occurred).alias("occurred"),
    )


def _build_state_changes(downtime: DataFrame, trucks: DataFrame) -> DataFrame:
    """Return dated version and failure deltas per truck, plus the days a failure `occurred`."""
    causes_downtime = (col("repair_count") == 0) | (
        col("repair_end") > col("failure_timestamp")
    )

    def ceil_to_date(timestamp_col: str) -> Column:
        return when(causes_downtime, date_add(last_date_before(timestamp_col), 1))

    failure_changes = array(
        _step(utc_date("failure_timestamp"), occurred=True),
        _step(ceil_to_date("failure_timestamp"), failures=1),
        _step(ceil_to_date("repair_end"), failures=-1),
    )
    version_changes = array(_step(col(START), versions=1), _step(col(END), versions=-1))
    nonempty_versions = trucks.where(col(END).isNull() | (col(END) > col(START)))
    return (
        downtime.select("truck_id", inline(failure_changes))
        .union(nonempty_versions.select("truck_id", inline(version_changes)))
        .where(col("day").isNotNull())
    )


def _compute_count_deltas(state_changes: DataFrame) -> DataFrame:
    """Return the `fleet_size` and `trucks_down` deltas per truck and day in `state_changes`."""
    truck_window = Window.partitionBy("truck_id").orderBy("day")
    is_registered = F.sum(F.sum("versions")).over(truck_window) > 0
    has_open_failure = F.sum(F.sum("failures")).over(truck_window) > 0
    states = state_changes.groupBy("truck_id", "day").agg(
        bool_or("occurred").alias("occurred"),
        is_registered.cast("int").alias("fleet_size"),
        (is_registered & has_open_failure).cast("int").alias("trucks_down"),
    )
    return states.withColumns(
        {c: col(c) - lag(c, 1, 0).over(truck_window) for c in _COUNT_COLUMNS}
    )


def compute_fleet_availability(downtime: DataFrame, trucks: DataFrame) -> DataFrame:
    """Compute daily availability from the registered trucks and those down at the start of the day.

    To avoid a cross join of trucks and days, each version and failure becomes a +1 and a -1 delta.
    Running sums over the deltas give the state of each truck and then of the fleet. Every window
    partition has at most one row per calendar day.
    """
    day_window = Window.orderBy("day")
    unbounded_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    failure_day = when(bool_or("occurred"), col("day"))
    return (
        _compute_count_deltas(_build_state_changes(downtime, trucks))
        .groupBy("day")
        .agg(
            *(
                F.sum(F.sum(column)).over(day_window).alias(column)
                for column in _COUNT_COLUMNS
            ),
            (lead("day").over(day_window) - 1).alias("holds_until"),
            F.min(failure_day).over(unbounded_window).alias("first_day"),
            F.max(failure_day).over(unbounded_window).alias("last_day"),
        )
        .where(col("day").between(col("first_day"), col("last_day")))
        .withColumn("day", explode(sequence("day", least("holds_until", "last_day"))))
        .select(
            date_from_unix_date("day").alias("date_key"),
            *_COUNT_COLUMNS,
            (1 - safe_divide("trucks_down", "fleet_size")).alias("availability"),
        )
    )


def triage_open_failures(
    open_failures: DataFrame, clean_events: DataFrame
) -> DataFrame:
    """Rank the trucks with open failures by severity, then age as of the latest clean event."""
    severity_levels = lit(list(SEVERITIES))
    trucks = open_failures.groupBy("truck_id").agg(
        count_distinct("failure_id").alias("open_failures"),
        F.max(or_zero(array_position(severity_levels, col("severity")))).alias("level"),
        F.min("failure_timestamp").alias("oldest_failure_timestamp"),
    )
    priority_order = [
        desc("level"),
        asc_nulls_last("oldest_failure_timestamp"),
        "truck_id",
    ]
    as_of_timestamp = clean_events.agg(F.max("event_timestamp")).scalar()
    return with_row_number(trucks, priority_order, "priority").select(
        "truck_id",
        "open_failures",
        get(severity_levels, col("level").cast("int") - 1).alias("worst_severity"),
        "oldest_failure_timestamp",
        hours_between("oldest_failure_timestamp", as_of_timestamp).alias("age_hours"),
        "priority",
    )
