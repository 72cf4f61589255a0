"""Failure and repair fact tables, and open failure tracking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, size, struct, unix_seconds, when

from haulyard.functions.times import SECONDS_PER_HOUR, utc_date
from haulyard.operators.joins import join_aggregate, with_dimension_key
from haulyard.operators.versions import join_all_versions, join_one_version
from haulyard.sources.schemas import SENSORS

# Silver columns passed through to each fact table unchanged.
_FAILURE_DETAILS = (
    "failure_timestamp",
    "failure_code",
    "severity",
    "truck_odometer_miles",
    "truck_engine_hours",
    *SENSORS,
    "weather_temperature_f",
    "weather_humidity_pct",
)
_REPAIR_DETAILS = (
    "repair_start_timestamp",
    "repair_end_timestamp",
    "repair_status",
    "repair_category",
    "labor_hours",
)

# All silver columns required by each fact table.
FAILURE_FACT_INPUTS = (
    *(
        "failure_id",
        "truck_id",
        "location_site_id",
        "failure_type",
        "weather_condition",
    ),
    *_FAILURE_DETAILS,
)
REPAIR_FACT_INPUTS = (
    *("repair_id", "addresses_failure_id", "truck_id", "location_site_id", "vendor_id"),
    *_REPAIR_DETAILS,
    "parts_used",
)

OPEN_FAILURE_SUMMARY = ("failure_id", "truck_id", "failure_timestamp", "severity")


def parts_cost() -> Column:
    """Sum quantity times unit cost over a repair's `parts_used`; null if no entry has both.

    Aggregating the array within the row avoids an explode and a shuffle.
    """
    line_costs = "transform(parts_used, part -> part.quantity * part.unit_cost)"
    return expr(
        f"aggregate({line_costs}, double(NULL), (sum, price) -> coalesce(sum + price, sum, price))"
    )


def _with_truck_and_site_keys(
    events: DataFrame, timestamp_col: str, trucks: DataFrame, sites: DataFrame
) -> DataFrame:
    dated = events.withColumn("date_key", utc_date(timestamp_col))
    versioned = join_all_versions(dated, trucks, "truck_id", "date_key", ["truck_sk"])
    return with_dimension_key(
        versioned, sites, "site_sk", "site_id", source="location_site_id"
    )


def with_unambiguous_keys(
    events: DataFrame,
    timestamp_col: str,
    trucks: DataFrame,
    sites: DataFrame,
    failure_types: DataFrame,
) -> DataFrame:
    """Add date, truck, site and failure type keys, matching at most one truck version."""
    keyed = events.withColumn("date_key", utc_date(timestamp_col))
    keyed = join_one_version(keyed, trucks, "truck_id", "date_key", "truck_sk")
    keyed = with_dimension_key(
        keyed, sites, "site_sk", "site_id", source="location_site_id"
    )
    return with_dimension_key(keyed, failure_types, "failure_type_sk", "failure_type")


def fact_failure_event(
    failures: DataFrame,
    trucks: DataFrame,
    sites: DataFrame,
    failure_types: DataFrame,
    weather: DataFrame,
) -> DataFrame:
    """Build one row per failure and truck version effective that day, keeping unmatched rows."""
    keyed = _with_truck_and_site_keys(failures, "failure_timestamp", trucks, sites)
    keyed = with_dimension_key(keyed, failure_types, "failure_type_sk", "failure_type")
    keyed = with_dimension_key(
        keyed, weather, "weather_condition_sk", "weather_condition"
    )
    return keyed.select(
        col("failure_id").alias("failure_event_id"),
        "date_key",
        "truck_sk",
        "site_sk",
        "failure_type_sk",
        "weather_condition_sk",
        *_FAILURE_DETAILS,
    )


def fact_repair_event(
    repairs: DataFrame, trucks: DataFrame, sites: DataFrame, vendors: DataFrame
) -> DataFrame:
    """Build one row per repair that used parts and truck version effective on its start date."""
    repairs_with_cost = repairs.where(size("parts_used") > 0).withColumn(
        "repair_cost", parts_cost()
    )
    keyed = _with_truck_and_site_keys(
        repairs_with_cost, "repair_start_timestamp", trucks, sites
    )
    duration_seconds = unix_seconds("repair_end_timestamp") - unix_seconds(
        "repair_start_timestamp"
    )
    return with_dimension_key(keyed, vendors, "vendor_sk", "vendor_id").select(
        col("repair_id").alias("repair_event_id"),
        "addresses_failure_id",
        "date_key",
        "truck_sk",
        "site_sk",
        "vendor_sk",
        *_REPAIR_DETAILS,
        "repair_cost",
        (duration_seconds / SECONDS_PER_HOUR).alias("repair_duration_hours"),
    )


def open_failures(failures: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return failures with no linked repair; any repair closes a failure, regardless of status."""
    addressed_ids = repairs.select(
        col("addresses_failure_id").alias("failure_id")
    ).distinct()
    return join_aggregate(failures, addressed_ids, ["failure_id"], "left_anti")


def diff_open_failures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two open failure snapshots and label each event as opened, closed or still open."""
    summary = struct(*OPEN_FAILURE_SUMMARY)
    joined = before.select("event_id", summary.alias("old")).join(
        after.select("event_id", summary.alias("new")), "event_id", "full"
    )
    change_kind = (
        when(col("old").isNull(), "opened")
        .when(col("new").isNull(), "closed")
        .otherwise("still_open")
    )
    return joined.withColumn("last_known", coalesce("new", "old")).select(
        "event_id", change_kind.alias("change_kind"), "last_known.*"
    )
