"""Dimensions of the maintenance star schema.

Surrogate keys are assigned from 1 in business key order, nulls first. Business keys are compared
exactly, so codes that differ only in case are separate dimension members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    date_format,
    day,
    dayofweek,
    desc,
    lit,
    max_by,
    month,
    quarter,
    struct,
    weekofyear,
    year,
)

from haulyard.functions.times import utc_date
from haulyard.maintenance.tables import DIM_VENDOR_STABLE
from haulyard.operators.lineage import checkpoint
from haulyard.operators.ordered import with_row_number
from haulyard.operators.ranking import first_per_key
from haulyard.sources.warehouse import Warehouse

_SITE_FIELDS = ("site_id", "site_name", "latitude", "longitude", "city", "state")

# The silver columns that the site and vendor dimensions read.
SITE_INPUTS = (
    "event_id",
    "failure_timestamp",
    *(f"location_{field}" for field in _SITE_FIELDS),
)
VENDOR_INPUTS = ("vendor_id", "vendor_name", "event_timestamp", "event_id")


def dim_date(failures: DataFrame, repairs: DataFrame) -> DataFrame:
    """Build the date dimension from failure and repair start dates, with calendar attributes."""
    timestamps = failures.select("failure_timestamp").union(
        repairs.select("repair_start_timestamp")
    )
    return (
        timestamps.select(utc_date("failure_timestamp").alias("date"))
        .distinct()
        .withColumns(
            {
                "year": year("date"),
                "month": month("date"),
                "day": day("date"),
                "quarter": quarter("date"),
                "day_of_week": dayofweek("date"),
                "day_name": date_format("date", "EEEE"),
                "week_of_year": weekofyear("date"),
                "month_name": date_format("date", "MMMM"),
            }
        )
    )


def dim_site(failures: DataFrame) -> DataFrame:
    """Build the site dimension, taking each site's attributes from its latest failure."""
    latest = first_per_key(
        failures, ["location_site_id"], [desc("failure_timestamp"), desc("event_id")]
    )
    sites = latest.select(
        *(col(f"location_{field}").alias(field) for field in _SITE_FIELDS)
    )
    return with_row_number(sites, ["site_id"], "site_sk")


def _build_code_dimension(df: DataFrame, code_col: str) -> DataFrame:
    return with_row_number(df.select(code_col).distinct(), [code_col], f"{code_col}_sk")


def dim_failure_type(failures: DataFrame) -> DataFrame:
    """Build the dimension of distinct failure types."""
    return _build_code_dimension(failures, "failure_type")


def dim_weather_condition(failures: DataFrame) -> DataFrame:
    """Build the dimension of distinct weather conditions recorded for failures."""
    return _build_code_dimension(failures, "weather_condition")


def get_latest_vendors(repairs: DataFrame) -> DataFrame:
    """Return one row per vendor, with the current name taken from its latest repair."""
    vendor_records = repairs.select(*VENDOR_INPUTS)
    return first_per_key(
        vendor_records, ["vendor_id"], [desc("event_timestamp"), desc("event_id")]
    )


def dim_vendor(repairs: DataFrame) -> DataFrame:
    """Build the vendor dimension with one row per vendor, so renames cannot cause join fan-out."""
    vendors = get_latest_vendors(repairs).select("vendor_id", "vendor_name")
    return with_row_number(vendors, ["vendor_id"], "vendor_sk")


def dim_downtime_cause(failures: DataFrame, logs: DataFrame) -> DataFrame:
    """Build the downtime cause dimension from failure types and logged downtime causes."""
    causes = (
        failures.select(
            col("failure_type").alias("cause"), lit(True).alias("is_failure")
        )
        .union(logs.select("cause", lit(False)))
        .where(col("cause").isNotNull())
        .groupBy("cause")
        .agg(bool_or("is_failure").alias("is_failure"))
    )
    return with_row_number(causes, ["cause"], "downtime_cause_sk")


def upsert_vendors(
    warehouse: Warehouse, repairs: DataFrame, batch_id: int
) -> DataFrame:
    """Upsert the vendors from a batch of repairs into the dimension with stable surrogate keys.

    New vendors get keys above the current maximum. A name is overwritten only by a later repair,
    so neither late-arriving data nor a replayed batch can revert a rename.
    """
    incoming_vendors = get_latest_vendors(
        repairs.where(col("vendor_id").isNotNull())
    ).withColumnsRenamed(
        {"event_timestamp": "last_event_timestamp", "event_id": "last_event_id"}
    )
    vendors = incoming_vendors.withColumns(
        {"vendor_sk": lit(None).cast("bigint"), "first_batch": lit(batch_id)}
    )
    max_key = 0
    if warehouse.exists(DIM_VENDOR_STABLE):
        existing_vendors = warehouse.read(DIM_VENDOR_STABLE)
        max_key = existing_vendors.agg(F.max("vendor_sk")).first()[0] or 0
        vendors = vendors.unionByName(existing_vendors)

    is_existing = col("vendor_sk").isNotNull()
    merged = checkpoint(
        vendors.groupBy("vendor_id").agg(
            F.max("vendor_sk").alias("vendor_sk"),
            max_by("first_batch", is_existing).alias("first_batch"),
            F.max(struct("last_event_timestamp", "last_event_id", "vendor_name")).alias(
                "latest"
            ),
        )
    )
    unkeyed_vendors = merged.where(~is_existing).drop("vendor_sk")
    new_vendors = with_row_number(unkeyed_vendors, ["vendor_id"], "vendor_sk")
    all_vendors = merged.where(is_existing).unionByName(
        new_vendors.withColumn("vendor_sk", col("vendor_sk") + max_key)
    )
    return warehouse.replace(
        DIM_VENDOR_STABLE,
        all_vendors.select("vendor_id", "vendor_sk", "latest.*", "first_batch"),
    )
