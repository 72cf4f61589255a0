"""Jobs for the truck and site registers. Each reads from a directory of source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulyard.fleet import dimensions, history
from haulyard.sources.inputs import read_source
from haulyard.sources.warehouse import Warehouse


def dim_truck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the truck register, with its whole history, as a gold dimension."""
    warehouse = Warehouse.of_session(spark, "maintenance")
    warehouse.register_sources(data_dir, ["truck_master"])
    trucks = dimensions.dim_truck(warehouse.source("truck_master"))
    return warehouse.replace(dimensions.DIM_TRUCK, trucks)


def dim_site_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the site register as a conformed dimension for revenue and downtime facts."""
    sites = dimensions.dim_site_conformed(read_source(spark, data_dir, "haul_sites"))
    return Warehouse.of_session(spark, "transport").replace(
        dimensions.DIM_SITE_CONFORMED, sites
    )


def truck_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a gap-free SCD Type 2 history using only the change records."""
    versions = history.build_history(read_source(spark, data_dir, "truck_changes"))
    return Warehouse.of_session(spark, "maintenance").replace(
        history.TRUCK_HISTORY, versions
    )


def truck_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending changes into a stored copy of the register, preserving surrogate keys."""
    return history.merge_into_register(
        Warehouse.of_session(spark, "maintenance"),
        read_source(spark, data_dir, "truck_master"),
        read_source(spark, data_dir, "truck_changes"),
    )


def truck_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps, overlaps, empty date ranges and incorrect current flags in the register."""
    return history.audit_history(read_source(spark, data_dir, "truck_master"))


def fleet_as_of_snapshots(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 7, 1),
    last: date = date(2026, 1, 1),
) -> DataFrame:
    """Return point-in-time snapshots of every truck as of the first day of each month."""
    register = read_source(spark, data_dir, "truck_master")
    return history.build_monthly_snapshots(register, first, last).select(
        "snapshot_date",
        "truck_id",
        "truck_sk",
        "truck_type",
        "status",
        "home_site_id",
        "capacity_tons",
        "is_current",
    )


def fleet_current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each truck flagged as current in the register."""
    return history.get_current_versions(read_source(spark, data_dir, "truck_master"))
