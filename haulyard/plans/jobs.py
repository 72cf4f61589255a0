"""End-to-end refresh jobs that read from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulyard.maintenance import readers, silver
from haulyard.maintenance.facts import OPEN_FAILURE_SUMMARY, diff_open_failures
from haulyard.maintenance.tables import (
    BRONZE,
    CURRENT_OPEN_FAILURES,
    FAILURE_EVENTS,
    REPAIR_EVENTS,
)
from haulyard.operators.lineage import materialize
from haulyard.plans.mart import refresh_mart
from haulyard.plans.refresh import refresh, refresh_domain
from haulyard.sources.inputs import read_source
from haulyard.sources.json_lines import bootstrap_bronze_table, replay_archived_lines
from haulyard.sources.warehouse import Warehouse


def _refresh(warehouse: Warehouse, data_dir: str) -> DataFrame:
    return refresh_domain(
        warehouse.spark,
        warehouse.catalog,
        warehouse.domain,
        warehouse.root,
        data_dir,
        warehouse.schema,
    )


def maintenance_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 13 maintenance tables from landed JSON files and return their row counts."""
    warehouse = Warehouse.scratch(spark, "maintenance")
    replay_archived_lines(warehouse, read_source(spark, data_dir, "event_lines"))
    return _refresh(warehouse, data_dir)


def maintenance_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a populated warehouse after new files land and return the diff of open failures."""
    warehouse = Warehouse.scratch(spark, "maintenance")
    bootstrap_bronze_table(
        warehouse, BRONZE, read_source(spark, data_dir, "bronze_events")
    )
    refresh(warehouse, data_dir)
    open_before = warehouse.read(CURRENT_OPEN_FAILURES).select(
        "event_id", *OPEN_FAILURE_SUMMARY
    )
    snapshot = materialize(open_before)

    replay_archived_lines(warehouse, read_source(spark, data_dir, "event_lines"))
    refresh(warehouse)
    return diff_open_failures(snapshot, warehouse.read(CURRENT_OPEN_FAILURES))


def reliability_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the downtime, failure and repair fact tables and their KPIs from stored silver tables.

    Bronze is read only to create the failure or repair table if it does not exist yet.
    """
    warehouse = Warehouse.of_session(spark, "maintenance")
    if not warehouse.exists(FAILURE_EVENTS):
        warehouse.replace(FAILURE_EVENTS, readers.read_failures(spark, data_dir))
    if not warehouse.exists(REPAIR_EVENTS):
        repairs = readers.read_repairs(spark, data_dir, *silver.REPAIR_COLUMNS)
        warehouse.replace(REPAIR_EVENTS, repairs)
    return refresh_mart(warehouse, data_dir)


def transport_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revenue star schema and return row counts and revenue totals for its 10 tables."""
    return _refresh(Warehouse.scratch(spark, "transport"), data_dir)
