"""Data quality jobs for maintenance events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulyard.maintenance import quality, readers, tables
from haulyard.sources.inputs import read_source
from haulyard.sources.warehouse import Warehouse


def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the number of rows that pass, fail or evaluate to null for each silver rule."""
    report = quality.silver_rule_report(readers.read_latest_deliveries(spark, data_dir))
    return Warehouse.of_session(spark, "maintenance").replace(
        tables.EXPECTATION_REPORT, report
    )


def quarantine_rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected events in full and return their failed rules and rescued data."""
    rejected = quality.get_rejected_events(
        read_source(spark, data_dir, "bronze_events")
    )
    quarantined = Warehouse.of_session(spark, "maintenance").replace(
        tables.QUARANTINE, rejected
    )
    return quarantined.select(
        "dataset",
        "failed_rules",
        "event_id",
        "event_type",
        "event_timestamp",
        "truck.truck_id",
        "_ingestion_timestamp",
        "_source_file",
        "_rescued_data",
    )


def downtime_expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that waiting time, repair time and total downtime are never negative."""
    return quality.downtime_rule_report(readers.read_failure_downtime(spark, data_dir))


def rescued_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: undeclared fields, type mismatches and when each was first seen."""
    return quality.summarize_rescued_fields(
        read_source(spark, data_dir, "bronze_events")
    )


def repair_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repairs whose failure reference is missing, orphaned or inconsistent."""
    columns = (*readers.LINK_COLUMNS, "repair_id", "truck_id", "repair_start_timestamp")
    extract = readers.extract_events(spark, data_dir, *columns).stored()
    return quality.audit_repair_links(extract.failures, extract.repairs)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and approximate distinct counts for the key bronze fields."""
    return quality.profile_text_fields(read_source(spark, data_dir, "bronze_events"))
