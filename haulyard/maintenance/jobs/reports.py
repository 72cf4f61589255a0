"""Downtime, reliability and repair reports. These jobs do not write tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulyard.maintenance import (
    availability,
    downtime,
    facts,
    notes,
    readers,
    reliability,
    repairs,
)
from haulyard.sources.inputs import read_source


def downtime_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed planned and unplanned downtime intervals from failures and logs."""
    return readers.read_downtime_intervals(spark, data_dir)


def unplanned_downtime_by_truck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outages and unplanned hours per truck, counting overlaps once."""
    return downtime.downtime_by_truck(readers.read_downtime_intervals(spark, data_dir))


def downtime_by_cause_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly downtime hours by cause, to help prioritize prevention."""
    return downtime.downtime_by_cause(readers.read_downtime_intervals(spark, data_dir))


def fleet_availability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report registered trucks with a failure at the start of each day, and the share available."""
    trucks = read_source(spark, data_dir, "truck_master")
    return availability.compute_fleet_availability(
        readers.read_failure_downtime(spark, data_dir), trucks
    )


def open_failure_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trucks that are currently down by the severity and age of their open failures."""
    join_keys = ("failure_id", "addresses_failure_id")
    detail_columns = ("truck_id", "severity", "failure_timestamp", "event_timestamp")
    extract = readers.extract_events(
        spark, data_dir, *join_keys, *detail_columns
    ).stored()
    open_failures = facts.open_failures(extract.failures, extract.repairs)
    return availability.triage_open_failures(open_failures, extract.events)


def downtime_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days when a site's unplanned downtime far exceeds its trailing four-week baseline."""
    daily = downtime.daily_downtime(readers.read_downtime_intervals(spark, data_dir))
    return downtime.detect_downtime_anomalies(daily)


def failure_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failures with hours since the truck's previous one and whether the type repeats."""
    return reliability.with_failure_recurrence(
        readers.read_dated_failures(spark, data_dir)
    )


def mtbf_by_truck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean time between failures (MTBF) per truck."""
    return reliability.mtbf_by_truck(readers.read_dated_failures(spark, data_dir))


def repeat_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly share of failures with the same type as the truck's previous failure."""
    return reliability.repeat_failure_rate(failure_recurrence(spark, data_dir))


def failure_patterns_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most common failure types per truck make and model."""
    columns = ("truck_id", "truck_make", "truck_model", "failure_type", "severity")
    return reliability.patterns_by_model(
        readers.read_failures(spark, data_dir, *columns)
    )


def failures_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which failure types are overrepresented by weather condition and temperature."""
    columns = ("failure_type", "weather_condition", "weather_temperature_f")
    return reliability.failures_by_weather(
        readers.read_failures(spark, data_dir, *columns)
    )


def least_reliable_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten trucks that fail most often at each home site."""
    columns = (
        "truck_id",
        "truck_home_site_id",
        "failure_id",
        "failure_timestamp",
        "severity",
    )
    return reliability.least_reliable_trucks(
        readers.read_failures(spark, data_dir, *columns)
    )


def failure_signal_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lift of each fault code and symptom per failure type, for root cause analysis."""
    columns = ("failure_type", "fault_codes", "symptoms")
    return reliability.signal_lift(readers.read_failures(spark, data_dir, *columns))


def repair_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each repair's cost and duration with the type and severity of its linked failure."""
    repair_columns = (
        "repair_id",
        "truck_id",
        "vendor_id",
        "repair_category",
        "repair_start_timestamp",
        "repair_end_timestamp",
        "labor_hours",
        "duration_hours",
        "parts_cost",
    )
    costs = readers.read_repair_costs(spark, data_dir, *repair_columns)
    return costs.select(
        "event_id", *repair_columns, "failure_type", "severity", "failure_timestamp"
    )


def mttr_by_failure_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean time to repair (MTTR) per failure type and month."""
    costs = readers.read_repair_costs(
        spark, data_dir, "repair_end_timestamp", "duration_hours"
    )
    return repairs.mttr_by_failure_type(costs)


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repair time and cost per vendor, compared with the fleet average for similar work."""
    columns = (
        "vendor_id",
        "vendor_name",
        "event_timestamp",
        "duration_hours",
        "parts_cost",
    )
    return repairs.vendor_scorecard(
        readers.read_repair_costs(spark, data_dir, *columns)
    )


def repair_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when the same failure type recurred on the truck after each repair."""
    columns = (*readers.LINK_COLUMNS, "truck_id", "vendor_id", "repair_end_timestamp")
    extract = readers.extract_events(spark, data_dir, *columns)
    return repairs.repair_effectiveness(
        repairs.with_addressed_failure(extract.repairs, extract.failures),
        reliability.get_dated_failures(extract.failures),
    )


def maintenance_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly and cumulative maintenance cost per truck."""
    columns = ("truck_id", "repair_end_timestamp", "labor_hours", "parts_cost")
    return repairs.cost_trend(readers.read_repairs(spark, data_dir, *columns))


def parts_usage_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly demand and spend per spare part, for inventory planning."""
    columns = ("repair_end_timestamp", "vendor_id", "parts_used")
    return repairs.parts_usage(readers.read_repairs(spark, data_dir, *columns))


def repair_budget_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate median and 90th percentile of time and cost per repair category."""
    columns = ("repair_category", "duration_hours", "parts_cost")
    return repairs.budget_quantiles(readers.read_repairs(spark, data_dir, *columns))


def maintenance_note_insights(
    spark: SparkSession, data_dir: str, min_notes: int = 3
) -> DataFrame:
    """Rank recurring themes in free-text notes by how strongly they indicate a problem.

    A theme must appear in at least `min_notes` notes; pass 1 to include every theme.
    """
    return notes.extract_note_themes(
        readers.read_events(spark, data_dir, *notes.NOTE_INPUTS), min_notes
    )
