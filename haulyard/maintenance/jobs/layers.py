"""Jobs that each write one silver or gold table, then read it back and return it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from haulyard.fleet.dimensions import dim_site_conformed
from haulyard.functions.times import build_period_filters
from haulyard.maintenance import (
    dimensions,
    downtime,
    facts,
    readers,
    reliability,
    silver,
    tables,
)
from haulyard.maintenance import repairs as repair_figures
from haulyard.maintenance.backfill import promote_rescued_fields
from haulyard.rules import (
    DOWNTIME_RULES,
    EVENT_RULES,
    FAILURE_RULES,
    REPAIR_RULES,
    validate_and_overwrite,
)
from haulyard.session import run_concurrently
from haulyard.sources.inputs import read_source
from haulyard.sources.warehouse import Warehouse


def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.of_session(spark, "maintenance")


def maintenance_events_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest record for each event, flattened, if it passes the drop rules."""
    candidates = silver.clean_candidates(read_source(spark, data_dir, "bronze_events"))
    return validate_and_overwrite(
        _warehouse(spark), tables.CLEAN_EVENTS, candidates, EVENT_RULES
    )


def rescued_field_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean events with fuel level and technician roles backfilled from rescued data."""
    clean_events = readers.read_events(spark, data_dir, *silver.CLEAN_COLUMNS)
    backfilled = _warehouse(spark).replace(
        tables.WIDENED_EVENTS, promote_rescued_fields(clean_events)
    )
    promoted_columns = ("truck_fuel_level_pct", "service.technicians")
    return backfilled.select("event_id", *promoted_columns, "remaining_paths")


def failure_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write failure events with their diagnostics, sensor readings and context."""
    events = readers.read_events(spark, data_dir, *silver.FAILURE_COLUMNS, "event_type")
    candidates = events.where(silver.IS_FAILURE).drop("event_type")
    return validate_and_overwrite(
        _warehouse(spark), tables.FAILURE_EVENTS, candidates, FAILURE_RULES
    )


def repair_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write repair events with their failure ID, timestamps, vendor, technicians and parts."""
    events = readers.read_events(spark, data_dir, *silver.REPAIR_COLUMNS, "event_type")
    candidates = events.where(silver.IS_REPAIR).drop("event_type")
    return validate_and_overwrite(
        _warehouse(spark), tables.REPAIR_EVENTS, candidates, REPAIR_RULES
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension for failure dates and repair start dates."""
    extract = readers.extract_events(
        spark, data_dir, "failure_timestamp", "repair_start_timestamp"
    )
    dates = dimensions.dim_date(extract.failures, extract.repairs)
    return _warehouse(spark).replace(tables.DIM_DATE, dates)


def dim_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the site dimension using the latest name and location from failure events."""
    sites = dimensions.dim_site(
        readers.read_failures(spark, data_dir, *dimensions.SITE_INPUTS)
    )
    return _warehouse(spark).replace(tables.DIM_SITE, sites)


def dim_failure_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the failure type dimension with its surrogate keys."""
    failure_types = dimensions.dim_failure_type(
        readers.read_failures(spark, data_dir, "failure_type")
    )
    return _warehouse(spark).replace(tables.DIM_FAILURE_TYPE, failure_types)


def dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vendor dimension with one row per repair vendor, using its latest name."""
    repairs = readers.read_repairs(spark, data_dir, *dimensions.VENDOR_INPUTS)
    return _warehouse(spark).replace(tables.DIM_VENDOR, dimensions.dim_vendor(repairs))


def dim_weather_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weather conditions from failure events with their surrogate keys."""
    failures = readers.read_failures(spark, data_dir, "weather_condition")
    conditions = dimensions.dim_weather_condition(failures)
    return _warehouse(spark).replace(tables.DIM_WEATHER_CONDITION, conditions)


def dim_downtime_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the downtime cause dimension, combining failure types and logged causes."""
    failures = readers.read_failures(spark, data_dir, "failure_type")
    causes = dimensions.dim_downtime_cause(
        failures, read_source(spark, data_dir, "downtime_logs")
    )
    return _warehouse(spark).replace(tables.DIM_DOWNTIME_CAUSE, causes)


def dim_vendor_upsert(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = (date(2025, 7, 1),)
) -> DataFrame:
    """Upsert vendor batches in ingestion order, keeping surrogate keys stable.

    The last batch is then replayed, which has no effect because the upsert is idempotent.
    """
    warehouse = Warehouse.scratch(spark, "maintenance")
    columns = (*dimensions.VENDOR_INPUTS, "_ingestion_timestamp")
    repairs = readers.extract_events(spark, data_dir, *columns).stored().repairs
    batches = [
        repairs.where(period)
        for period in build_period_filters("_ingestion_timestamp", cutoffs)
    ]
    for batch_number, batch in enumerate(batches, start=1):
        dimensions.upsert_vendors(warehouse, batch, batch_number)
    return dimensions.upsert_vendors(warehouse, batches[-1], len(batches)).select(
        "vendor_id", "vendor_sk", "vendor_name", "last_event_timestamp", "first_batch"
    )


def fact_failure_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write failures with their dimension keys and the truck version effective that day."""
    columns = (*facts.FAILURE_FACT_INPUTS, *dimensions.SITE_INPUTS)
    failures = readers.extract_events(spark, data_dir, *columns).stored().failures
    builders = (
        dimensions.dim_site,
        dimensions.dim_failure_type,
        dimensions.dim_weather_condition,
    )
    dimension_dfs = run_concurrently(
        spark, [partial(build, failures) for build in builders]
    )
    trucks = read_source(spark, data_dir, "truck_master")
    fact = facts.fact_failure_event(failures, trucks, *dimension_dfs)
    return _warehouse(spark).replace(tables.FACT_FAILURE_EVENT, fact)


def fact_repair_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write repairs that used parts, with their cost, duration and dimension keys."""
    columns = (
        *facts.REPAIR_FACT_INPUTS,
        *dimensions.SITE_INPUTS,
        *dimensions.VENDOR_INPUTS,
    )
    extract = readers.extract_events(spark, data_dir, *columns).stored()
    build_sites = partial(dimensions.dim_site, extract.failures)
    build_vendors = partial(dimensions.dim_vendor, extract.repairs)
    trucks = read_source(spark, data_dir, "truck_master")
    fact = facts.fact_repair_event(
        extract.repairs, trucks, *run_concurrently(spark, [build_sites, build_vendors])
    )
    return _warehouse(spark).replace(tables.FACT_REPAIR_EVENT, fact)


def fact_failure_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per failure with its keys, hours since the previous failure and repeat flag."""
    columns = (*readers.LINK_COLUMNS, "truck_id", *dimensions.SITE_INPUTS)
    failures = readers.extract_events(spark, data_dir, *columns).stored().failures
    builders = (dimensions.dim_site, dimensions.dim_failure_type)
    dimension_dfs = run_concurrently(
        spark, [partial(build, failures) for build in builders]
    )
    trucks = read_source(spark, data_dir, "truck_master")
    fact = reliability.fact_failure_reliability(failures, trucks, *dimension_dfs)
    return _warehouse(spark).replace(tables.FACT_FAILURE_RELIABILITY, fact)


def fact_repair_total_cost(
    spark: SparkSession,
    data_dir: str,
    hourly_rate: float = repair_figures.HOURLY_LABOR_RATE,
) -> DataFrame:
    """Write one row per repair with the failure type it addresses and its parts and labor cost."""
    repair_columns = (
        "repair_id",
        "truck_id",
        "repair_start_timestamp",
        "duration_hours",
        "labor_hours",
    )
    lookup_columns = (
        *readers.LINK_COLUMNS,
        *dimensions.SITE_INPUTS,
        *dimensions.VENDOR_INPUTS,
    )
    extract = readers.extract_events(
        spark, data_dir, *lookup_columns, *repair_columns, "parts_cost"
    ).stored()
    builders = [
        partial(dimensions.dim_site, extract.failures),
        partial(dimensions.dim_failure_type, extract.failures),
        partial(dimensions.dim_vendor, extract.repairs),
    ]
    trucks = read_source(spark, data_dir, "truck_master")
    fact = repair_figures.fact_repair_total_cost(
        extract.repairs,
        extract.failures,
        trucks,
        *run_concurrently(spark, builders),
        hourly_rate,
    )
    return _warehouse(spark).replace(tables.FACT_REPAIR_TOTAL_COST, fact)


def current_open_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write failures with no linked repair, to identify trucks that need attention."""
    columns = (*silver.FAILURE_COLUMNS, "addresses_failure_id")
    extract = readers.extract_events(spark, data_dir, *columns)
    open_failures = facts.open_failures(extract.failures, extract.repairs)
    return _warehouse(spark).replace(tables.CURRENT_OPEN_FAILURES, open_failures)


def failure_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write wait, repair and total downtime hours per failure, and count negative durations."""
    downtime_hours = readers.read_failure_downtime(spark, data_dir)
    return validate_and_overwrite(
        _warehouse(spark), tables.FAILURE_DOWNTIME, downtime_hours, DOWNTIME_RULES
    )


def fact_truck_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write total and unplanned downtime hours per truck, day, site and cause."""
    extract = readers.extract_events(
        spark, data_dir, *downtime.DOWNTIME_INPUTS
    ).stored()
    logs = read_source(spark, data_dir, "downtime_logs")
    downtime_per_failure = downtime.compute_failure_downtime(
        extract.failures, extract.repairs
    )
    daily, *dimension_dfs = run_concurrently(
        spark,
        [
            partial(
                downtime.daily_downtime,
                downtime.build_downtime_intervals(downtime_per_failure, logs),
            ),
            partial(dim_site_conformed, read_source(spark, data_dir, "haul_sites")),
            partial(dimensions.dim_downtime_cause, extract.failures, logs),
            partial(dimensions.dim_weather_condition, extract.failures),
        ],
    )
    trucks = read_source(spark, data_dir, "truck_master")
    fact = downtime.fact_truck_downtime(daily, trucks, *dimension_dfs)
    return _warehouse(spark).replace(tables.FACT_TRUCK_DOWNTIME, fact)
