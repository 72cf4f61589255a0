"""The triggered refresh pipeline for each domain: its output tables and their dependencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from haulyard.fleet import dimensions as fleet
from haulyard.functions.numbers import MONEY_TYPE, money
from haulyard.maintenance import dimensions, facts, silver
from haulyard.maintenance import tables as maintenance
from haulyard.maintenance.bronze import ingest_events
from haulyard.maintenance.deliveries import rank_deliveries, upsert_events
from haulyard.operators.versions import END, START
from haulyard.plans.steps import Step, run_steps
from haulyard.rules import FAILURE_RULES, REPAIR_RULES, TRIP_RULES
from haulyard.sources.json_lines import BATCH_ID
from haulyard.sources.warehouse import Warehouse, new_run_id
from haulyard.transport import star, trips
from haulyard.transport import tables as transport

_CLEAN_TABLE_NAME = maintenance.CLEAN_EVENTS.name

# Fact tables read only a dimension's key columns, so other dimension changes trigger no rebuild.
DIMENSION_STEPS = (
    Step(
        maintenance.DIM_DATE, dimensions.dim_date, ["failure_events", "repair_events"]
    ),
    Step(
        fleet.DIM_TRUCK,
        fleet.dim_truck,
        ["truck_master"],
        referred_by=["truck_sk", "truck_id", START, END],
    ),
    Step(
        maintenance.DIM_SITE,
        dimensions.dim_site,
        ["failure_events"],
        referred_by=["site_sk", "site_id"],
    ),
    Step(
        maintenance.DIM_FAILURE_TYPE,
        dimensions.dim_failure_type,
        ["failure_events"],
        referred_by=["failure_type_sk", "failure_type"],
    ),
    Step(
        maintenance.DIM_VENDOR,
        dimensions.dim_vendor,
        ["repair_events"],
        referred_by=["vendor_sk", "vendor_id"],
    ),
    Step(
        maintenance.DIM_WEATHER_CONDITION,
        dimensions.dim_weather_condition,
        ["failure_events"],
        referred_by=["weather_condition_sk", "weather_condition"],
    ),
)

MAINTENANCE_STEPS = (
    Step(
        maintenance.FAILURE_EVENTS,
        silver.failure_candidates,
        [_CLEAN_TABLE_NAME],
        FAILURE_RULES,
        keyed_by={_CLEAN_TABLE_NAME: "event_id"},
    ),
    Step(
        maintenance.REPAIR_EVENTS,
        silver.repair_candidates,
        [_CLEAN_TABLE_NAME],
        REPAIR_RULES,
        keyed_by={_CLEAN_TABLE_NAME: "event_id"},
    ),
    *DIMENSION_STEPS,
    Step(
        maintenance.FACT_FAILURE_EVENT,
        facts.fact_failure_event,
        [
            "failure_events",
            "dim_truck",
            "dim_site",
            "dim_failure_type",
            "dim_weather_condition",
        ],
        keyed_by={"failure_events": "failure_id"},
    ),
    Step(
        maintenance.FACT_REPAIR_EVENT,
        facts.fact_repair_event,
        ["repair_events", "dim_truck", "dim_site", "dim_vendor"],
        keyed_by={"repair_events": "repair_id"},
    ),
    Step(
        maintenance.CURRENT_OPEN_FAILURES,
        facts.open_failures,
        ["failure_events", "repair_events"],
        keyed_by={
            "failure_events": "failure_id",
            "repair_events": "addresses_failure_id",
        },
    ),
)

_JOB_KEY_INPUTS = ["haul_jobs", "dim_job", "dim_customer", "dim_pricing_model"]

TRANSPORT_STEPS = (
    Step(transport.TRIPS_CLEAN, trips.trip_candidates, ["haul_trips"], TRIP_RULES),
    Step(fleet.DIM_TRUCK, fleet.dim_truck, ["truck_master"]),
    Step(fleet.DIM_SITE_CONFORMED, fleet.dim_site_conformed, ["haul_sites"]),
    Step(transport.DIM_DRIVER, star.dim_driver, ["driver_records"]),
    Step(transport.DIM_CUSTOMER, star.dim_customer, ["haul_customers"]),
    Step(transport.DIM_PRICING_MODEL, star.dim_pricing_model, ["pricing_models"]),
    Step(transport.DIM_JOB, star.dim_job, ["haul_jobs"]),
    Step(
        transport.FACT_TRIP,
        star.fact_trip,
        [
            "trips_clean",
            "dim_truck",
            "dim_site_conformed",
            "dim_driver",
            *_JOB_KEY_INPUTS,
        ],
    ),
    Step(
        transport.FACT_TRUCK_DAY,
        star.fact_truck_day,
        ["trips_clean", "dim_truck", "dim_site_conformed"],
    ),
    Step(transport.FACT_JOB, star.fact_job, ["trips_clean", *_JOB_KEY_INPUTS]),
)

# Source tables maintained by upstream systems, which each domain reads by name.
SOURCES = {
    "maintenance": ("truck_master",),
    "transport": (
        "haul_trips",
        "haul_jobs",
        "haul_customers",
        "haul_sites",
        "driver_records",
        "pricing_models",
        "truck_master",
    ),
}

# The column summed in each table to reconcile revenue across tables.
_REVENUE_COLUMNS = {
    transport.TRIPS_CLEAN: "trip_revenue",
    transport.FACT_TRIP: "trip_revenue",
    transport.FACT_TRUCK_DAY: "revenue",
    transport.FACT_JOB: "job_revenue",
}


def refresh_clean_events(warehouse: Warehouse, run_id: str | None = None) -> None:
    """Ingest newly landed files and upsert unprocessed batches into the clean events table."""
    bronze = ingest_events(warehouse)
    # Bootstrapped rows have batch ID -1, so -2 means the table has no batches.
    latest_batch_id = max(
        map(int, warehouse.partition_values(maintenance.BRONZE)), default=-2
    )
    tables = (maintenance.CLEAN_EVENTS, maintenance.DELIVERY_RANKS)
    high_watermarks = {warehouse.stored(table).batch for table in tables}
    if high_watermarks != {latest_batch_id}:
        unprocessed = (
            bronze
            if None in high_watermarks
            else bronze.where(col(BATCH_ID) > min(high_watermarks))
        )
        upsert_events(
            warehouse, *tables, rank_deliveries(unprocessed), latest_batch_id, run_id
        )


def refresh(warehouse: Warehouse, data_dir: str | None = None) -> None:
    """Ingest any newly landed files for the domain and update its silver and gold tables.

    New events are upserted by key, and tables with unchanged inputs are skipped.
    `data_dir` holds the source tables; omit it if the domain's schema already has them.
    """
    sources = warehouse.sources(SOURCES[warehouse.domain], data_dir)
    if warehouse.domain == "maintenance":
        run_id = new_run_id()
        refresh_clean_events(warehouse, run_id)
        sources[_CLEAN_TABLE_NAME] = warehouse.stored(maintenance.CLEAN_EVENTS)
        run_steps(warehouse, MAINTENANCE_STEPS, sources, run_id)
    else:
        run_steps(warehouse, TRANSPORT_STEPS, sources)


def inventory(warehouse: Warehouse) -> DataFrame:
    """Return each pipeline table's layer and row count, plus total revenue for transport."""
    if warehouse.domain == "maintenance":
        tables = [maintenance.BRONZE, maintenance.CLEAN_EVENTS]
        tables += [step.table for step in MAINTENANCE_STEPS]
        return warehouse.inventory({table: [] for table in tables})
    totals = {step.table: lit(None).cast(MONEY_TYPE) for step in TRANSPORT_STEPS}
    totals |= {
        table: money(F.sum(column)) for table, column in _REVENUE_COLUMNS.items()
    }
    return warehouse.inventory(
        {t: [total.alias("total_revenue")] for t, total in totals.items()}
    )


def refresh_domain(
    spark: SparkSession,
    catalog: str,
    domain: str,
    root: str,
    data_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Refresh a domain's warehouse under `root` and return its `inventory`.

    The schema (named after the domain by default) and its folders are created if they do not
    exist. Raises `ValueError` for an unknown domain.
    """
    warehouse = Warehouse(spark, catalog, domain, root, schema)
    refresh(warehouse, data_dir)
    return inventory(warehouse)
