"""Revenue tables and reports, each computed from a directory of source tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from haulyard.fleet.dimensions import dim_site_conformed
from haulyard.functions.times import build_period_filters
from haulyard.maintenance import downtime
from haulyard.maintenance.readers import extract_events, read_downtime_intervals
from haulyard.rules import TRIP_RULES, validate_and_overwrite
from haulyard.session import run_concurrently
from haulyard.sources.inputs import read_source
from haulyard.sources.warehouse import Warehouse
from haulyard.transport import dispatch, kpis, star, tables, trips

_JOB_DIMENSIONS = {
    "haul_jobs": star.dim_job,
    "haul_customers": star.dim_customer,
    "pricing_models": star.dim_pricing_model,
}


def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.of_session(spark, "transport")


def _read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.clean_trips(read_source(spark, data_dir, "haul_trips"))


def _build_dimensions(
    spark: SparkSession, data_dir: str, **builders: Callable[[DataFrame], DataFrame]
) -> list[DataFrame]:
    """Build dimensions concurrently; `builders` maps each source table name to its builder."""
    tasks = [
        partial(builder, read_source(spark, data_dir, name))
        for name, builder in builders.items()
    ]
    return run_concurrently(spark, tasks)


def trips_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest revision of each valid trip ticket and count rejected rows per rule."""
    candidates = trips.trip_candidates(read_source(spark, data_dir, "haul_trips"))
    return validate_and_overwrite(
        _warehouse(spark), tables.TRIPS_CLEAN, candidates, TRIP_RULES
    )


def dim_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the driver dimension with the latest name, license and employment status."""
    drivers = star.dim_driver(read_source(spark, data_dir, "driver_records"))
    return _warehouse(spark).replace(tables.DIM_DRIVER, drivers)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension with customer type, billing terms and contract type."""
    customers = star.dim_customer(read_source(spark, data_dir, "haul_customers"))
    return _warehouse(spark).replace(tables.DIM_CUSTOMER, customers)


def dim_pricing_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pricing model dimension with name and rate unit."""
    models = star.dim_pricing_model(read_source(spark, data_dir, "pricing_models"))
    return _warehouse(spark).replace(tables.DIM_PRICING_MODEL, models)


def dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the job dimension with dense, ordered surrogate keys for jobs and job types."""
    jobs = star.dim_job(read_source(spark, data_dir, "haul_jobs"))
    return _warehouse(spark).replace(tables.DIM_JOB, jobs)


def fact_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revenue, cost and miles per trip, with all dimension keys."""
    sites, drivers, *job_dimensions = _build_dimensions(
        spark,
        data_dir,
        haul_sites=dim_site_conformed,
        driver_records=star.dim_driver,
        **_JOB_DIMENSIONS,
    )
    trucks = read_source(spark, data_dir, "truck_master")
    orders = read_source(spark, data_dir, "haul_jobs")
    fact = star.fact_trip(
        _read_trips(spark, data_dir), trucks, sites, drivers, orders, *job_dimensions
    )
    return _warehouse(spark).replace(tables.FACT_TRIP, fact)


def fact_truck_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revenue, cost, margin, trips and miles per truck and working day."""
    fact = star.fact_truck_day(
        _read_trips(spark, data_dir),
        read_source(spark, data_dir, "truck_master"),
        dim_site_conformed(read_source(spark, data_dir, "haul_sites")),
    )
    return _warehouse(spark).replace(tables.FACT_TRUCK_DAY, fact)


def fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revenue, cost and margin per job."""
    fact = star.fact_job(
        _read_trips(spark, data_dir),
        read_source(spark, data_dir, "haul_jobs"),
        *_build_dimensions(spark, data_dir, **_JOB_DIMENSIONS),
    )
    return _warehouse(spark).replace(tables.FACT_JOB, fact)


def truck_day_incremental_upsert(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = (date(2025, 7, 1), date(2026, 1, 1)),
) -> DataFrame:
    """Upsert daily truck totals incrementally, in ticket batches ordered by `recorded_at`.

    The last batch is then replayed; the upsert is idempotent, so the totals do not change.
    """
    warehouse = Warehouse.scratch(spark, "transport")
    tickets = read_source(spark, data_dir, "haul_trips")
    batches = [
        tickets.where(period_filter)
        for period_filter in build_period_filters("recorded_at", cutoffs)
    ]
    for batch_id, batch in enumerate(batches, start=1):
        trips.load_tickets(warehouse, batch, batch_id)
    return trips.load_tickets(warehouse, batches[-1], len(batches) + 1)


def truck_revenue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each truck's revenue, margin and cost per working day, per load and per mile."""
    return kpis.truck_kpis(_read_trips(spark, data_dir))


def margin_by_pricing_and_job_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report margin by pricing model, by job type, by both and in total."""
    orders = read_source(spark, data_dir, "haul_jobs")
    return kpis.margin_by_pricing_and_job_type(_read_trips(spark, data_dir), orders)


def job_revenue_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare billed and estimated revenue for each completed job."""
    orders = read_source(spark, data_dir, "haul_jobs")
    return kpis.revenue_variance(_read_trips(spark, data_dir), orders)


def trip_billing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips that are unbilled, credited, or booked on a job that cannot be invoiced."""
    orders = read_source(spark, data_dir, "haul_jobs")
    return trips.find_billing_issues(read_source(spark, data_dir, "haul_trips"), orders)


def revenue_per_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per ton of load capacity, by truck type and month."""
    trucks = read_source(spark, data_dir, "truck_master")
    return kpis.revenue_per_capacity(_read_trips(spark, data_dir), trucks)


def truck_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report idle time between loads per truck and working day, to assess dispatch efficiency."""
    return kpis.idle_time(_read_trips(spark, data_dir))


def truck_net_margin_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hauling margin, repair cost and unplanned downtime per truck and month."""
    events = extract_events(spark, data_dir, *downtime.DOWNTIME_INPUTS, "parts_cost")
    downtime_intervals = downtime.build_downtime_intervals(
        downtime.compute_failure_downtime(events.failures, events.repairs),
        read_source(spark, data_dir, "downtime_logs"),
    )
    return kpis.compute_net_margin(
        _read_trips(spark, data_dir), events.repairs, downtime_intervals
    )


def dispatch_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips whose driver or truck was double-booked, or whose truck was out of service."""
    return dispatch.dispatch_conflicts(
        _read_trips(spark, data_dir), read_downtime_intervals(spark, data_dir)
    )


def downtime_lost_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue and margin lost to unplanned downtime per truck and day."""
    return dispatch.estimate_lost_margin(
        _read_trips(spark, data_dir), read_downtime_intervals(spark, data_dir)
    )


def executive_kpi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fleet-wide revenue, margin, productivity and growth per month."""
    return kpis.monthly_summary(_read_trips(spark, data_dir))
