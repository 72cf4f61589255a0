"""Ingest trip tickets, deduplicate them to the latest revision, and aggregate daily totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lit

from haulyard.functions.numbers import MONEY_TYPE, money, or_zero
from haulyard.functions.times import utc_date
from haulyard.operators.expectations import explode_problems
from haulyard.operators.ranking import first_per_key
from haulyard.rules import TRIP_RULES
from haulyard.sources.journal import apply_versions
from haulyard.sources.json_lines import ingest_json_lines
from haulyard.sources.schemas import SOURCE_SCHEMAS
from haulyard.sources.upsert import BatchWriter
from haulyard.sources.warehouse import Warehouse
from haulyard.transport.tables import (
    BRONZE,
    TRIP_JOURNAL,
    TRUCK_DAY_KEY,
    TRUCK_DAY_TOTALS,
)

_TRIP_MEASURES = ("trip_revenue", "trip_cost", "trip_miles")


def ingest_tickets(
    warehouse: Warehouse, run_number: int | None = None, every: str | None = None
) -> DataFrame:
    """Append ticket files that arrived since the last run to the bronze table and return it."""
    return ingest_json_lines(
        warehouse, BRONZE, SOURCE_SCHEMAS["haul_trips"], run_number, every
    )


def get_latest_revisions(tickets: DataFrame) -> DataFrame:
    """Return the latest revision of each ticket, valid or not. Null amounts default to 0."""
    total_cost = or_zero("fuel_cost") + or_zero("labor_cost") + or_zero("other_cost")
    normalized_df = tickets.select(
        "trip_id",
        "revision",
        utc_date("started_at").alias("trip_date"),
        "job_id",
        "truck_id",
        "driver_id",
        "pickup_site_id",
        "drop_site_id",
        "started_at",
        "ended_at",
        "load_tons",
        greatest("miles", lit(0.0)).alias("trip_miles"),
        money("revenue").alias("trip_revenue"),
        money("fuel_cost").alias("fuel_cost"),
        total_cost.cast(MONEY_TYPE).alias("trip_cost"),
    )
    return first_per_key(normalized_df, ["trip_id"], [desc("revision")])


def trip_candidates(tickets: DataFrame) -> DataFrame:
    """Return the deduplicated trips before data quality rules are applied."""
    return get_latest_revisions(tickets).drop("revision")


def clean_trips(tickets: DataFrame) -> DataFrame:
    """Return one row per trip, dropping the trip entirely if its latest revision is invalid."""
    return TRIP_RULES.enforce(trip_candidates(tickets))


def find_billing_issues(tickets: DataFrame, haul_jobs: DataFrame) -> DataFrame:
    """Return one row per valid trip and potential billing issue."""
    jobs_df = haul_jobs.select(
        "job_id", "pricing_model_id", "created_at", "completed_at"
    )
    trips_df = TRIP_RULES.enforce(
        first_per_key(tickets, ["trip_id"], [desc("revision")])
    )
    issue_col = explode_problems(
        not_billed=or_zero("revenue") == 0,
        negative_revenue=col("revenue") < 0,
        unknown_job=col("created_at").isNull(),
        no_tariff=col("created_at").isNotNull() & col("pricing_model_id").isNull(),
        after_job_completed=col("started_at") > col("completed_at"),
    )
    return trips_df.join(jobs_df, "job_id", "left").select(
        "trip_id", issue_col, "job_id", "truck_id", "started_at", "revenue"
    )


def build_financial_aggregates(
    revenue_col: str = "trip_revenue", cost_col: str = "trip_cost"
) -> list[Column]:
    """Build exact aggregate expressions for `revenue`, `cost` and `margin`."""
    return [
        money(F.sum(revenue_col)).alias("revenue"),
        money(F.sum(cost_col)).alias("cost"),
        money(F.sum(revenue_col) - F.sum(cost_col)).alias("margin"),
    ]


def load_tickets(warehouse: Warehouse, tickets: DataFrame, batch_id: int) -> DataFrame:
    """Incrementally update the stored daily totals from a batch of tickets and return them.

    Only affected (truck, day) groups are recomputed, and groups with no remaining trips are
    deleted. Batches may arrive out of order: stale or duplicate tickets have no effect.
    """
    updates_df = get_latest_revisions(tickets).withColumnRenamed(
        "trip_date", "date_key"
    )
    affected_days_df, trips_df = apply_versions(
        BatchWriter(warehouse, TRIP_JOURNAL, batch_id),
        updates_df.select("trip_id", "revision", *TRUCK_DAY_KEY, *_TRIP_MEASURES),
        key="trip_id",
        version="revision",
        group=TRUCK_DAY_KEY,
    )
    totals_df = trips_df.groupBy(*TRUCK_DAY_KEY).agg(
        *build_financial_aggregates(),
        count("*").alias("trip_count"),
        F.sum("trip_miles").alias("miles_driven"),
    )
    totals_writer = BatchWriter(warehouse, TRUCK_DAY_TOTALS, batch_id)
    totals_writer.write(totals_df, affected_days_df)
    return totals_writer.current()
