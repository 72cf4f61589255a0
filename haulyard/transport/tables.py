"""Table definitions for the transport domain."""

from __future__ import annotations

from haulyard.sources.json_lines import BATCH_ID
from haulyard.sources.warehouse import Table

TRUCK_DAY_KEY = ("truck_id", "date_key")

BRONZE = Table(
    "transport_events_bronze",
    "bronze",
    "Every delivered trip ticket, typed but not validated",
    partition_by=BATCH_ID,
)

TRIPS_CLEAN = Table(
    "trips_clean", "silver", "The latest revision of each valid trip ticket"
)
TRIP_JOURNAL = Table(
    "trip_journal",
    "silver",
    "The ticket revisions that each load put in force or withdrew",
    lookups=(("trip_id",), TRUCK_DAY_KEY),
)

DIM_DRIVER = Table(
    "dim_driver", "gold", "Truck drivers as their latest staff record has them"
)
DIM_CUSTOMER = Table("dim_customer", "gold", "Customers with their type and terms")
DIM_PRICING_MODEL = Table("dim_pricing_model", "gold", "Tariffs and their rate units")
DIM_JOB = Table("dim_job", "gold", "Hauling orders and their types")

FACT_TRIP = Table(
    "fact_trip",
    "gold",
    "Revenue, cost and miles per trip, with dimension keys",
    sort_by="date_key",
)
FACT_TRUCK_DAY = Table(
    "fact_truck_day",
    "gold",
    "Revenue, cost, trips and miles per truck and day",
    sort_by="date_key",
)
FACT_JOB = Table("fact_job", "gold", "Revenue, cost and margin per job")
TRUCK_DAY_TOTALS = Table(
    "truck_day_totals",
    "gold",
    "The daily truck figures, kept current load by load",
    key=TRUCK_DAY_KEY,
)
