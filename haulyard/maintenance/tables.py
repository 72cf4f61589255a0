"""Warehouse table definitions for the maintenance domain."""

from __future__ import annotations

from haulyard.sources.json_lines import BATCH_ID
from haulyard.sources.warehouse import Table

BRONZE = Table(
    "maintenance_events_bronze",
    "bronze",
    "Every delivered line of the raw maintenance events, typed but not validated",
    partition_by=BATCH_ID,
)


def _event_table(name: str, comment: str) -> Table:
    return Table(name, "silver", comment, key=("event_id",), sort_by="event_timestamp")


def _fact_table(name: str, comment: str, *key: str) -> Table:
    return Table(name, "gold", comment, key=key, sort_by="date_key")


CLEAN_EVENTS = _event_table(
    "maintenance_events_clean", "The latest valid delivery of each event, flattened"
)
WIDENED_EVENTS = _event_table(
    "maintenance_events_widened",
    "The clean events with the fields adopted from their rescued data",
)
FAILURE_EVENTS = _event_table(
    "failure_events", "Failures with their diagnostics and context"
)
REPAIR_EVENTS = _event_table(
    "repair_events", "Repairs with their failure, vendor and parts"
)
DELIVERY_RANKS = Table(
    "maintenance_delivery_ranks",
    "silver",
    "The ranks of the deliveries behind the clean events, valid or not",
    lookups=(("event_id",),),
)
QUARANTINE = Table(
    "maintenance_events_quarantine",
    "silver",
    "Events rejected by a drop rule, with the reasons",
)
EXPECTATION_REPORT = Table(
    "expectation_report",
    "silver",
    "Outcomes of the silver rules over the whole bronze table",
)

DIM_DATE = Table(
    "dim_date", "gold", "Days on which a failure occurred or a repair began"
)
DIM_SITE = Table("dim_site", "gold", "Sites as their latest failure describes them")
DIM_FAILURE_TYPE = Table("dim_failure_type", "gold", "The failure types seen so far")
DIM_VENDOR = Table("dim_vendor", "gold", "Repair vendors under their latest name")
DIM_WEATHER_CONDITION = Table(
    "dim_weather_condition", "gold", "The weather seen at failures"
)
DIM_DOWNTIME_CAUSE = Table(
    "dim_downtime_cause", "gold", "Causes of breakdowns and logged stops"
)
DIM_VENDOR_STABLE = Table(
    "dim_vendor_stable", "gold", "Repair vendors whose keys never change"
)

FACT_FAILURE_EVENT = _fact_table(
    "fact_failure_event", "Failures with their dimension keys", "failure_event_id"
)
FACT_REPAIR_EVENT = _fact_table(
    "fact_repair_event", "Repairs that used parts, with their cost", "repair_event_id"
)
FACT_FAILURE_RELIABILITY = _fact_table(
    "fact_failure_reliability",
    "Each failure once, with the time since the truck's last one",
)
FACT_REPAIR_TOTAL_COST = _fact_table(
    "fact_repair_total_cost", "Each repair once, with the cost of its parts and labor"
)
FACT_TRUCK_DOWNTIME = _fact_table(
    "fact_truck_downtime", "Hours out of service per truck, day, site and cause"
)
FAILURE_DOWNTIME = Table(
    "failure_downtime", "gold", "Waiting, repair and total hours per failure"
)
CURRENT_OPEN_FAILURES = Table(
    "current_open_failures",
    "gold",
    "Failures that no repair addresses",
    key=("failure_id",),
)

DOWNTIME_BY_TRUCK = Table(
    "unplanned_downtime_by_truck", "gold", "Outages and unplanned hours of each truck"
)
MTBF_BY_TRUCK = Table(
    "mtbf_by_truck", "gold", "Mean time between failures of each truck"
)
MTTR_BY_FAILURE_TYPE = Table(
    "mttr_by_failure_type", "gold", "Mean time to repair per month and failure type"
)
REPEAT_FAILURE_RATE = Table(
    "repeat_failure_rate",
    "gold",
    "The share of repeated failures per month and failure type",
)
