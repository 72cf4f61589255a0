"""Output and state table definitions for the streaming jobs."""

from __future__ import annotations

from haulyard.sources.warehouse import Table

BURST_KEY = ("truck_id", "failure_type")
SITE_HOUR_KEY = ("site_id", "window_start")

_EVENT, _FAILURE = ("event_id",), ("failure_id",)

LIVE_EVENTS = Table(
    "maintenance_events_live",
    "silver",
    "The latest valid delivery of each event, batch by batch",
    key=_EVENT,
)
LIVE_RANKS = Table(
    "maintenance_events_live_ranks",
    "silver",
    "The ranks of the streamed deliveries, valid or not",
    lookups=(_EVENT,),
)
LINK_JOURNAL = Table(
    "failure_link_journal",
    "silver",
    "Which failure each event reports or repairs, and did before",
    lookups=(_EVENT, _FAILURE),
)
COUNTED_EVENTS = Table(
    "counted_failure_events",
    "silver",
    "Each failure event with the sites and hours in which it has been counted",
    lookups=(_EVENT,),
)
FAILURE_AND_REPAIR_TIMES = Table(
    "failure_and_repair_times",
    "silver",
    "Each distinct failure time and repair end delivered",
    lookups=(_FAILURE,),
)
FAILURE_SIGHTINGS = Table(
    "failure_sightings",
    "silver",
    "Each distinct truck, type, id and time of a delivered failure",
    lookups=(_FAILURE, BURST_KEY),
)
FAILURE_RUNS = Table(
    "failure_runs",
    "silver",
    "Runs of like failures of one truck, also those of a single failure",
    key=BURST_KEY,
    lookups=(BURST_KEY,),
)

LIVE_OPEN_FAILURES = Table(
    "open_failures_live", "gold", "Failures that no repair addresses yet", key=_FAILURE
)
SITE_FAILURE_HOURS = Table(
    "site_failure_hours",
    "gold",
    "Failure events per site and hour",
    key=SITE_HOUR_KEY,
    lookups=(SITE_HOUR_KEY,),
)
DOWNTIME_PAIRS = Table(
    "failure_repair_pairs", "gold", "Failures paired with their repairs"
)
FAILURE_BURSTS = Table(
    "failure_bursts", "gold", "Runs of like failures of one truck", key=BURST_KEY
)
