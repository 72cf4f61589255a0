"""Test jobs on small inputs against hand-computed results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from haulyard.jobs import JOBS
from tests.support import (
    assert_rows_equal,
    make_bronze_event,
    make_failure_event,
    make_repair_event,
    parse_utc,
    write_sources,
)

JAN_1, MARCH_1, MARCH_2, MARCH_5 = (
    date(2025, *day) for day in ((1, 1), (3, 1), (3, 2), (3, 5))
)


def make_trip(trip_id, start, end, revenue, truck="T1", revision=1):
    timestamps = {
        "started_at": parse_utc(f"2025-{start}"),
        "ended_at": parse_utc(f"2025-{end}"),
    }
    amounts = {
        "revenue": Decimal(revenue),
        "fuel_cost": Decimal(20),
        "labor_cost": Decimal(10),
    }
    ids = {"trip_id": trip_id, "revision": revision, "truck_id": truck, "driver_id": 7}
    return {
        **ids,
        **timestamps,
        **amounts,
        "miles": 10.0,
        "recorded_at": timestamps["ended_at"],
    }


def stop(log_id, start, end, is_planned):
    timestamps = {
        "started_at": parse_utc(f"2025-{start}"),
        "ended_at": parse_utc(f"2025-{end}"),
    }
    return {
        "log_id": log_id,
        "truck_id": "T1",
        "cause": "OTHER",
        "is_planned": is_planned,
        **timestamps,
    }


def make_truck_change(change_id, changed_at, status):
    return {
        "change_id": change_id,
        "truck_id": "T1",
        "changed_at": parse_utc(changed_at),
        "status": status,
    }


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a job by name on the test data.

    Truck T1 has unplanned downtime from 1 March 18:00 to 2 March 08:00, and overlapping planned
    downtime until 10:00.
    """
    repair_event = make_repair_event("r", "f1", "2025-03-02T06:00:00")
    repair_event["repair"] |= {
        "repair_start_timestamp": "2025-03-02T02:00:00",
        "labor_hours": 1.5,
    }
    repair_event["service"] = {
        "vendor_id": "V1",
        "parts_used": [{"quantity": 2, "unit_cost": 40.0}],
        "technicians": [{"technician_id": "M1"}, None],
    }
    repair_event["_rescued_data"] = (
        '{"service.technicians.role":["Lead","x"],"truck.fuel_level_pct":"9"}'
    )
    data_dir = write_sources(
        tmp_path_factory.mktemp("by_hand"),
        bronze_events=[
            make_failure_event("a", "f1", "2025-03-01T18:00:00"),
            make_failure_event("b", "f1", "2025-03-01T19:00:00"),
            make_failure_event("c", "f2", "2025-03-05T18:00:00"),
            make_failure_event("d", "f3", "soon", event_timestamp="2025-03-06"),
            make_bronze_event(
                "i", _rescued_data='{"truck.fuel_level_pct":55.5,"b":1,"a":null}'
            ),
            repair_event,
        ],
        downtime_logs=[
            stop(1, "03-02T04:00", "03-02T08:00", False),
            stop(2, "03-02T07:00", "03-02T10:00", True),
        ],
        haul_trips=[
            make_trip(1, "02-20T08:00", "02-20T10:00", 999),
            make_trip(1, "02-20T08:00", "02-20T10:00", 600, revision=2),
            make_trip(2, "02-20T09:00", "02-20T11:00", 270),
            make_trip(3, "02-20T10:00", "02-20T12:00", 50, truck="T2"),
            make_trip(4, "03-01T17:00", "03-01T19:30", 130),
            make_trip(5, "03-02T10:00", "03-02T11:00", 200),
        ],
        truck_master=[
            {"truck_sk": 5, "truck_id": "T1", "status": "ACTIVE", "is_current": True}
            | {"effective_start_date": JAN_1}
        ],
        truck_changes=[
            make_truck_change(1, "2024-12-01", "SOLD"),
            make_truck_change(2, "2025-03-01T08:00", "SOLD"),
            make_truck_change(3, "2025-03-01T09:00", "IDLE"),
            make_truck_change(4, "2025-03-02", "IDLE"),
            make_truck_change(5, "2025-03-05", "ACTIVE"),
        ],
    )
    return lambda name, **options: JOBS[name](spark, data_dir, **options)


def test_overlapping_downtime_merges_into_one_outage(run):
    assert_rows_equal(
        run("unplanned_downtime_by_truck"), [("T1", 4, 1, 16.0, 16.0, 14.0, 87.5)]
    )


def test_downtime_is_split_at_midnight_and_counted_once_per_cause(run):
    hour_columns = ("unplanned_downtime_hours", "total_downtime_hours")
    assert_rows_equal(
        run("fact_truck_downtime").select(
            "date_key", "cause", "truck_sk", *hour_columns
        ),
        [(MARCH_1, "TIRE", 5, 6.0, 6.0), (MARCH_2, "TIRE", 5, 6.0, 6.0)]
        + [(MARCH_2, "OTHER", 5, 4.0, 6.0)],
    )


def test_scd2_merge_keeps_latest_change_per_day_and_skips_no_ops(run):
    columns = (
        "truck_sk",
        "status",
        "effective_start_date",
        "effective_end_date",
        "is_current",
    )
    assert_rows_equal(
        run("truck_history_merge").select(*columns),
        [
            (5, "ACTIVE", JAN_1, MARCH_1, False),
            (6, "IDLE", MARCH_1, MARCH_5, False),
            (7, "ACTIVE", MARCH_5, None, True),
        ],
    )


def test_revenue_kpis_use_latest_revisions_and_ratios_of_sums(run):
    columns = (
        "trip_count",
        "active_days",
        "revenue",
        "margin",
        "revenue_per_day",
        "margin_pct",
    )
    assert_rows_equal(
        run("truck_revenue_kpis")
        .where("truck_id = 'T1'")
        .select(*columns, "cost_per_mile"),
        [(4, 3, Decimal("1200.00"), Decimal("1080.00"), 400.0, 90.0, 3.0)],
    )


def test_one_fact_row_per_failure_with_time_since_previous_failure(run):
    assert_rows_equal(
        run("fact_failure_reliability"),
        [
            ("f1", MARCH_1, 5, 1, 1, None, False),
            ("f2", MARCH_5, 5, 1, 1, 96.0, True),
            ("f3", None, None, 1, 1, None, False),
        ],
    )


def test_repair_cost_sums_parts_and_labor(run):
    expected = [("r-r", MARCH_2, 5, 1, 1, 1, 4.0, 1.5, 80.0, 90.0, 170.0)]
    assert_rows_equal(run("fact_repair_total_cost", hourly_rate=60.0), expected)


def test_overlapping_trips_conflict_but_adjacent_trips_do_not(run):
    conflicts_df = run("dispatch_conflicts").drop("truck_id", "driver_id", "trip_date")
    assert_rows_equal(
        conflicts_df, [(1, 1, 1, 0.0), (2, 2, 1, 0.0), (3, 1, 0, 0.0), (4, 0, 0, 1.5)]
    )


def test_lost_margin_uses_downtime_free_days_as_baseline(run):
    baseline_totals = Decimal("870.00"), Decimal("810.00")
    assert_rows_equal(
        run("downtime_lost_margin").drop("truck_id"),
        [
            (MARCH_1, 6.0, 30, *baseline_totals, 7.25, 6.75),
            (MARCH_2, 8.0, 29, *baseline_totals, 10.0, 270 / 29),
        ],
    )


def test_backfills_only_well_formed_rescued_fields(run):
    backfilled_df = run("rescued_field_backfill").where("event_id IN ('a', 'i', 'r')")
    assert_rows_equal(
        backfilled_df.select(
            "event_id", "truck_fuel_level_pct", "technicians.role", "remaining_paths"
        ),
        [
            ("a", None, None, []),
            ("i", 55.5, None, ["a", "b"]),
            ("r", None, ["Lead", None], ["truck.fuel_level_pct"]),
        ],
    )
