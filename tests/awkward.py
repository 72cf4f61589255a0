"""Generate small source tables covering edge cases that may occur in real data.

All data is synthetic, including the malformed text. Low cardinality produces many ties, duplicates
and overlaps; any optional field may be null; and the data is skewed, with a third of all rows on
one truck. Timestamps cluster around midnights, month ends and the jobs' cutoff dates.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

TRUCK_IDS = ["POOL"] * 4 + ["T1", "T2", "T3", "t3", "T4 ", "", "Ü5", "😀"]
SITE_IDS = ["S1", "S1", "S2", "s2", "Ｓ3", "𝐒4", "nowhere"]
FAILURE_TYPES = ["TIRE", "TIRE", "TIRE", "BRAKE", "tire", "TIRE ", ""]
SEVERITIES = ["LOW", "MEDIUM", "HIGH", "CRITICAL", "critical"]
BOUNDARY_DATES = [
    "2024-12-31",
    "2025-03-09",
    "2025-06-01",
    "2025-07-01",
    "2025-08-01",
    "2025-12-01",
]
MALFORMED_TIMESTAMPS = [
    "",
    "n/a",
    "10:15",
    "2025-13-01T00:00:00Z",
    "31/02/2025 10:15",
    "epoch",
]
SYMPTOMS = [
    '["a","b"]',
    '["a", "a"]',
    "[]",
    "a",
    '["a",1]',
    '["a",null]',
    '["a"] x',
    '"a"',
    "",
]
RESCUED_DATA_VALUES = [
    '{"a.b":1,"c":{"d":2}}',
    '{"c":null,"c":1}',
    "{}",
    '{"a":',
    "[1]",
    '{"a":1} x',
    "null",
]
MALFORMED_LINES = [
    "",
    " \t",
    "relay down",
    '{"event_id":"cut',
    "[1, 2]",
    "7",
    "null",
    "{}",
    "{} {}",
]


class _RandomDataGenerator(random.Random):
    def maybe(self, value: object, null_probability: float = 0.06) -> object:
        return None if self.random() < null_probability else value

    def one_of(self, values: list) -> object:
        return self.maybe(self.choice(values))

    def instant(self) -> datetime:
        boundary = datetime.fromisoformat(self.choice(BOUNDARY_DATES)).replace(
            tzinfo=timezone.utc
        )
        days = self.choice([-30, -8, -7, -1, 0, 0, 1, 6, 7, 29])
        hours = self.choice([0, 0, 1, 3, 12, 23])
        return boundary + timedelta(
            days, hours=hours, microseconds=self.choice([0, 0, 0, -1, 1])
        )

    def after(self, start: datetime) -> datetime:
        return start + timedelta(
            hours=self.choice([-2, 0, 0.5, 1, 2, 3, 9, 24, 50, 720])
        )

    def iso(self, timestamp: datetime) -> str | None:
        if self.random() < 0.05:
            return self.choice(MALFORMED_TIMESTAMPS)
        offset_iso = timestamp.astimezone(timezone(timedelta(hours=-6))).isoformat()
        naive_iso = timestamp.replace(tzinfo=None).isoformat()
        return self.maybe(self.choice([f"{naive_iso}Z", naive_iso, offset_iso]), 0.03)

    def money(self) -> Decimal | None:
        return self.one_of(
            [Decimal(text) for text in ("0", "-5.25", "10.01", "9999999999.99")]
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def _generate_failure(rng: _RandomDataGenerator, event_time: datetime) -> dict:
    sensors = {
        "battery_voltage": rng.one_of([11.5, 13.0]),
        "engine_temp_f": rng.maybe(200.0),
    }
    codes = [rng.one_of(["C1", "C2", "a"]) for _ in range(rng.randrange(4))]
    return {
        "failure_id": rng.maybe(f"F{rng.randrange(160)}"),
        "failure_timestamp": rng.iso(event_time),
        "failure_type": rng.one_of(FAILURE_TYPES),
        "failure_code": rng.one_of(["C1", "C2"]),
        "severity": rng.one_of(SEVERITIES),
        "symptoms": rng.one_of(SYMPTOMS),
        "diagnostics": rng.maybe(
            {"fault_codes": rng.maybe(codes), "sensor_readings": sensors}
        ),
    }


def _generate_repair(rng: _RandomDataGenerator, event_time: datetime) -> dict:
    return {
        "repair_id": rng.maybe(f"R{rng.randrange(400)}"),
        "addresses_failure_id": rng.maybe(f"F{rng.randrange(170)}"),
        "repair_status": rng.one_of(["COMPLETED", "CANCELLED"]),
        "repair_category": rng.one_of(["TIRE_REPAIR", "BRAKE_REPAIR"]),
        "labor_hours": rng.one_of([0.0, 1.5, -1.0]),
        "repair_start_timestamp": rng.iso(event_time),
        "repair_end_timestamp": rng.iso(rng.after(event_time.replace(microsecond=0))),
    }


def _generate_service(rng: _RandomDataGenerator) -> dict:
    def generate_part() -> dict:
        return {
            "part_id": rng.one_of(["P1", "P2", "p2"]),
            "quantity": rng.one_of([0, 1, 3, -1]),
            "unit_cost": rng.one_of([0.0, 2.5, 100.0, 4000.0]),
        }

    return {
        "vendor_id": rng.one_of(["V1", "V1", "v1", f"V{rng.randrange(40)}"]),
        "vendor_name": rng.one_of(["Old Name", "New Name"]),
        "technicians": rng.one_of([[], [{"technician_id": "M1"}, None]]),
        "parts_used": rng.maybe(
            [rng.maybe(generate_part()) for _ in range(rng.randrange(4))]
        ),
    }


def _generate_event(rng: _RandomDataGenerator) -> dict:
    event_type = rng.one_of(["FAILURE", "REPAIR"] * 8 + ["failure", "INSPECTION"])
    event_time = rng.instant()
    truck = {
        "truck_id": rng.maybe(rng.choice(TRUCK_IDS), 0.03),
        "make": rng.one_of(["A", "a"]),
        "model": rng.one_of(["X", "Y"]),
        "home_site_id": rng.one_of(SITE_IDS),
    }
    location = {
        "site_id": rng.one_of(SITE_IDS),
        "site_name": rng.one_of(["Pit", "Yard"]),
    }
    weather = {
        "condition": rng.one_of(["CLEAR", "FOG", "fog"]),
        "temperature_f": rng.one_of([-10.0, -3.0, 0.0, 9.99, 10.0]),
    }
    return {
        "event_id": rng.maybe(f"E{rng.randrange(700)}"),
        "event_type": event_type,
        "event_version": rng.one_of(["1.0", "1.1"]),
        "event_timestamp": rng.iso(event_time),
        "truck": rng.maybe(truck, 0.03),
        "location": rng.maybe(location),
        "weather": rng.maybe(weather),
        "failure": rng.maybe(
            _generate_failure(rng, event_time), 0.9 if event_type == "REPAIR" else 0.04
        ),
        "repair": rng.maybe(
            _generate_repair(rng, event_time), 0.04 if event_type == "REPAIR" else 0.9
        ),
        "service": rng.maybe(_generate_service(rng)),
        "notes": rng.maybe(
            {"maintenance_note": rng.one_of(["", 'Said "no leak"\r\n\\ ✓ '])}
        ),
        "tags": rng.one_of([[], ["a", None]]),
    }


def _generate_bronze_events(rng: _RandomDataGenerator) -> list[dict]:
    rows = [
        {
            **_generate_event(rng),
            "_ingestion_timestamp": datetime.fromisoformat(
                rng.choice(BOUNDARY_DATES) + "T00:00Z"
            ),
            "_source_file": f"events-{file_number}.json",
            "_rescued_data": rng.maybe(rng.choice(RESCUED_DATA_VALUES), 0.8),
        }
        for file_number in range(900)
    ]
    return rng.with_copies(rows)


def _generate_event_lines(rng: _RandomDataGenerator) -> list[dict]:
    arrival_dates = {
        "a b.json": "02-14",
        "_c+%41=é.json": "02-15",
        ".d.gz": "03-01",
        "e[1]*": "01-02",
    }
    rows = []
    for file_name, month_day in arrival_dates.items():
        events = {
            event["event_id"]: event
            for event in (_generate_event(rng) for _ in range(60))
        }
        lines = [*MALFORMED_LINES]
        for event in events.values():
            schema_drift = rng.choice(
                [{}, {}, {"relay": {"hops": [{"n": 1}, 2]}}, {"weather": "n/a"}]
            )
            fields = list((event | schema_drift).items())
            lines.append(json.dumps(dict(rng.sample(fields, len(fields)))))
        landed_at = datetime.fromisoformat(f"2026-{month_day}T00:00Z")
        rows += [
            {
                "source_file": file_name,
                "line_number": line_number,
                "landed_at": landed_at,
                "line_text": line,
            }
            for line_number, line in enumerate(rng.with_copies(lines), start=1)
        ]
    return rows


def _generate_truck_attributes(rng: _RandomDataGenerator) -> dict:
    return {
        "truck_id": rng.choice([*TRUCK_IDS[:-1], "unused"]),
        "capacity_tons": rng.one_of([20.0] * 6 + [0.0, 25.5]),
        "truck_type": rng.maybe("END_DUMP"),
        "in_service_date": rng.one_of([date(2020, 2, 29)] * 8 + [date(2025, 7, 1)]),
    }


def _generate_truck_master(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for truck_sk in rng.sample(range(-5, 500), 130):
        start = rng.instant().date() - timedelta(rng.choice([0, 0, 200]))
        end = rng.maybe(start + timedelta(rng.choice([-1, 0, 1, 7, 8, 30, 61])))
        effective_dates = {
            "effective_start_date": min(start, date(2025, 7, 1)),
            "effective_end_date": end,
        }
        rows.append(
            {
                **_generate_truck_attributes(rng),
                **effective_dates,
                "truck_sk": truck_sk,
                "is_current": truck_sk % 7 == 0,
            }
        )
    return rows


def _generate_truck_changes(rng: _RandomDataGenerator) -> list[dict]:
    rows = [
        _generate_truck_attributes(rng) | {"change_id": n, "changed_at": rng.instant()}
        for n in range(300)
    ]
    new_truck_rows = [
        {**row, "change_id": -1 - row["change_id"], "truck_id": "new"}
        for row in rows[:9]
    ]
    return rng.with_copies(rows + new_truck_rows)


def _generate_downtime_log(rng: _RandomDataGenerator, log_id: int) -> dict:
    start = rng.instant()
    return {
        "log_id": log_id,
        "truck_id": rng.one_of(TRUCK_IDS),
        "site_id": rng.one_of(SITE_IDS),
        "cause": rng.one_of(["SERVICE", "service", "TIRE"]),
        "is_planned": rng.one_of([True, False]),
        "started_at": rng.maybe(start),
        "ended_at": rng.maybe(rng.after(start)),
    }


def _generate_reading(rng: _RandomDataGenerator, reading_id: int) -> dict:
    vibration = rng.randrange(10)
    return {
        "reading_id": reading_id,
        "equipment_id": rng.choice([*TRUCK_IDS, "unknown"]),
        "reading_date": rng.instant().date(),
        "equipment_age_days": rng.one_of([0, 400, 3000]),
        "avg_temperature": rng.one_of([-40.0, 70.0, 95.5]),
        "vibration_level": rng.maybe(float(vibration)),
        "maintenance_count": rng.maybe(rng.randrange(4)),
        "will_fail": rng.one_of([int(vibration + rng.gauss(0, 1.5) > 6)] * 20 + [2]),
    }


def _generate_haul_trips(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for trip_id, revision in sorted(
        {(rng.randrange(500), rng.randrange(3)) for _ in range(800)}
    ):
        start = rng.instant()
        rows.append(
            {
                "trip_id": trip_id,
                "revision": revision,
                "recorded_at": rng.instant() + timedelta(rng.choice([0, 184])),
                "job_id": rng.one_of([1, rng.randrange(45)]),
                "truck_id": rng.one_of(TRUCK_IDS),
                "driver_id": rng.maybe(rng.randrange(14)),
                "pickup_site_id": rng.one_of(SITE_IDS),
                "drop_site_id": rng.one_of(SITE_IDS),
                "started_at": rng.maybe(start),
                "ended_at": rng.maybe(rng.after(start)),
                "miles": rng.one_of([-3.0, 0.0, 12.5]),
                "load_tons": rng.one_of([0.0, 18.0]),
                **{
                    column: rng.money()
                    for column in ("revenue", "fuel_cost", "labor_cost", "other_cost")
                },
            }
        )
    return rng.with_copies(rows)


def _generate_haul_job(rng: _RandomDataGenerator, job_id: int) -> dict:
    return {
        "job_id": job_id,
        "customer_id": rng.maybe(rng.randrange(8)),
        "pricing_model_id": rng.maybe(rng.randrange(4), 0.2),
        "job_type": rng.maybe(rng.choice(["SAND", "sand", "Ｒock", "𝐑ock"]), 0.2),
        "estimated_revenue": rng.money(),
        "created_at": rng.instant(),
        "completed_at": rng.maybe(rng.instant(), 0.2),
    }


def _generate_staff_record(rng: _RandomDataGenerator, record_id: int) -> dict:
    return {
        "record_id": record_id,
        "driver_id": rng.randrange(-2, 12),
        "updated_at": rng.maybe(
            rng.instant().replace(day=1, hour=0, microsecond=0), 0.3
        ),
        "driver_name": rng.one_of(["Name A", "Name B"]),
        "employment_status": rng.one_of(["ACTIVE", "LEFT"]),
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    return {
        "bronze_events": _generate_bronze_events(rng),
        "event_lines": _generate_event_lines(rng),
        "truck_master": _generate_truck_master(rng),
        "truck_changes": _generate_truck_changes(rng),
        "downtime_logs": [
            _generate_downtime_log(rng, log_id) for log_id in range(-3, 200)
        ],
        "equipment_readings": [
            _generate_reading(rng, reading_id) for reading_id in range(500)
        ],
        "haul_trips": _generate_haul_trips(rng),
        "haul_jobs": [
            _generate_haul_job(rng, job_id) for job_id in rng.sample(range(-5, 50), 45)
        ],
        "haul_customers": [
            {"customer_id": n, "customer_name": "Same"} for n in (5, 2, 9, 1, -1)
        ],
        "driver_records": [
            _generate_staff_record(rng, record_id) for record_id in range(50)
        ],
        "haul_sites": [{"site_id": site} for site in dict.fromkeys(SITE_IDS[:-1])],
        "pricing_models": [{"pricing_model_id": n} for n in (7, 2, 1)],
    }
