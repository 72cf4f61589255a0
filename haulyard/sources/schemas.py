"""Schema definitions for the raw events and source tables."""

from __future__ import annotations


def _struct_ddl(fields: dict[str, str]) -> str:
    return (
        "struct<"
        + ", ".join(f"{name}: {dtype}" for name, dtype in fields.items())
        + ">"
    )


# Context structs of an event: its producer, truck, location and weather.
EVENT_CONTEXT = {
    "producer": {
        "system": "string",
        "region": "string",
        "site_id": "string",
        "device_id": "string",
    },
    "truck": {
        "truck_id": "string",
        "vin": "string",
        "make": "string",
        "model": "string",
        "year": "int",
        "capacity_tons": "double",
        "home_site_id": "string",
        "status": "string",
        "odometer_miles": "double",
        "engine_hours": "double",
    },
    "location": {
        "site_id": "string",
        "site_name": "string",
        "latitude": "double",
        "longitude": "double",
        "geofence_zone": "string",
        "city": "string",
        "state": "string",
    },
    "weather": {
        "condition": "string",
        "temperature_f": "double",
        "humidity_pct": "double",
        "wind_mph": "double",
        "visibility_miles": "double",
        "severity_level": "string",
    },
}

# Sensor readings that a failure event can include.
SENSORS = (
    "battery_voltage",
    "engine_temp_f",
    "hydraulic_pressure_psi",
    "brake_line_pressure_psi",
    "oil_pressure_psi",
    "tire_pressure_psi",
)

# The 13 top-level fields of a raw maintenance event. Timestamps are ISO 8601 strings.
EVENT_FIELDS = {
    "event_id": "string",
    "event_type": "string",
    "event_version": "string",
    "event_timestamp": "string",
    **{section: _struct_ddl(fields) for section, fields in EVENT_CONTEXT.items()},
    "failure": f"""struct<
        failure_id: string, failure_timestamp: string, failure_type: string,
        failure_code: string, severity: string, symptoms: string,
        diagnostics: struct<
            fault_codes: array<string>,
            sensor_readings: {_struct_ddl(dict.fromkeys(SENSORS, "double"))}>>""",
    "repair": """struct<
        repair_id: string, addresses_failure_id: string, repair_status: string,
        repair_category: string, labor_hours: double,
        repair_start_timestamp: string, repair_end_timestamp: string>""",
    "service": """struct<
        vendor_id: string, vendor_name: string,
        technicians: array<struct<
            technician_id: string, name: string, certification_level: string>>,
        parts_used: array<struct<
            part_id: string, part_name: string, quantity: int, unit_cost: double>>>""",
    "notes": "struct<driver_note: string, dispatcher_note: string, maintenance_note: string>",
    "tags": "array<string>",
}
EVENT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in EVENT_FIELDS.items())

# Tracked attributes of the truck master; a change to any of these creates a new SCD Type 2 version.
TRUCK_ATTRIBUTES = {
    "vin": "string",
    "make": "string",
    "model": "string",
    "model_year": "int",
    "capacity_tons": "double",
    "truck_type": "string",
    "status": "string",
    "home_site_id": "string",
    "in_service_date": "date",
}
_TRUCK_COLUMNS = ", ".join(
    f"{name} {dtype}" for name, dtype in TRUCK_ATTRIBUTES.items()
)

SOURCE_SCHEMAS = {
    "bronze_events": f"""
        {EVENT_SCHEMA},
        _ingestion_timestamp timestamp, _source_file string, _rescued_data string""",
    "event_lines": "source_file string, line_number bigint, landed_at timestamp, line_text string",
    "truck_master": f"""
        truck_sk bigint, truck_id string, {_TRUCK_COLUMNS},
        effective_start_date date, effective_end_date date, is_current boolean""",
    "truck_changes": f"change_id bigint, truck_id string, changed_at timestamp, {_TRUCK_COLUMNS}",
    "downtime_logs": """
        log_id bigint, truck_id string, site_id string, cause string, is_planned boolean,
        started_at timestamp, ended_at timestamp, remark string""",
    "equipment_readings": """
        reading_id bigint, equipment_id string, reading_date date, equipment_age_days int,
        avg_temperature double, vibration_level double, maintenance_count int, will_fail int""",
    "haul_trips": """
        trip_id bigint, revision int, recorded_at timestamp, job_id bigint, truck_id string,
        driver_id bigint, pickup_site_id string, drop_site_id string,
        started_at timestamp, ended_at timestamp, miles double, load_tons double,
        revenue decimal(12,2), fuel_cost decimal(12,2),
        labor_cost decimal(12,2), other_cost decimal(12,2)""",
    "haul_jobs": """
        job_id bigint, customer_id bigint, pricing_model_id bigint, job_type string,
        estimated_revenue decimal(12,2), created_at timestamp, completed_at timestamp""",
    "haul_customers": """
        customer_id bigint, customer_name string, customer_type string,
        billing_terms string, contract_type string""",
    "driver_records": """
        record_id bigint, driver_id bigint, updated_at timestamp,
        driver_name string, license_number string, employment_status string""",
    "haul_sites": """
        site_id string, site_name string, site_type string, city string, state string,
        latitude double, longitude double, region string""",
    "pricing_models": "pricing_model_id bigint, model_name string, rate_unit string",
}
