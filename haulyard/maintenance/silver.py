"""From bronze deliveries to one clean row per event, and on to failures and repairs.

An event may be delivered many times, as a resend or a correction. The latest delivery is chosen
first and judged afterwards: if a correction is invalid, the event is gone and no older version
takes its place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, struct

from haulyard.functions.times import parse_iso_timestamp
from haulyard.operators.ranking import first_per_key
from haulyard.rules import FAILURE_RULES, REPAIR_RULES
from haulyard.sources.schemas import EVENT_CONTEXT, SENSORS

IS_FAILURE = "event_type = 'FAILURE'"
IS_REPAIR = "event_type = 'REPAIR'"

# Flat name and nested path of each context field: truck_vin is truck.vin, and so on.
_CONTEXT = {
    f"{section}_{field.removeprefix(section + '_')}": f"{section}.{field}"
    for section, fields in EVENT_CONTEXT.items()
    for field in fields
}

# The nested paths that the failure and repair tables lift into columns of the same name.
_FAILURE_PATHS = (
    "failure.failure_id",
    "failure.failure_timestamp",
    "failure.failure_type",
    "failure.failure_code",
    "failure.severity",
    "failure.symptoms",
    "failure.diagnostics.fault_codes",
    *(f"failure.diagnostics.sensor_readings.{sensor}" for sensor in SENSORS),
)
_REPAIR_PATHS = (
    "repair.repair_id",
    "repair.addresses_failure_id",
    "repair.repair_status",
    "repair.repair_category",
    "repair.labor_hours",
    "repair.repair_start_timestamp",
    "repair.repair_end_timestamp",
    "service.vendor_id",
    "service.vendor_name",
    "service.technicians",
    "service.parts_used",
)

# The values whose presence makes one delivery more complete than another, weightiest first. Those
# that the drop rules ask for come first, so a valid delivery beats an invalid twin.
_REQUIRED_FIELDS = (
    "event_type",
    "truck.truck_id",
    """CASE event_type WHEN 'FAILURE' THEN failure.failure_id
                       WHEN 'REPAIR' THEN repair.repair_id ELSE event_type END""",
    "location.site_id",
    "weather.condition",
    "service.vendor_id",
)

# What decides between two deliveries of one event, in this order; the greater value wins.
DEDUP_ORDER_COLUMNS = (
    "_ingestion_timestamp",
    "event_timestamp",
    "_source_file",
    "_completeness",
)


def _leaf_name(path: str) -> str:
    return path.rpartition(".")[2]


def _context_columns(*sections: str) -> list[str]:
    return [
        name for name, path in _CONTEXT.items() if path.partition(".")[0] in sections
    ]


_INGESTION_COLUMNS = ("_ingestion_timestamp", "_source_file")

CLEAN_COLUMNS = (
    *("event_id", "event_type", "event_version", "event_timestamp"),
    *_CONTEXT,
    *("failure", "repair", "service", "notes", "tags"),
    *_INGESTION_COLUMNS,
    "_rescued_data",
)
FAILURE_COLUMNS = (
    *("event_id", "event_timestamp"),
    *_context_columns("truck", "location"),
    *map(_leaf_name, _FAILURE_PATHS),
    *_context_columns("weather"),
    *_INGESTION_COLUMNS,
)
REPAIR_COLUMNS = (
    *("event_id", "event_timestamp"),
    *(
        "truck_id",
        "truck_vin",
        "truck_make",
        "truck_model",
        "truck_year",
        "truck_status",
    ),
    *("location_site_id", "location_site_name", "location_city", "location_state"),
    *map(_leaf_name, _REPAIR_PATHS),
    *_INGESTION_COLUMNS,
)

# The content of a delivery in groups, from what nearly every job reads to what hardly any does.
# Ties are settled group by group, so a job can stop after the last group that it reads: whatever
# is still tied then looks the same to it.
_LINK_FIELDS = (
    *(
        "event_type",
        "truck_id",
        "location_site_id",
        "weather_condition",
        "failure",
        "repair",
    ),
    *("failure.failure_id", "failure.failure_timestamp", "failure.failure_type"),
    *("failure.severity", "repair.repair_id", "repair.addresses_failure_id"),
    *(
        "repair.repair_start_timestamp",
        "repair.repair_end_timestamp",
        "service.vendor_id",
    ),
)
_FINGERPRINT_GROUPS = (
    _LINK_FIELDS,
    [name for name in _context_columns("location") if name not in _LINK_FIELDS],
    [
        path
        for path in _REPAIR_PATHS
        if path not in (*_LINK_FIELDS, "service.technicians")
    ],
    [
        n
        for n in (*_context_columns("truck", "weather"), "service.technicians")
        if n not in _LINK_FIELDS
    ],
    [path for path in _FAILURE_PATHS if path not in _LINK_FIELDS],
    (
        *_context_columns("producer"),
        *("event_version", "notes", "tags", "service", "_rescued_data"),
        *("notes.driver_note", "notes.dispatcher_note", "notes.maintenance_note"),
        *("failure.diagnostics", "failure.diagnostics.sensor_readings"),
    ),
)
# A struct counts only by being there, as its fields are listed. A list is compared as text, since
# a hash skips nulls and would not tell where they stand.
_STRUCT_COLUMNS = (
    "failure",
    "repair",
    "service",
    "notes",
    "diagnostics",
    "sensor_readings",
)
_COMPARISON_TEMPLATES = {
    **dict.fromkeys(_STRUCT_COLUMNS, "IF({} IS NULL, NULL, true)"),
    **dict.fromkeys(("fault_codes", "technicians", "parts_used", "tags"), "string({})"),
}
_GROUP_INDEX_BY_COLUMN = {
    **{
        _leaf_name(p): n
        for n, group in enumerate(_FINGERPRINT_GROUPS)
        for p in group
        if _leaf_name(p) not in _STRUCT_COLUMNS
    },
    **dict.fromkeys(("event_id", *DEDUP_ORDER_COLUMNS, "duration_hours"), 0),
    "parts_cost": 2,
}


def _fingerprint_sql(group: Sequence[str]) -> str:
    """SQL for a hash of some fields below one bit for each that is filled, so fuller is greater."""
    paths = [_CONTEXT.get(name, name) for name in group]
    flags = (
        f"IF({path} IS NULL, 0L, {1 << (62 - bit)})" for bit, path in enumerate(paths)
    )
    values = ", ".join(
        _COMPARISON_TEMPLATES.get(_leaf_name(path), "{}").format(path) for path in paths
    )
    return f"{' | '.join(flags)} | shiftrightunsigned(xxhash64({values}), {len(paths) + 1})"


def flatten_events(bronze: DataFrame, *further: str) -> DataFrame:
    """Add the context, the details and `further` expressions as columns, and parse the times."""
    context = (f"{path} AS {name}" for name, path in _CONTEXT.items())
    flat = with_detail_columns(bronze.selectExpr("*", *context), *further)
    return flat.withColumn("event_timestamp", parse_iso_timestamp("event_timestamp"))


def prepare_for_dedup(
    bronze: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """`flatten_events` with what it takes to order all deliveries that differ in the `columns`.

    Naming few columns saves reading the others.
    """
    presence = (
        f"IF({f} IS NULL, 0, {1 << bit})"
        for bit, f in enumerate(reversed(_REQUIRED_FIELDS))
    )
    last = max(
        (
            _GROUP_INDEX_BY_COLUMN.get(column, len(_FINGERPRINT_GROUPS) - 1)
            for column in columns
        ),
        default=0,
    )
    contents = (
        f"{_fingerprint_sql(_FINGERPRINT_GROUPS[n])} AS _content_{n}"
        for n in range(last + 1)
    )
    # Fingerprints must come after the fields they hash: for each field that is named later, the
    # optimiser doubles the constraints that it derives.
    return flatten_events(bronze, f"{' + '.join(presence)} AS _completeness", *contents)


def _order(events: DataFrame) -> list[str]:
    return [
        *DEDUP_ORDER_COLUMNS,
        *(name for name in events.columns if name.startswith("_content_")),
    ]


def deduplicate_events(events: DataFrame, pinned: Sequence[str] = ()) -> DataFrame:
    """The winner among each event's `comparable_events`, valid or not; null ids are one event.

    Ingestion time decides, then event time, then the name of the source file. Of two lines that
    agree in all three the more complete one wins, and failing that their content decides, so every
    job and every rerun makes the same choice. `pinned` columns end the order, where they decide
    nothing but are safe from pruning.
    """
    return first_per_key(
        events, ["event_id"], [desc(n) for n in (*_order(events), *pinned)]
    )


def delivery_rank(events: DataFrame) -> Column:
    """The order of `latest_deliveries` as one value that can be stored; the greatest wins."""
    return struct(*_order(events))


def clean_candidates(bronze: DataFrame) -> DataFrame:
    """The rows of the clean table before its rules are enforced."""
    return deduplicate_events(prepare_for_dedup(bronze)).selectExpr(*CLEAN_COLUMNS)


def with_detail_columns(events: DataFrame, *further: str) -> DataFrame:
    """Lift the failure and repair details into columns, parsing times; `further` ones follow."""
    paths = _FAILURE_PATHS + _REPAIR_PATHS
    times = {
        _leaf_name(p): parse_iso_timestamp(_leaf_name(p))
        for p in paths
        if p.endswith("_timestamp")
    }
    return events.selectExpr("*", *paths, *further).withColumns(times)


def failure_candidates(clean: DataFrame) -> DataFrame:
    """The rows of the failure table before its rules are enforced."""
    return with_detail_columns(clean.where(IS_FAILURE)).select(*FAILURE_COLUMNS)


def repair_candidates(clean: DataFrame) -> DataFrame:
    """The rows of the repair table before its rules are enforced."""
    return with_detail_columns(clean.where(IS_REPAIR)).select(*REPAIR_COLUMNS)


def is_valid_failure() -> Column:
    """Whether a clean event, with its details lifted, belongs in the failure table."""
    return expr(IS_FAILURE) & FAILURE_RULES.accepts()


def is_valid_repair() -> Column:
    """Whether a clean event, with its details lifted, belongs in the repair table."""
    return expr(IS_REPAIR) & REPAIR_RULES.accepts()
