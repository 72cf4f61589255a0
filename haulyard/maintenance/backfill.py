"""Backfill fields missing from the ingest schema using the rescued data of historical events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    from_json,
    get,
    sort_array,
    to_json,
    transform,
    when,
)

from haulyard.functions.json_text import (
    STRICT_JSON_OPTIONS,
    object_keys,
    parse_string_array,
)

FUEL_LEVEL_PATH = "truck.fuel_level_pct"
TECHNICIAN_ROLE_PATH = "service.technicians.role"


def promote_rescued_fields(clean_events: DataFrame) -> DataFrame:
    """Add `truck_fuel_level_pct`, a `role` per technician, and the unpromoted `remaining_paths`.

    The fuel level is promoted if it is numeric, and the roles if there is exactly one string per
    technician. The rescued data is left unchanged, so the operation is idempotent.
    """
    rescued = col("_rescued_data")
    keys = col("_keys")
    rescued_schema = f"`{FUEL_LEVEL_PATH}` variant, `{TECHNICIAN_ROLE_PATH}` variant"
    fuel_json, roles_json = (
        to_json(col("_members")[path])
        for path in (FUEL_LEVEL_PATH, TECHNICIAN_ROLE_PATH)
    )
    technicians = col("service.technicians")
    is_promoted = {
        FUEL_LEVEL_PATH: col("truck_fuel_level_pct").isNotNull(),
        TECHNICIAN_ROLE_PATH: array_size("_roles") == array_size(technicians),
    }
    technicians_with_roles = transform(
        technicians,
        lambda technician, index: technician.withField(
            "role", when(is_promoted[TECHNICIAN_ROLE_PATH], get("_roles", index))
        ),
    )
    promoted_paths = array(
        *(when(condition, path) for path, condition in is_promoted.items())
    )
    return (
        clean_events.withColumn("_keys", object_keys(rescued))
        .withColumn(
            "_members",
            when(
                keys.isNotNull(),
                from_json(rescued, rescued_schema, STRICT_JSON_OPTIONS),
            ),
        )
        .withColumns(
            {
                "truck_fuel_level_pct": when(
                    fuel_json.rlike(r"^-?\d"), fuel_json.try_cast("double")
                ),
                "_roles": parse_string_array(roles_json),
            }
        )
        .withColumns(
            {
                "service": col("service").withField(
                    "technicians", technicians_with_roles
                ),
                "remaining_paths": sort_array(
                    array_except(coalesce(keys, array()), promoted_paths)
                ),
            }
        )
        .drop("_keys", "_members", "_roles")
    )
