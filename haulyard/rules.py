"""Data quality rules for all tables, and helpers to record validation results per run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from haulyard.operators.expectations import RuleValidator, RuleSet
from haulyard.sources.warehouse import Table, Warehouse, new_run_id

# An event must have the common fields, and should have the payload for its event type.
EVENT_RULES = RuleSet(
    "maintenance_events_clean",
    drop={
        "valid_event_id": "event_id IS NOT NULL",
        "valid_event_type": "event_type IS NOT NULL",
        "valid_event_timestamp": "event_timestamp IS NOT NULL",
        "valid_truck_id": "truck_id IS NOT NULL",
    },
    warn={
        "failure_has_data": "event_type != 'FAILURE' OR failure IS NOT NULL",
        "repair_has_data": "event_type != 'REPAIR' OR repair IS NOT NULL",
    },
)

# A failure must have an ID, and should have a type and a severity.
FAILURE_RULES = RuleSet(
    "failure_events",
    drop={"has_failure_details": "failure_id IS NOT NULL"},
    warn={
        "has_failure_type": "failure_type IS NOT NULL",
        "has_severity": "severity IS NOT NULL",
    },
)

# A repair must have an ID, and should reference its failure and have valid timestamps.
REPAIR_RULES = RuleSet(
    "repair_events",
    drop={"has_repair_details": "repair_id IS NOT NULL"},
    warn={
        "has_addresses_failure_id": "addresses_failure_id IS NOT NULL",
        "has_repair_timestamps": (
            "repair_start_timestamp IS NOT NULL AND repair_end_timestamp IS NOT NULL"
        ),
        "valid_repair_time_order": "repair_end_timestamp >= repair_start_timestamp",
    },
)

# Maps each downtime rule to the column it checks for negative values.
DOWNTIME_MEASURES = {
    "valid_total_downtime": "total_downtime_hours",
    "valid_repair_duration": "repair_duration_hours",
    "valid_diagnostic_wait": "diagnostic_wait_hours",
}
DOWNTIME_RULES = RuleSet(
    "failure_downtime",
    warn={
        rule: f"{column} >= 0 OR {column} IS NULL"
        for rule, column in DOWNTIME_MEASURES.items()
    },
)

# A trip must have a truck ID and a start time to be assigned to a truck-day.
TRIP_RULES = RuleSet(
    "trips_clean",
    drop={
        "valid_truck_id": "truck_id IS NOT NULL",
        "valid_started_at": "started_at IS NOT NULL",
    },
)

RULE_COUNTS = Table(
    "expectation_results",
    "silver",
    "Passed, failed and undecided rows of each rule, per run or stream batch",
    partition_by="run_id",
)


def record_rule_counts(
    warehouse: Warehouse, report: DataFrame, rules: RuleSet, run_id: str
) -> None:
    """Write a rule set's validation report, overwriting its earlier report for the same run."""
    warehouse.replace_partition(RULE_COUNTS, f"{run_id}-{rules.dataset}", report)


def validate_rows(
    warehouse: Warehouse, df: DataFrame, rules: RuleSet, run_id: str
) -> tuple[DataFrame, Callable[[], None]]:
    """Return the rows that pass `rules` and a callback to record counts once they are written."""
    validator = RuleValidator(df, rules)

    def record_counts() -> None:
        record_rule_counts(warehouse, validator.report(), rules, run_id)

    return validator.accepted, record_counts


def validate_and_overwrite(
    warehouse: Warehouse, table: Table, df: DataFrame, rules: RuleSet
) -> DataFrame:
    """Overwrite the table with the rows that pass `rules`, record the counts, and read it back."""
    target = warehouse.stored(table)
    target.replace(*validate_rows(warehouse, df, rules, new_run_id()))
    return target.read()
