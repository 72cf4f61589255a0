"""The reliability mart: fact and KPI tables built from the stored silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulyard.fleet import dimensions as fleet
from haulyard.functions.numbers import or_zero
from haulyard.maintenance import dimensions, downtime, reliability, repairs, tables
from haulyard.plans.refresh import DIMENSION_STEPS
from haulyard.plans.steps import Step, run_steps
from haulyard.sources.warehouse import Warehouse

SILVER_TABLES = (tables.FAILURE_EVENTS, tables.REPAIR_EVENTS)
SOURCES = ("downtime_logs", "truck_master", "haul_sites")

# Maps each mart table to the column that is summed for its control total.
CONTROL_TOTALS = {
    tables.FACT_TRUCK_DOWNTIME: "unplanned_downtime_hours",
    tables.FACT_FAILURE_RELIABILITY: "time_since_last_failure_hours",
    tables.FACT_REPAIR_TOTAL_COST: "total_cost",
    tables.DOWNTIME_BY_TRUCK: "unplanned_downtime_hours",
    tables.MTBF_BY_TRUCK: "mtbf_hours",
    tables.MTTR_BY_FAILURE_TYPE: "mttr_hours",
    tables.REPEAT_FAILURE_RATE: "repeat_count",
}


def _downtime_spells(
    failures: DataFrame, repaired: DataFrame, logs: DataFrame
) -> DataFrame:
    return downtime.build_downtime_intervals(
        downtime.compute_failure_downtime(failures, repaired), logs
    )


def _fact_truck_downtime(
    failures: DataFrame, repaired: DataFrame, logs: DataFrame, *members: DataFrame
) -> DataFrame:
    daily = downtime.daily_downtime(_downtime_spells(failures, repaired, logs))
    return downtime.fact_truck_downtime(daily, *members)


def _downtime_by_truck(
    failures: DataFrame, repaired: DataFrame, logs: DataFrame
) -> DataFrame:
    return downtime.downtime_by_truck(_downtime_spells(failures, repaired, logs))


def _mtbf(failures: DataFrame) -> DataFrame:
    return reliability.mtbf_by_truck(reliability.get_dated_failures(failures))


def _mttr(failures: DataFrame, repaired: DataFrame) -> DataFrame:
    costs = repairs.with_addressed_failure(
        repairs.with_cost_and_duration(repaired), failures
    )
    return repairs.mttr_by_failure_type(costs)


def _repeat_rate(failures: DataFrame) -> DataFrame:
    recurrence = reliability.with_failure_recurrence(
        reliability.get_dated_failures(failures)
    )
    return reliability.repeat_failure_rate(recurrence)


def _fact_repair_total_cost(repaired: DataFrame, *others: DataFrame) -> DataFrame:
    return repairs.fact_repair_total_cost(
        repairs.with_cost_and_duration(repaired), *others
    )


_DOWNTIME_INPUTS = ["failure_events", "repair_events", "downtime_logs"]
_FAILURE_FACT_INPUTS = ["failure_events", "dim_truck", "dim_site", "dim_failure_type"]

MART_STEPS = (
    *DIMENSION_STEPS,
    Step(fleet.DIM_SITE_CONFORMED, fleet.dim_site_conformed, ["haul_sites"]),
    Step(
        tables.DIM_DOWNTIME_CAUSE,
        dimensions.dim_downtime_cause,
        ["failure_events", "downtime_logs"],
    ),
    Step(
        tables.FACT_TRUCK_DOWNTIME,
        _fact_truck_downtime,
        [
            *_DOWNTIME_INPUTS,
            "dim_truck",
            "dim_site_conformed",
            "dim_downtime_cause",
            "dim_weather_condition",
        ],
    ),
    Step(
        tables.FACT_FAILURE_RELIABILITY,
        reliability.fact_failure_reliability,
        _FAILURE_FACT_INPUTS,
    ),
    Step(
        tables.FACT_REPAIR_TOTAL_COST,
        _fact_repair_total_cost,
        ["repair_events", *_FAILURE_FACT_INPUTS, "dim_vendor"],
    ),
    Step(tables.DOWNTIME_BY_TRUCK, _downtime_by_truck, _DOWNTIME_INPUTS),
    Step(tables.MTBF_BY_TRUCK, _mtbf, ["failure_events"]),
    Step(tables.MTTR_BY_FAILURE_TYPE, _mttr, ["failure_events", "repair_events"]),
    Step(tables.REPEAT_FAILURE_RATE, _repeat_rate, ["failure_events"]),
)


def refresh_mart(warehouse: Warehouse, data_dir: str | None = None) -> DataFrame:
    """Refresh the mart without reading bronze and list its tables with their control totals.

    `data_dir` holds the downtime logs and master data; omit it if the schema already has them.
    """
    missing = [table.name for table in SILVER_TABLES if not warehouse.exists(table)]
    if missing:
        raise LookupError(f"{warehouse.namespace} lacks {' and '.join(missing)}")
    sources = warehouse.sources(SOURCES, data_dir) | {
        t.name: warehouse.stored(t) for t in SILVER_TABLES
    }
    run_steps(warehouse, MART_STEPS, sources)
    totals = {
        table: [or_zero(F.sum(column)).cast("double").alias("control_total")]
        for table, column in CONTROL_TOTALS.items()
    }
    return warehouse.inventory(totals).drop("layer")
