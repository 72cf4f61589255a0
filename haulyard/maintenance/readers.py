"""Read clean events, failures and repairs for a single job.

Data comes from the stored clean table if it exists in the session's configured warehouse. Otherwise
it is computed from the bronze events in the source directory. In that case, row-level columns are
derived before deduplication, so Spark reads few nested fields and shuffles validation flags, parsed
timestamps and cost totals instead of raw strings and arrays.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from haulyard.maintenance import downtime, silver
from haulyard.maintenance.reliability import get_dated_failures
from haulyard.maintenance.repairs import with_addressed_failure, with_cost_and_duration
from haulyard.maintenance.tables import CLEAN_EVENTS
from haulyard.operators.lineage import materialize
from haulyard.rules import EVENT_RULES
from haulyard.sources.inputs import read_source
from haulyard.sources.warehouse import ROOT_SETTING, Warehouse

_EVENT_TYPE_FLAGS = ("_is_failure", "_is_repair")
_COSTED_REPAIR_COLUMNS = (*silver.REPAIR_COLUMNS, "duration_hours", "parts_cost")

# Columns needed to join each repair to the failure it addresses.
LINK_COLUMNS = (
    "event_id",
    "failure_id",
    "addresses_failure_id",
    "failure_type",
    "severity",
    "failure_timestamp",
)


def _with_validation_flags(events: DataFrame) -> DataFrame:
    flags = {
        "_is_clean": EVENT_RULES.accepts(),
        "_is_failure": silver.is_valid_failure(),
        "_is_repair": silver.is_valid_repair(),
    }
    return with_cost_and_duration(events).withColumns(flags)


def _read_deliveries(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    bronze = read_source(spark, data_dir, "bronze_events")
    return _with_validation_flags(silver.prepare_for_dedup(bronze, columns))


def read_latest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each event's latest delivery, valid or not, breaking ties as the silver rules need."""
    return silver.deduplicate_events(_read_deliveries(spark, data_dir, columns=()))


def _read_event_extract(
    spark: SparkSession, data_dir: str, columns: Sequence[str], is_shared: bool = False
) -> EventExtract:
    output_columns = (*_EVENT_TYPE_FLAGS, *dict.fromkeys(columns))
    if spark.conf.get(ROOT_SETTING, None):
        warehouse = Warehouse.of_session(spark, "maintenance")
        if warehouse.exists(CLEAN_EVENTS):
            events = silver.with_detail_columns(warehouse.read(CLEAN_EVENTS))
            return EventExtract(
                _with_validation_flags(events).selectExpr(*output_columns)
            )
    deliveries = _read_deliveries(spark, data_dir, columns)
    latest_events = silver.deduplicate_events(
        deliveries, pinned=output_columns if is_shared else ()
    )
    return EventExtract(
        latest_events.where("_is_clean").selectExpr(*output_columns), is_stored=False
    )


def read_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given top-level or detail columns of the clean events."""
    return _read_event_extract(spark, data_dir, columns).events.drop(*_EVENT_TYPE_FLAGS)


def read_failures(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns of the silver failure table, or all columns by default."""
    return _read_event_extract(
        spark, data_dir, columns or silver.FAILURE_COLUMNS
    ).failures


def read_repairs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given silver repair columns, which may include `duration_hours` and `parts_cost`."""
    return _read_event_extract(spark, data_dir, columns).repairs


@dataclass(frozen=True)
class EventExtract:
    """A projection of the clean `events`, with views of its valid `failures` and `repairs`."""

    events: DataFrame
    is_stored: bool = True

    @property
    def failures(self) -> DataFrame:
        return self._part("_is_failure", silver.FAILURE_COLUMNS)

    @property
    def repairs(self) -> DataFrame:
        return self._part("_is_repair", _COSTED_REPAIR_COLUMNS)

    def stored(self) -> EventExtract:
        """Materialize the extract, unless already stored, for reuse across queries."""
        return self if self.is_stored else EventExtract(materialize(self.events))

    def _part(self, flag_column: str, table_columns: tuple[str, ...]) -> DataFrame:
        columns = [column for column in self.events.columns if column in table_columns]
        return self.events.where(flag_column).selectExpr(
            *sorted(columns, key=table_columns.index)
        )


def extract_events(spark: SparkSession, data_dir: str, *columns: str) -> EventExtract:
    """Extract the given `columns` for a query that reads both failures and repairs.

    Both branches shuffle the same columns, so Spark scans and shuffles bronze only once.
    """
    return _read_event_extract(spark, data_dir, columns, is_shared=True)


def read_dated_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the truck, type and time of failures with a timestamp, deduplicated by failure id."""
    columns = (
        "event_id",
        "failure_id",
        "truck_id",
        "failure_type",
        "failure_timestamp",
    )
    return get_dated_failures(read_failures(spark, data_dir, *columns))


def read_repair_costs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given repair `columns` with the addressed failure's type, severity and timestamp."""
    extract = extract_events(spark, data_dir, *LINK_COLUMNS, *columns)
    return with_addressed_failure(extract.repairs, extract.failures)


def read_failure_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the waiting time, repair time and total downtime of each failure."""
    extract = extract_events(spark, data_dir, *downtime.DOWNTIME_INPUTS)
    return downtime.compute_failure_downtime(extract.failures, extract.repairs)


def read_downtime_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all completed downtime intervals from failures and downtime logs."""
    logs = read_source(spark, data_dir, "downtime_logs")
    return downtime.build_downtime_intervals(
        read_failure_downtime(spark, data_dir), logs
    )
