"""Land raw maintenance events as files and ingest them into the bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from haulyard.maintenance.tables import BRONZE
from haulyard.sources.json_lines import RUN_NUMBER, ingest_json_lines, land_json_lines
from haulyard.sources.schemas import EVENT_FIELDS, EVENT_SCHEMA
from haulyard.sources.warehouse import Warehouse


def land_events(
    warehouse: Warehouse,
    events: DataFrame,
    subfolder: str = "events",
    mode: str = "append",
) -> str:
    """Write the event fields of each row to the raw folder, for ingestion or replay."""
    return land_json_lines(warehouse, events.select(*EVENT_FIELDS), subfolder, mode)


def ingest_events(
    warehouse: Warehouse, run_number: int | None = None, every: str | None = None
) -> DataFrame:
    """Append the files that landed since the last run to the bronze table, and return it."""
    return ingest_json_lines(warehouse, BRONZE, EVENT_SCHEMA, run_number, every)


def build_ingest_ledger(bronze: DataFrame) -> DataFrame:
    """Return the latest ingest run and the row, event and missing-id counts per source file."""
    per_event = bronze.groupBy("_source_file", "event_id").agg(
        F.max(RUN_NUMBER).alias("run_number"), count("*").alias("rows")
    )
    missing_id_rows = when(col("event_id").isNull(), col("rows")).otherwise(0)
    return per_event.groupBy("_source_file").agg(
        F.max("run_number").alias("run_number"),
        F.sum("rows").alias("row_count"),
        count("event_id").alias("event_count"),
        F.sum(missing_id_rows).alias("missing_id_count"),
    )
