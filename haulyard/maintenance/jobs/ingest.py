"""Jobs that land, ingest and profile raw event files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col

from haulyard.functions.times import build_period_filters
from haulyard.maintenance.bronze import ingest_events, build_ingest_ledger, land_events
from haulyard.operators.joins import join_aggregate
from haulyard.sources.discovery import (
    export_with_inferred_schema,
    profile_json_fields,
    read_raw_lines,
)
from haulyard.sources.inputs import read_source
from haulyard.sources.json_lines import BATCH_ID, RUN_NUMBER, replay_archived_lines
from haulyard.sources.schemas import EVENT_SCHEMA
from haulyard.sources.warehouse import Warehouse


def land_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze events as JSON Lines to a new landing directory and read them back.

    Failures overwrite the directory contents, then all other events are appended.
    """
    warehouse = Warehouse.scratch(spark, "maintenance")
    events = read_source(spark, data_dir, "bronze_events")
    is_failure = col("event_type").eqNullSafe("FAILURE")
    land_events(warehouse, events.where(is_failure), mode="overwrite")
    landing_dir = land_events(warehouse, events.where(~is_failure), mode="append")
    return spark.read.json(landing_dir, EVENT_SCHEMA).select(
        "event_id",
        "event_type",
        "event_timestamp",
        "truck.truck_id",
        "notes.dispatcher_note",
        "notes.maintenance_note",
        array_size("service.parts_used").alias("part_count"),
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed files into a new bronze table, rescuing data that does not match the schema."""
    warehouse = Warehouse.scratch(spark, "maintenance")
    replay_archived_lines(warehouse, read_source(spark, data_dir, "event_lines"))
    return ingest_events(warehouse).drop(RUN_NUMBER, BATCH_ID)


def bronze_ingest_restart(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = (date(2026, 2, 15),)
) -> DataFrame:
    """Ingest files in batches by arrival time and report line counts per file.

    The stream stops after each batch and resumes from its checkpoint. A final run finds no new
    files.
    """
    warehouse = Warehouse.scratch(spark, "maintenance")
    lines = read_source(spark, data_dir, "event_lines")
    files = lines.groupBy("source_file").agg(
        F.min("landed_at").alias("first_landed_at")
    )
    batch_filters = build_period_filters("first_landed_at", cutoffs)
    for run_number, batch_filter in enumerate(batch_filters, start=1):
        batch_lines = join_aggregate(
            lines, files.where(batch_filter), ["source_file"], "left_semi"
        )
        replay_archived_lines(warehouse, batch_lines)
        ingest_events(warehouse, run_number)
    return build_ingest_ledger(ingest_events(warehouse, len(batch_filters) + 1))


def raw_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field in the landed files and export the records with an inferred schema."""
    warehouse = Warehouse.scratch(spark, "maintenance")
    landing_dir = replay_archived_lines(
        warehouse, read_source(spark, data_dir, "event_lines")
    )
    lines = read_raw_lines(spark, landing_dir)
    if not lines.isEmpty():
        export_with_inferred_schema(
            spark, landing_dir, (warehouse.folder / "inferred_events").path
        )
    return profile_json_fields(lines)
