"""All jobs deduplicate tied events to the same record, regardless of input order."""

from __future__ import annotations

from functools import partial

import pytest

from haulyard.maintenance import readers, silver
from haulyard.maintenance.jobs import audits, layers
from haulyard.maintenance.tables import BRONZE, CLEAN_EVENTS
from haulyard.plans.refresh import refresh_clean_events
from haulyard.session import run_concurrently
from haulyard.sources.json_lines import bootstrap_bronze_table
from haulyard.sources.warehouse import Warehouse
from haulyard.streaming import corrections
from tests.support import (
    assert_rows_equal,
    ingest_and_run_stream,
    make_failure_event,
    create_df,
    make_repair_event,
    write_sources,
)

# Payload pairs that differ in one place, covering the field groups from first to last.
CONFLICTING_FIELD_PAIRS = [
    ({"severity": "LOW"}, {"severity": "CRITICAL"}),
    (
        {"truck": {"truck_id": "T1", "make": "A"}},
        {"truck": {"truck_id": "T1", "model": "A"}},
    ),
    (
        {"truck": {"truck_id": "T1", "vin": "A"}},
        {"truck": {"truck_id": "T1", "vin": "B"}},
    ),
    ({"tags": ["a", None]}, {"tags": [None, "a"]}),
]


def make_tied_duplicate_events():
    """Return two batches with the same event IDs but conflicting payloads."""
    batches = [], []
    for i in range(20):
        event_date = f"2025-02-{i + 1:02}"
        for batch, fields, label in zip(
            batches, CONFLICTING_FIELD_PAIRS[i % len(CONFLICTING_FIELD_PAIRS)], "ab"
        ):
            service = {
                "vendor_name": label + event_date,
                "parts_used": [{"part_id": label}],
            }
            batch.append(make_failure_event(f"f{i}", f"f{i}", event_date, **fields))
            batch.append(make_repair_event(f"r{i}", "other", service=service))
            batch.append(
                make_failure_event(
                    f"x{i}", "x", truck=None, _rescued_data=label + event_date
                )
            )
    return batches


@pytest.fixture(scope="module")
def latest(spark):
    bronze_df = create_df(spark, sum(make_tied_duplicate_events(), []), "bronze_events")
    return spark.createDataFrame(silver.clean_candidates(bronze_df).toArrow())


@pytest.mark.parametrize("step", [1, -1])
def test_batch_streaming_and_refresh_break_ties_consistently(
    spark, tmp_path, latest, step
):
    first_batch, second_batch = make_tied_duplicate_events()[::step]
    data_dir = write_sources(tmp_path, bronze_events=first_batch + second_batch)
    clean_df = latest.where("truck_id IS NOT NULL")
    failures_df = silver.failure_candidates(clean_df)

    def run_stream(stream_fn):
        warehouse = Warehouse.scratch(spark, "maintenance")
        ingest_and_run_stream(warehouse, stream_fn, first_batch)
        return ingest_and_run_stream(warehouse, stream_fn, second_batch)

    def run_refresh():
        warehouse = Warehouse.scratch(spark, "maintenance")
        bootstrap_bronze_table(
            warehouse,
            BRONZE,
            create_df(spark, first_batch + second_batch, "bronze_events"),
        )
        refresh_clean_events(warehouse)
        return warehouse.read(CLEAN_EVENTS)

    def run_quarantine():
        return audits.quarantine_rejected_events(spark, data_dir).select(
            "event_id", "_rescued_data"
        )

    def assert_job_output(job, expected_df):
        result_df = job()
        assert_rows_equal(result_df, expected_df.select(*result_df.columns).toArrow())

    cases = [
        (partial(layers.maintenance_events_clean, spark, data_dir), clean_df),
        (partial(layers.failure_events, spark, data_dir), failures_df),
        (
            partial(layers.repair_events, spark, data_dir),
            silver.repair_candidates(clean_df),
        ),
        (partial(layers.current_open_failures, spark, data_dir), failures_df),
        (
            partial(readers.read_failures, spark, data_dir, "event_id", "severity"),
            failures_df,
        ),
        (
            partial(readers.read_failures, spark, data_dir, "event_id", "truck_vin"),
            failures_df,
        ),
        (partial(run_stream, corrections.keep_events_current), clean_df),
        (partial(run_stream, corrections.keep_open_failures_current), failures_df),
        (run_refresh, clean_df),
        (run_quarantine, latest.where("truck_id IS NULL")),
    ]
    run_concurrently(spark, [partial(assert_job_output, *case) for case in cases])
