"""Tests that streams converge to the batch result regardless of ordering, batching or restarts."""

from __future__ import annotations

import os
from urllib.parse import urlparse

import pytest

from haulyard.definitions import sql_definitions
from haulyard.maintenance.tables import BRONZE
from haulyard.rules import RULE_COUNTS
from haulyard.sources.json_lines import bootstrap_bronze_table
from haulyard.sources.upsert import BatchWriter
from haulyard.streaming import corrections, monitors
from haulyard.streaming.runner import read_table_stream, run_micro_batches
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    run_sql_with_definitions,
    ingest_and_run_stream,
    make_failure_event,
    create_df,
    make_repair_event,
    stop_after,
    parse_utc,
)

OPEN_FAILURES_QUERY = (
    f"SELECT {', '.join(corrections.OPEN_FAILURE_COLUMNS)} FROM current_open_failures"
)


@pytest.mark.parametrize(
    "keep_current, definition, writes",
    [
        (corrections.keep_events_current, "maintenance_events_clean", 1),
        (corrections.keep_open_failures_current, None, 1),
        (monitors.keep_site_counts_current, "stream_site_failure_windows", 2),
        (monitors.keep_downtime_pairs_current, "stream_failure_downtime", 1),
        (monitors.keep_failure_bursts_current, "stream_repeat_failure_bursts", 2),
    ],
)
def test_stream_matches_batch_result_after_out_of_order_events_and_restart(
    warehouse, awkward_dir, keep_current, definition, writes
):
    rows = generate_edge_case_tables()["bronze_events"]
    ingest_and_run_stream(warehouse, keep_current, rows[:400])
    with stop_after(BatchWriter, "write", writes):
        ingest_and_run_stream(warehouse, keep_current, rows[400:700])
    stored = ingest_and_run_stream(warehouse, keep_current, rows[700:] + rows[:50])
    assert_rows_equal(
        stored,
        run_sql_with_definitions(
            awkward_dir, sql_definitions().get(definition, OPEN_FAILURES_QUERY)
        ),
    )


def test_stale_valid_record_does_not_restore_invalidated_event(warehouse):
    def ingest_and_count_events(row):
        return ingest_and_run_stream(
            warehouse, corrections.keep_events_current, [row]
        ).count()

    assert (
        ingest_and_count_events(make_failure_event("e", "f", ingested="2025-03-01"))
        == 1
    )
    assert (
        ingest_and_count_events(
            make_failure_event("e", "f", ingested="2025-03-03", truck=None)
        )
        == 0
    )
    assert (
        ingest_and_count_events(make_failure_event("e", "f", ingested="2025-03-02"))
        == 0
    )
    counts = (
        warehouse.read(RULE_COUNTS).where("rule = 'valid_truck_id'").orderBy("run_id")
    )
    assert [(row.passed, row.failed) for row in counts.collect()] == [
        (1, 0),
        (0, 1),
        (1, 0),
    ]


def test_relinked_repair_reopens_one_failure_and_closes_another(warehouse):
    def ingest_and_get_open_failures(*rows):
        return ingest_and_run_stream(
            warehouse, corrections.keep_open_failures_current, rows
        ).select("failure_id")

    assert_rows_equal(
        ingest_and_get_open_failures(
            make_repair_event("r", "f1"), make_failure_event("b", "f2")
        ),
        [("f2",)],
    )
    assert_rows_equal(
        ingest_and_get_open_failures(make_failure_event("a", "f1")), [("f2",)]
    )
    assert_rows_equal(
        ingest_and_get_open_failures(
            make_repair_event("r", "f2", ingested="2025-03-05")
        ),
        [("f1",)],
    )


def test_late_arriving_failure_merges_two_bursts(warehouse):
    def ingest_and_get_bursts(*days):
        rows = [make_failure_event(day, day, at=f"2025-01-{day}") for day in days]
        return ingest_and_run_stream(
            warehouse, monitors.keep_failure_bursts_current, rows
        )

    assert ingest_and_get_bursts("01", "02", "16", "17", "24T00:00:01").count() == 2
    assert_rows_equal(
        ingest_and_get_bursts("09"),
        [("T1", "TIRE", parse_utc("2025-01-01"), parse_utc("2025-01-17"), 5)],
    )


def test_missing_bronze_file_fails_stream(spark, warehouse):
    bootstrap_bronze_table(
        warehouse,
        BRONZE,
        create_df(spark, [make_failure_event("e", "f")], "bronze_events"),
    )

    def delete_files_and_read(batch_df, _):
        for file in warehouse.read(BRONZE).inputFiles():
            os.remove(urlparse(file).path)
        batch_df.count()

    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        run_micro_batches(
            warehouse,
            "reader",
            read_table_stream(warehouse, BRONZE),
            delete_files_and_read,
        )
