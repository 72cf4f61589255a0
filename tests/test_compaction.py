"""Test that compaction by month changes only a table's file layout."""

from __future__ import annotations

import os
from datetime import date
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from haulyard.sources.compaction import compact, files_by_month, read_month
from haulyard.sources.upsert import BatchWriter
from haulyard.sources.warehouse import Table
from tests.support import assert_rows_equal, stop_after

LOG_TABLE = Table("log", "silver", "What happened when")


def create_log_entries_df(spark, start, end):
    """Create shuffled hourly rows, offset from 2025-01-01, with occasional null timestamps."""
    timestamp_expr = (
        "IF(id % 500 = 7, NULL, timestamp_seconds(1735689600 + id * 3600)) AS at"
    )
    text_expr = "sha2(string(id), 512) AS text"
    return (
        spark.range(start, end).selectExpr("id", timestamp_expr, text_expr).sort("text")
    )


def get_input_files(df):
    return {urlparse(file).path for file in df.inputFiles()}


def test_compacts_into_sorted_monthly_files_and_rewrites_only_changed_months(
    spark, warehouse
):
    for start in (0, 700, 1400):
        warehouse.append(LOG_TABLE, create_log_entries_df(spark, start, start + 700))
    original_files = get_input_files(warehouse.read(LOG_TABLE))
    expected = create_log_entries_df(spark, 0, 2100).toArrow()
    with stop_after(DataFrameWriter, "parquet"):
        compact(warehouse, LOG_TABLE, "at", 30_000)
    assert_rows_equal(warehouse.read(LOG_TABLE), expected)

    compact(warehouse, LOG_TABLE, "at", 30_000)
    assert_rows_equal(spark.table(warehouse.full_name("log")), expected)
    assert warehouse.layer_of(LOG_TABLE) == "silver" and not any(
        map(os.path.exists, original_files)
    )
    compacted_files = get_input_files(warehouse.read(LOG_TABLE))
    for file in compacted_files:
        timestamps = pq.ParquetFile(file).read()["at"].drop_null().to_pylist()
        assert (
            timestamps == sorted(timestamps)
            and len({ts.month for ts in timestamps}) <= 1
        )
        assert os.path.getsize(file) <= 60_000
    monthly_stats = files_by_month(warehouse, LOG_TABLE, "at").collect()
    assert len(monthly_stats) == 4 and all(
        m.file_count <= 1 + m.byte_count / 15_000 for m in monthly_stats
    )
    january_df = read_month(warehouse, LOG_TABLE, "at", date(2025, 1, 20))
    assert january_df.count() == 31 * 24 - 2 and all(
        "2025-01" in file for file in get_input_files(january_df)
    )

    compact(warehouse, LOG_TABLE, "at", 30_000)
    assert get_input_files(warehouse.read(LOG_TABLE)) == compacted_files
    warehouse.append(LOG_TABLE, create_log_entries_df(spark, 2100, 2110))
    compact(warehouse, LOG_TABLE, "at", 30_000)
    assert compacted_files - get_input_files(warehouse.read(LOG_TABLE)) == {
        f for f in compacted_files if "2025-03" in f
    }
    assert warehouse.read(LOG_TABLE).count() == 2110


def test_each_file_is_written_by_separate_task(spark, warehouse):
    warehouse.append(LOG_TABLE, create_log_entries_df(spark, 0, 9000))
    compact(warehouse, LOG_TABLE, "at", 80_000)
    task_ids = [
        os.path.basename(file).split("-")[1]
        for file in get_input_files(warehouse.read(LOG_TABLE))
    ]
    assert len(set(task_ids)) == len(task_ids) > 24
    assert warehouse.read(LOG_TABLE).count() == 9000


def test_compaction_merges_upserts_and_batch_replay_stays_idempotent(spark, warehouse):
    days_table = Table("days", "gold", "One row per day", key=("id",))
    days_df = spark.range(40).selectExpr(
        "id", "date_add(DATE '2025-01-01', int(id)) AS day"
    )
    BatchWriter(warehouse, days_table, 0).write(days_df)
    for _ in range(2):
        written_df = BatchWriter(warehouse, days_table, 1).write(
            days_df.where("id = 3"), spark.range(10)
        )
        assert_rows_equal(written_df.select("id"), [(3,)])
        compact(warehouse, days_table, "day")
        assert_rows_equal(
            warehouse.read(days_table), days_df.where("id = 3 OR id >= 10").toArrow()
        )
    assert len(warehouse.read(days_table).inputFiles()) == 2
    catalog_tables = spark.catalog.listTables(warehouse.namespace)
    assert [(table.name, table.tableType) for table in catalog_tables] == [
        ("days", "EXTERNAL")
    ]
