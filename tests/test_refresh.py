"""End-to-end refreshes match the SQL definitions, including after interruptions and reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from haulyard.definitions import sql_definitions
from haulyard.maintenance import tables
from haulyard.maintenance.bronze import land_events
from haulyard.maintenance.jobs.ingest import bronze_ingest
from haulyard.plans import jobs
from haulyard.plans.mart import CONTROL_TOTALS, refresh_mart
from haulyard.plans.refresh import MAINTENANCE_STEPS, TRANSPORT_STEPS, refresh
from haulyard.plans.steps import Step, run_steps
from haulyard.rules import RULE_COUNTS
from haulyard.sources.editions import StoredTable
from haulyard.sources.inputs import read_source
from haulyard.sources.json_lines import bootstrap_bronze_table, replay_archived_lines
from haulyard.sources.warehouse import Source, Table, Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    run_sql_with_definitions,
    make_failure_event,
    create_df,
    get_physical_plan,
    make_repair_event,
    collect_sorted_rows,
    stop_after,
    write_sources,
)

DERIVED_TABLES = [tables.CLEAN_EVENTS, *(step.table for step in MAINTENANCE_STEPS)]


def run_sql_definition(data_dir, name):
    return run_sql_with_definitions(data_dir, sql_definitions()[name])


@pytest.fixture(scope="module")
def landed_rows(spark, awkward_dir):
    return bronze_ingest(spark, awkward_dir).toArrow().to_pylist()


@pytest.fixture(scope="module")
def landed_dir(tmp_path_factory, landed_rows):
    """Write the source tables, using the ingested JSON lines as the bronze events."""
    sources = generate_edge_case_tables() | {"bronze_events": landed_rows}
    return write_sources(tmp_path_factory.mktemp("landed"), **sources)


def test_maintenance_refresh_recovers_after_interruption(
    spark, warehouse, awkward_dir, landed_dir
):
    replay_archived_lines(warehouse, read_source(spark, awkward_dir, "event_lines"))
    with stop_after(StoredTable, "replace", calls=3):
        refresh(warehouse, awkward_dir)
    refresh(warehouse, awkward_dir)

    for table in DERIVED_TABLES:
        assert_rows_equal(
            warehouse.read(table), run_sql_definition(landed_dir, table.name)
        )
    counts_df = warehouse.read(RULE_COUNTS).drop("run_id")
    assert_rows_equal(counts_df, run_sql_definition(landed_dir, "expectation_report"))


def test_full_refresh_reports_all_tables_for_empty_input(spark, empty_dir):
    summary_df = jobs.maintenance_full_refresh(spark, empty_dir)
    layer_counts_df = summary_df.groupBy("layer").agg(count("*"), F.sum("row_count"))
    assert_rows_equal(
        layer_counts_df, [("bronze", 1, 0), ("silver", 3, 0), ("gold", 9, 0)]
    )


def test_full_refresh_reports_row_count_per_table(
    spark, awkward_dir, landed_dir, landed_rows
):
    expected = [
        (t.name, t.layer, run_sql_definition(landed_dir, t.name).num_rows)
        for t in DERIVED_TABLES
    ]
    expected.append((tables.BRONZE.name, "bronze", len(landed_rows)))
    assert_rows_equal(jobs.maintenance_full_refresh(spark, awkward_dir), expected)


def test_refresh_writes_only_changes_and_is_noop_without_new_data(
    spark, warehouse, awkward_dir, tmp_path
):
    bootstrap_bronze_table(
        warehouse, tables.BRONZE, read_source(spark, awkward_dir, "bronze_events")
    )
    refresh(warehouse, awkward_dir)
    initial_versions = {
        table: warehouse.stored(table).latest for table in DERIVED_TABLES
    }
    refresh(warehouse, awkward_dir)
    assert {
        table: warehouse.stored(table).latest for table in DERIVED_TABLES
    } == initial_versions

    invalidated, renamed, repaired = (
        warehouse.read(tables.CURRENT_OPEN_FAILURES).sort("event_id").take(3)
    )
    repairs_df = warehouse.read(tables.REPAIR_EVENTS).sort("event_id")
    relinked = repairs_df.where("vendor_id = 'V1'").first()
    service = {"vendor_id": "V1", "parts_used": [{"quantity": 1, "unit_cost": 5.0}]}
    new_events = [
        make_failure_event("new", "new"),
        make_failure_event(invalidated.event_id, invalidated.failure_id, truck=None),
        make_failure_event(renamed.event_id, "renamed"),
        make_repair_event(relinked.event_id, repaired.failure_id, service=service),
    ]
    land_events(warehouse, create_df(spark, new_events, "bronze_events"))
    with stop_after(StoredTable, "add", calls=3):
        refresh(warehouse)
    refresh(warehouse)

    bronze_rows = warehouse.read(tables.BRONZE).toArrow().to_pylist()
    combined_dir = write_sources(
        tmp_path, **generate_edge_case_tables() | {"bronze_events": bronze_rows}
    )
    for table in DERIVED_TABLES:
        assert_rows_equal(
            spark.table(warehouse.full_name(table.name)),
            run_sql_definition(combined_dir, table.name),
        )
        if table.key:
            stored_table = warehouse.stored(table)
            assert stored_table.latest.layers[:-1] == initial_versions[table].layers
            assert stored_table.changed_keys().distinct().count() <= 6


def test_mart_builds_from_silver_without_bronze(
    spark, warehouse, awkward_dir, tmp_path
):
    with pytest.raises(LookupError, match="failure_events and repair_events"):
        refresh_mart(warehouse)
    for table in (tables.FAILURE_EVENTS, tables.REPAIR_EVENTS):
        warehouse.replace(
            table, spark.createDataFrame(run_sql_definition(awkward_dir, table.name))
        )
    refresh_mart(
        warehouse,
        write_sources(tmp_path, **generate_edge_case_tables() | {"bronze_events": []}),
    )
    for table in CONTROL_TOTALS:
        assert_rows_equal(
            warehouse.read(table), run_sql_definition(awkward_dir, table.name)
        )

    initial_version = warehouse.stored(tables.FACT_FAILURE_RELIABILITY).latest
    no_downtime_dir = write_sources(
        tmp_path, **generate_edge_case_tables() | {"downtime_logs": []}
    )
    refresh_mart(warehouse)
    assert warehouse.stored(tables.FACT_FAILURE_RELIABILITY).latest == initial_version
    assert_rows_equal(
        warehouse.read(tables.FACT_TRUCK_DOWNTIME),
        run_sql_definition(no_downtime_dir, "fact_truck_downtime"),
    )


@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
def test_mart_refresh_reports_row_counts_and_control_totals(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for table, column in CONTROL_TOTALS.items():
        values = run_sql_definition(data_dir, table.name)[column]
        expected.append(
            (table.name, len(values), float(sum(values.drop_null().to_pylist())))
        )
    assert_rows_equal(jobs.reliability_mart_refresh(spark, data_dir), expected)


def test_incremental_refresh_matches_full_rebuild(
    spark, awkward_dir, landed_rows, tmp_path
):
    all_rows = generate_edge_case_tables()["bronze_events"] + landed_rows
    combined_dir = write_sources(tmp_path, bronze_events=all_rows)
    query = """
        SELECT event_id, failure_id, truck_id, failure_timestamp, severity
        FROM current_open_failures"""
    before, after = (
        {
            row[0]: row[1:]
            for row in collect_sorted_rows(run_sql_with_definitions(data_dir, query))
        }
        for data_dir in (awkward_dir, combined_dir)
    )
    ids_by_status = {
        "opened": after.keys() - before.keys(),
        "closed": before.keys() - after.keys(),
        "still_open": before.keys() & after.keys(),
    }
    assert all(ids_by_status.values())
    expected = [
        (e, status, *(before | after)[e])
        for status, event_ids in ids_by_status.items()
        for e in event_ids
    ]
    assert_rows_equal(
        jobs.maintenance_incremental_refresh(spark, awkward_dir), expected
    )


def test_step_does_not_broadcast_keys_with_underestimated_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    warehouse = Warehouse.scratch(session, "maintenance")
    plans = []
    keys_df = session.range(30_000).selectExpr("lpad(string(id), 200, '0') AS key")
    materialized_df = warehouse.folder.hold(keys_df)
    original_conf = session.conf.getAll

    def count_matching_keys(df):
        count_df = df.join(df.distinct(), "key", "semi").groupBy().count()
        assert count_df.collect() == [(30_000,)]
        plans.append(get_physical_plan(count_df))
        return count_df

    step = Step(
        Table("known", "gold", "The number of known keys"),
        count_matching_keys,
        ["keys"],
    )
    run_steps(warehouse, [step], {"keys": Source(materialized_df, None)})
    count_matching_keys(materialized_df)
    assert ["Broadcast" in plan for plan in plans] == [False, True]
    assert session.conf.getAll == original_conf


def test_transport_refresh_matches_sql_definitions_after_rerun(spark, awkward_dir):
    warehouse = Warehouse.scratch(spark, "transport")
    refresh(warehouse, awkward_dir)
    refresh(warehouse)

    summary_df = jobs.transport_full_refresh(spark, awkward_dir)
    summary_by_table = {row.table_name: row for row in summary_df.collect()}
    assert len(summary_by_table) == 10
    for step in TRANSPORT_STEPS:
        expected = run_sql_definition(awkward_dir, step.table.name)
        assert_rows_equal(warehouse.read(step.table), expected)
        assert summary_by_table[step.table.name].row_count == expected.num_rows
    revenue = sum(
        run_sql_definition(awkward_dir, "trips_clean")["trip_revenue"].to_pylist()
    )
    for name in ("trips_clean", "fact_trip", "fact_truck_day"):
        assert summary_by_table[name].total_revenue == revenue
    assert summary_by_table["dim_job"].total_revenue is None
