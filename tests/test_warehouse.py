"""Tests for warehouse table naming, overwrites and upserts, including interrupted writes."""

from __future__ import annotations

import os
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, raise_error, when

from haulyard.fleet import history
from haulyard.operators.lineage import materialize, temporary_results
from haulyard.session import run_concurrently
from haulyard.sources.editions import BUCKET_BYTES_SETTING
from haulyard.sources.files import Folder
from haulyard.sources.inputs import read_source
from haulyard.sources.upsert import BatchWriter
from haulyard.sources.warehouse import SESSION_CATALOG, Table, Warehouse
from tests.support import assert_rows_equal, create_df, get_physical_plan, stop_after

THINGS_TABLE = Table("things", "gold", "The yard's things")
STOCK_TABLE = Table(
    "stock", "silver", "Counts by item", key=("item",), lookups=(("item",),)
)


def upsert(warehouse, batch_id, deleted=(), **counts):
    updates_df = create_df(
        warehouse.spark, counts.items(), "item string, n int"
    ).coalesce(1)
    deleted_keys_df = create_df(
        warehouse.spark, [(item,) for item in deleted], "item string"
    ).coalesce(1)
    return BatchWriter(warehouse, STOCK_TABLE, batch_id).write(
        updates_df, deleted_keys_df
    )


def assert_stock(warehouse, **counts):
    """Assert the stock table's counts through both the warehouse API and the Spark catalog."""
    assert_rows_equal(warehouse.read(STOCK_TABLE), counts.items())
    assert_rows_equal(
        warehouse.spark.table(warehouse.full_name("stock")), counts.items()
    )


def all_files_exist(files):
    return all(os.path.exists(urlparse(file).path) for file in files)


def test_rejects_unknown_domain(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown domain"):
        Warehouse(spark, SESSION_CATALOG, "payroll", str(tmp_path))


def test_rejects_different_root_for_existing_schema(spark, tmp_path):
    Warehouse(spark, SESSION_CATALOG, "transport", str(tmp_path / "a"), "rooted")
    with pytest.raises(ValueError, match="is stored at"):
        Warehouse(spark, SESSION_CATALOG, "transport", str(tmp_path / "b"), "rooted")


def test_replace_overwrites_table_and_sets_layer_and_comment(spark, warehouse):
    with pytest.raises(LookupError):
        warehouse.read(THINGS_TABLE)
    assert warehouse.replace(THINGS_TABLE, spark.range(5)).count() == 5
    assert warehouse.replace(THINGS_TABLE, spark.range(2)).count() == 2
    assert warehouse.replace(THINGS_TABLE, spark.range(1).toDF("other")).columns == [
        "other"
    ]
    assert warehouse.layer_of(THINGS_TABLE) == "gold"
    assert (
        spark.catalog.getTable(warehouse.full_name("things")).description
        == THINGS_TABLE.comment
    )


def test_managed_table_is_never_dropped(spark, warehouse):
    spark.sql(
        f"CREATE TABLE {warehouse.full_name('things')} (other string) USING parquet"
    )
    with pytest.raises(ValueError, match="managed by the catalog"):
        warehouse.register(THINGS_TABLE, spark.range(1).schema)


def test_tables_are_recovered_after_catalog_entries_are_dropped(spark, tmp_path):
    original = Warehouse(
        spark, SESSION_CATALOG, "transport", str(tmp_path / "a b"), "forgetful"
    )
    original.replace(THINGS_TABLE, spark.range(1))
    original.replace(THINGS_TABLE, spark.range(3))
    upsert(original, 0, bolt=1, nut=1)
    for table in (THINGS_TABLE, STOCK_TABLE):
        spark.sql(f"DROP TABLE {original.full_name(table.name)}")

    reopened = Warehouse(
        spark, SESSION_CATALOG, "transport", str(tmp_path / "a b"), "forgetful"
    )
    upsert(reopened, 1, bolt=2)
    assert reopened.read(THINGS_TABLE).count() == 3
    assert_stock(reopened, bolt=2, nut=1)


def test_table_does_not_exist_until_first_version_is_committed(spark, warehouse):
    with stop_after(DataFrameWriter, "parquet"):
        warehouse.replace(THINGS_TABLE, spark.range(3))
    assert not warehouse.exists(THINGS_TABLE)


def test_failed_write_preserves_existing_rows(spark, warehouse):
    partitioned_table = Table("days", "gold", "Things by day", partition_by="day")
    failing_df = spark.range(10).select(
        when(col("id") < 9, 0).otherwise(raise_error("broken"))
    )
    warehouse.replace(THINGS_TABLE, spark.range(10))
    warehouse.replace_partition(partitioned_table, 1, spark.range(10))
    with pytest.raises(Exception, match="broken"):
        warehouse.replace(THINGS_TABLE, failing_df.toDF("id"))
    with pytest.raises(Exception, match="broken"):
        warehouse.replace_partition(partitioned_table, 1, failing_df.toDF("id"))
    assert [
        spark.table(warehouse.full_name(name)).count() for name in ("things", "days")
    ] == [10, 10]


def test_run_removes_only_its_own_old_table_versions(spark, warehouse):
    with patch("haulyard.sources.files._own_paths", set()):
        other_run_files = warehouse.replace(THINGS_TABLE, spark.range(1)).inputFiles()
    first_files, previous_files, _ = (
        warehouse.replace(THINGS_TABLE, spark.range(1)).inputFiles() for _ in range(3)
    )
    assert (
        all_files_exist(other_run_files)
        and all_files_exist(previous_files)
        and not all_files_exist(first_files)
    )
    [unused_version] = warehouse.stored(THINGS_TABLE).unused_editions()
    assert unused_version.name in other_run_files[0]


def test_temporary_results_are_removed_on_context_exit(spark):
    retained_files = materialize(spark.range(1)).inputFiles()
    with temporary_results():
        [temp_files] = run_concurrently(
            spark, [lambda: materialize(spark.range(1)).inputFiles()]
        )
        assert all_files_exist(temp_files)
    assert all_files_exist(retained_files) and not all_files_exist(temp_files)


def test_filter_on_sort_column_uses_data_skipping(spark, warehouse):
    date_key_expr = "date_add(DATE '2025-01-01', int(id % 365)) AS date_key"
    fact_table = Table("facts", "gold", "Facts by day", sort_by="date_key")
    stored = warehouse.replace(
        fact_table, spark.range(0, 365_000, 1, 1).selectExpr("id", date_key_expr)
    )
    filtered_df = stored.where("date_key = DATE '2025-06-01'")
    assert len(filtered_df.collect()) == 1000
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 40_000


def test_upsert_does_not_rewrite_existing_files(warehouse):
    upsert(warehouse, 0, hose=1, bolt=1, nut=1)
    upsert(warehouse, 1, rim=1, nut=5)
    existing_files = set(warehouse.read(STOCK_TABLE).inputFiles())
    for _ in range(2):
        written_df = upsert(
            warehouse, 2, bolt=2, seal=1, deleted=["rim", "absent", "bolt"]
        )
        assert_rows_equal(written_df, [("bolt", 2), ("seal", 1)])
        assert_stock(warehouse, hose=1, bolt=2, nut=5, seal=1)
    assert existing_files < set(warehouse.read(STOCK_TABLE).inputFiles())
    assert warehouse.layer_of(STOCK_TABLE) == "silver"


@pytest.mark.parametrize(
    "owner, step", [(DataFrameWriter, "parquet"), (Folder, "mark")]
)
def test_interrupted_upsert_completes_on_retry(warehouse, owner, step):
    upsert(warehouse, 0, bolt=1, nut=1)
    with stop_after(owner, step):
        upsert(warehouse, 1, bolt=2)
    lookup_keys_df = create_df(warehouse.spark, [("bolt",)], "item string")
    assert_rows_equal(
        BatchWriter(warehouse, STOCK_TABLE, 1).earlier(lookup_keys_df), [("bolt", 1)]
    )
    upsert(warehouse, 1, bolt=2)
    assert_stock(warehouse, bolt=2, nut=1)


def test_layers_are_compacted_and_lookup_prunes_buckets(spark):
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES_SETTING, "4000")
    warehouse = Warehouse.scratch(session, "maintenance")
    counts = {f"item{n}": n for n in range(2000)}
    upsert(warehouse, 0, **counts)
    with patch("haulyard.sources.editions.MAX_LAYERS", 3):
        for n in range(1, 7):
            upsert(warehouse, n, [f"item{n}", f"new{n - 2}"], item0=n, **{f"new{n}": n})
            del counts[f"item{n}"]
    stored_table = warehouse.stored(STOCK_TABLE)
    assert (
        len(stored_table.latest.layers) == 3 and len(stored_table.folder.names()) == 3
    )
    assert_stock(warehouse, **counts | {"item0": 6, "new5": 5, "new6": 6})

    matched_df = stored_table.read(
        matching=create_df(session, [("item1",), ("item9",)], "item string")
    )
    assert_rows_equal(matched_df, [("item9", 9)])
    assert (
        len(set(stored_table.read().inputFiles()) - set(matched_df.inputFiles())) >= 6
    )


def test_read_broadcasts_keys_only_for_small_change_sets(spark, warehouse):
    notes_table = Table("notes", "silver", "A note per id", key=("id",))
    notes_df = spark.range(60_000).selectExpr("id", "sha2(string(id), 512) AS note")
    warehouse.replace(notes_table, notes_df.where("id < 5"))
    for n_changed, expect_broadcast in ((10, True), (60_000, False)):
        warehouse.append(notes_table, notes_df.where(col("id") < n_changed))
        for current_df in (
            warehouse.read(notes_table),
            spark.table(warehouse.full_name("notes")),
        ):
            assert ("Broadcast" in get_physical_plan(current_df)) == expect_broadcast
            assert current_df.count() == n_changed


def test_rejects_stale_batch_id(warehouse):
    upsert(warehouse, 5, bolt=1)
    with pytest.raises(ValueError, match="past batch 4"):
        upsert(warehouse, 4, bolt=2)


def test_history_merge_recovers_from_interruption_and_is_idempotent(
    spark, warehouse, awkward_dir
):
    truck_master = read_source(spark, awkward_dir, "truck_master")
    changes = read_source(spark, awkward_dir, "truck_changes")
    with stop_after(Warehouse, "append", calls=2):
        history.merge_into_register(warehouse, truck_master, changes)
    assert_rows_equal(warehouse.read(history.TRUCK_REGISTER), truck_master.toArrow())
    late_changes = warehouse.read(history.LATE_CHANGES).toArrow()
    assert (
        0
        < late_changes.num_rows
        == len(late_changes["change_id"].unique())
        < changes.count()
    )

    merged = history.merge_into_register(warehouse, truck_master, changes).toArrow()
    assert merged.num_rows > truck_master.count()
    assert_rows_equal(
        history.merge_into_register(warehouse, truck_master, changes), merged
    )
    assert_rows_equal(warehouse.read(history.LATE_CHANGES), late_changes)


def test_aqe_splits_skewed_truck_changes_without_forced_optimization(
    spark, awkward_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    changes = read_source(session, awkward_dir, "truck_changes")
    hot_key_changes = session.range(50_000).selectExpr(
        "id AS change_id",
        "'POOL' AS truck_id",
        "timestamp_seconds(1.8e9 + id) AS changed_at",
    )
    plans = []

    def collect_and_capture_plan(df):
        df.collect()
        plans.append(get_physical_plan(df))
        return df

    with patch.object(history, "materialize", collect_and_capture_plan):
        history.merge_history(
            read_source(session, awkward_dir, "truck_master"),
            changes.unionByName(hot_key_changes, True),
        )
    assert "skew=true" in plans[-1]
