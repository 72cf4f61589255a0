"""Tests for JSON Lines ingestion into bronze tables. All malformed records are synthetic."""

from __future__ import annotations

import json
import os
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, get_json_object

from haulyard.maintenance.bronze import ingest_events, build_ingest_ledger, land_events
from haulyard.maintenance.jobs.ingest import bronze_ingest
from haulyard.maintenance.quality import file_lineage
from haulyard.maintenance.tables import BRONZE, CLEAN_EVENTS
from haulyard.plans.refresh import refresh_clean_events
from haulyard.sources.discovery import export_with_inferred_schema, profile_json_fields
from haulyard.sources.files import Folder
from haulyard.sources.inputs import read_source
from haulyard.sources.json_lines import BATCH_ID, land_json_lines
from haulyard.sources.rescue import parse_with_rescue
from haulyard.sources.schemas import EVENT_FIELDS
from haulyard.sources.warehouse import Warehouse
from haulyard.streaming.runner import BATCH_BYTES_SETTING
from haulyard.transport.trips import ingest_tickets
from tests.support import (
    assert_rows_equal,
    run_sql_with_definitions,
    make_bronze_event,
    create_df,
    get_physical_plan,
    stop_after,
)

SCHEMA = "id string, n int, box struct<w: double>, parts array<struct<name: string, count: int>>"


def write_landing_file(warehouse, relative_path, text):
    warehouse.make_folders()
    path = Path(urlparse(warehouse.raw_folder()).path, relative_path)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return path


def parse(spark, lines):
    """Map each JSON line to its non-null parsed fields and rescued data."""
    raw_df = create_df(
        spark, [(line, line) for line in lines], "line string, value string"
    )
    parsed_df = parse_with_rescue(raw_df.repartition(2), SCHEMA)
    assert "Python" not in get_physical_plan(parsed_df)
    rows = parsed_df.toArrow().to_pylist()
    fields = ("id", "n", "box", "parts")
    return {
        row["line"]: (
            {f: row[f] for f in fields if row[f] is not None},
            row["_rescued_data"],
        )
        for row in rows
    }


def test_schema_mismatches_are_rescued(spark):
    cases = {
        '{"n" :1, "id":"a \\":b"}\r': ({"id": 'a ":b', "n": 1}, None),
        '{"box":{"w":2},"late" : 1}': ({"box": {"w": 2}}, '{"late":1}'),
        '{"id":["x"],"n":null,"new":null}': ({"id": '["x"]'}, None),
        "{}": ({}, None),
        '{"new":{"a":[1]},"id":"a"}': ({"id": "a"}, '{"new":{"a":[1]}}'),
        '{"n":"many","ID":true,"id":"a"}': ({"id": "a"}, '{"ID":true,"n":"many"}'),
        '{"n":1.5,"box":"lost","id":"a"}': ({"id": "a"}, '{"box":"lost","n":1.5}'),
        '{"box":[{"w":1}],"id":"a"}': ({"id": "a"}, '{"box":[{"w":1}]}'),
        '{"box":{"w":"?","h":3},"n":1}': (
            {"n": 1, "box": {"w": None}},
            '{"box.h":3,"box.w":"?"}',
        ),
        '{"parts":[{"count":"few","name":"a","x":1},{"count":2,"x":"b"}],"n":1}': (
            {
                "n": 1,
                "parts": [{"name": "a", "count": None}, {"name": None, "count": 2}],
            },
            '{"parts.count":["few"],"parts.x":[1,"b"]}',
        ),
        '{"parts":"none","n":1}': ({"n": 1}, '{"parts":"none"}'),
    }
    assert parse(spark, cases) == cases


def test_array_element_type_mismatch_preserves_subsequent_fields(spark):
    line = '{"id":"a","parts":["loose",{"name":"b"}],"n":1}'
    fields, rescued = parse(spark, [line])[line]
    assert (fields["id"], fields["n"]) == ("a", 1)
    assert "loose" in json.loads(rescued)["parts"]


def test_type_mismatch_preserves_other_fields(spark):
    valid_record = {
        "box": {"w": 1.5},
        "parts": [{"count": 2, "name": "a"}],
        "n": 1,
        "id": "e",
    }
    cases = {}
    for bad_value in ("", "text", True, [[1], {"n": 5}], {"w": {"id": "inner"}}):
        variants = [
            ("n", {"n": bad_value}, {"n": None}),
            ("box.w", {"box": {"w": bad_value}}, {"box": {"w": None}}),
            ("parts", {"parts": bad_value}, {"parts": None}),
            (
                "parts.count",
                {"parts": [{"count": bad_value, "name": "a"}]},
                {"parts": [{"count": None, "name": "a"}]},
            ),
        ]
        for path, overrides, expected in variants:
            fields = {
                name: value
                for name, value in (valid_record | expected).items()
                if value is not None
            }
            rescued_value = [bad_value] if path == "parts.count" else bad_value
            cases[json.dumps(valid_record | overrides)] = (
                fields,
                {path: rescued_value},
            )
    parsed = parse(spark, cases)
    assert {
        line: (fields, json.loads(text)) for line, (fields, text) in parsed.items()
    } == cases


def test_malformed_records_are_rescued_verbatim(spark):
    lines = [
        '{"id":"a","box":{"w":1}',
        '{"id":"a"} x',
        '{"id":"a"}}',
        '[{"id":"a"}]',
        "null",
        "x",
    ]
    lines += [
        '{"id":"a"},"box":null',
        '{"id":"a"},"box":{"w":1}',
        '{"id":"a"},"closed":true}',
    ]
    lines += [
        '{"id":"a"},{}',
        '{"id":"a"}]',
        '{"id":"a","n":NaN}',
        '{"id":"a",}',
        '""',
        "[]",
    ]
    assert parse(spark, lines) == {line: ({}, line) for line in lines}


def test_ingests_only_unprocessed_files_regardless_of_mtime(warehouse):
    assert ingest_events(warehouse, 1).count() == 0
    write_landing_file(
        warehouse, "a.json", '{"event_id":"1"}\r\n\n  \n{"event_id":"1"}\nbro\rken'
    )
    ingest_events(warehouse, 2)
    os.utime(
        write_landing_file(warehouse, "b c.json", '{"event_id":"2"}\n'), (1e6, 1e6)
    )
    ingest_events(warehouse, 3)
    ledger_df = build_ingest_ledger(ingest_events(warehouse, 4))
    assert_rows_equal(ledger_df, [("a.json", 2, 3, 1, 1), ("b c.json", 3, 1, 1, 0)])


def test_duplicate_json_keys_keep_last_value(warehouse):
    write_landing_file(
        warehouse, "a.json", '{"event_id":"1","x":1,"event_id":"2","x":2}'
    )
    assert_rows_equal(
        ingest_events(warehouse).select("event_id", "_rescued_data"), [("2", '{"x":2}')]
    )


def test_lineage_distinguishes_same_named_files_by_path(warehouse):
    def make_json_line(event_id, **fields):
        event = make_bronze_event(event_id, **fields)
        return json.dumps({name: event[name] for name in EVENT_FIELDS if name in event})

    write_landing_file(
        warehouse,
        "a 1/part.json",
        "\n".join(
            [
                make_json_line("e1"),
                make_json_line("e2"),
                make_json_line("e2"),
                "{",
                "{}",
            ]
        ),
    )
    write_landing_file(
        warehouse,
        "b/c=2%/part.json",
        "\n".join([make_json_line("e1", truck=None), make_json_line("e3"), '{"x":1}']),
    )
    refresh_clean_events(warehouse)
    lineage_df = file_lineage(warehouse.read(BRONZE), warehouse.read(CLEAN_EVENTS))
    assert_rows_equal(
        lineage_df,
        [("a 1/part.json", 5, 1, 2, 1, 1), ("b/c=2%/part.json", 3, 0, 0, 2, 1)],
    )


@pytest.mark.parametrize(
    "owner, step",
    [(DataFrameWriter, "parquet"), (Folder, "mark"), (Warehouse, "add_partition")],
)
def test_retry_of_uncommitted_batch_creates_no_duplicates(warehouse, owner, step):
    write_landing_file(warehouse, "a.json", '{"event_id":"1"}')
    with stop_after(owner, step):
        ingest_events(warehouse)
    write_landing_file(warehouse, "b.json", '{"event_id":"2"}')
    bronze_df = ingest_events(warehouse)
    assert_rows_equal(bronze_df.select("event_id"), [("1",), ("2",)])
    assert bronze_df.where(col("_ingestion_timestamp").isNull()).isEmpty()


def test_backlog_is_ingested_in_size_limited_batches(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "20")
    warehouse = Warehouse.scratch(session, "maintenance")
    for name in "ab":
        write_landing_file(warehouse, f"{name}.json", json.dumps({"event_id": name}))
    assert_rows_equal(
        ingest_events(warehouse).groupBy(BATCH_ID).count(), [(0, 1), (1, 1)]
    )


def test_running_stream_ingests_new_files(warehouse):
    write_landing_file(warehouse, "a.json", '{"event_id":"1"}')
    original_add_partition = Warehouse.add_partition

    def add_partition_then_land_file(*args):
        original_add_partition(*args)
        write_landing_file(warehouse, "b.json", '{"event_id":"2"}')

    with patch.object(Warehouse, "add_partition", add_partition_then_land_file):
        with stop_after(Warehouse, "add_partition", calls=2):
            ingest_events(warehouse, every="100 milliseconds")
    assert_rows_equal(warehouse.read(BRONZE).select("event_id"), [("1",), ("2",)])


def test_events_round_trip_through_landing_and_ingestion(spark, warehouse, awkward_dir):
    events_df = read_source(spark, awkward_dir, "bronze_events")
    land_events(
        warehouse, create_df(spark, [make_bronze_event("overwritten")], "bronze_events")
    )
    land_events(warehouse, events_df, mode="overwrite")
    bronze_df = ingest_events(warehouse)
    assert_rows_equal(
        bronze_df.select(*EVENT_FIELDS), events_df.select(*EVENT_FIELDS).toArrow()
    )
    assert bronze_df.where(col("_rescued_data").isNotNull()).isEmpty()


def test_ticket_ingestion_preserves_monetary_and_timestamp_precision(
    spark, awkward_dir
):
    warehouse = Warehouse.scratch(spark, "transport")
    tickets_df = read_source(spark, awkward_dir, "haul_trips")
    land_json_lines(
        warehouse, tickets_df.withColumn("lot", col("trip_id") % 20), file_set="lot"
    )
    bronze_df = ingest_tickets(warehouse)
    assert_rows_equal(bronze_df.select(*tickets_df.columns), tickets_df.toArrow())
    assert bronze_df.select("_source_file").distinct().count() == 20


def test_landing_rejects_unsupported_write_mode(spark, warehouse):
    with pytest.raises(ValueError, match="Mode"):
        land_json_lines(warehouse, spark.range(1), mode="ignore")


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_ingested_records_match_reference_json_parser(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql_with_definitions(
        data_dir,
        r"""
        SELECT j ->> 'event_id' AS event_id, j ->> '$.truck.truck_id' AS truck_id,
               try_cast(j ->> '$.weather.temperature_f' AS DOUBLE) AS temperature_f,
               j ->> '$.notes.maintenance_note' AS maintenance_note,
               (j ->> 'relay') IS NOT NULL AS relayed, source_file AS _source_file,
               landed_at AS _ingestion_timestamp
        FROM (SELECT *, try_cast(line_text AS JSON) AS j FROM event_lines)
        WHERE regexp_matches(line_text, '\S')""",
    )
    ingested_df = bronze_ingest(spark, data_dir).select(
        "event_id",
        "truck.truck_id",
        "weather.temperature_f",
        "notes.maintenance_note",
        get_json_object("_rescued_data", "$.relay").isNotNull().alias("relayed"),
        "_source_file",
        "_ingestion_timestamp",
    )
    assert_rows_equal(ingested_df, expected)


def test_field_profiling_handles_mixed_types_and_nested_arrays(spark):
    lines = [
        '{"a":[[{"b":1},{"b":"x"}]],"A":true}',
        '{"a":"text","c":null}',
        '{"a":NaN}',
        '{"a":1',
    ]
    profile_df = profile_json_fields(
        create_df(spark, [(line,) for line in lines], "value string")
    )
    expected = [
        ("a", "array,string", 2),
        ("a.b", "number,string", 1),
        ("A", "boolean", 1),
    ]
    assert_rows_equal(profile_df, expected)
    assert "Arrow" not in get_physical_plan(profile_df)


def test_field_profiling_has_no_depth_limit_and_counts_each_line_once(spark):
    lines = [
        '{"d":' * 40 + "-1e5" + "}" * 40,
        r'{"k1.x" : "\":", "k1":{"x":1.5,"x":false}}',
    ]
    lines += ['{"z":"\\q"}', '{"z":01}', '{"z":1},"y":2']
    profile_df = profile_json_fields(
        create_df(spark, [(line,) for line in lines], "value string")
    )
    expected = [
        (".".join("d" * n), "object" if n < 40 else "number", 1) for n in range(1, 41)
    ]
    assert_rows_equal(
        profile_df,
        [*expected, ("k1", "object", 1), ("k1.x", "boolean,number,string", 1)],
    )


def test_inferred_schema_includes_rare_fields_and_is_case_sensitive(
    spark, warehouse, tmp_path
):
    write_landing_file(
        warehouse, "a.json", '{"id":1}\n' * 50 + 'broken\n{"ID":"x","rare":{"n":2}}'
    )
    export_with_inferred_schema(spark, warehouse.raw_folder(), str(tmp_path / "out"))
    exported = pq.read_table(tmp_path / "out")
    non_null_counts = {
        name: len(exported[name].drop_null()) for name in exported.schema.names
    }
    assert non_null_counts == {"ID": 1, "id": 50, "rare": 1}
