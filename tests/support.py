"""Helpers for building small test tables and comparing results with their SQL definitions."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from haulyard.definitions import build_standalone_query
from haulyard.sources.inputs import source_path
from haulyard.sources.schemas import SOURCE_SCHEMAS
from haulyard.sources.warehouse import Warehouse
from haulyard.streaming.runner import build_file_stream_reader


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def create_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    """Create an Arrow table from rows and a DDL schema; missing fields are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def create_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from rows; `schema` is a DDL string or the name of a source table."""
    schema = SOURCE_SCHEMAS.get(schema, schema)
    struct = StructType.fromDDL(schema)
    records = (
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    )
    return spark.createDataFrame(create_arrow_table(records, schema), struct)


def write_sources(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all source tables to `data_dir`; omitted tables are written empty."""
    for name, schema in SOURCE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            source_path(str(data_dir), name),
        )
    return str(data_dir)


def ingest_and_run_stream(
    warehouse: Warehouse, run_stream: Callable, rows: Iterable[dict]
) -> DataFrame:
    """Append bronze rows to the landing directory and run the stream from its checkpoint."""
    landing_dir = warehouse.raw_folder("inbox")
    create_df(warehouse.spark, rows, "bronze_events").coalesce(2).write.mode(
        "append"
    ).parquet(landing_dir)
    stream_df = (
        build_file_stream_reader(warehouse.spark)
        .schema(SOURCE_SCHEMAS["bronze_events"])
        .parquet(landing_dir)
    )
    return run_stream(warehouse, stream_df)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the source tables."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            connection.read_parquet(source_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def run_sql_with_definitions(data_dir: str, query: str) -> pa.Table:
    """Like `run_sql`, but the query may also reference the SQL definitions."""
    return run_sql(data_dir, build_standalone_query(query))


def _normalize_value(value: object) -> object:
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return (
        exact_values,
        [round(value, 6) for value in row if isinstance(value, float)],
        repr(row),
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows in a deterministic order, with timestamps normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        (tuple(map(_normalize_value, row.values())) for row in table.to_pylist()),
        key=_sort_key,
    )


def _get_schema_string(result: DataFrame | pa.Table) -> str:
    is_dataframe = isinstance(result, DataFrame)
    return (
        result.schema if is_dataframe else from_arrow_schema(result.schema)
    ).simpleString()


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match in any order; also compare schemas if `expected` is an Arrow table."""
    if isinstance(expected, pa.Table):
        assert _get_schema_string(result) == _get_schema_string(expected), (
            _get_schema_string(result),
            _get_schema_string(expected),
        )
        expected = collect_sorted_rows(expected)
    actual = collect_sorted_rows(result)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        if row != expected_row:
            approx_values = (
                pytest.approx(v, 1e-9, 1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert row == tuple(approx_values), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stop_after(owner: object, method: str, calls: int = 1) -> Iterator[None]:
    """Simulate a crash after `method` completes `calls` times, and expect the block to raise."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def call_then_raise(*args: object, **kwargs: object) -> object:
        result = original(*args, **kwargs)
        if next(call_counter) == calls:
            raise RuntimeError("simulated stop")
        return result

    expect_failure = pytest.raises(Exception, match="simulated stop")
    with patch.object(owner, method, call_then_raise), expect_failure:
        yield


def make_bronze_event(
    event_id: str | None, ingested: str = "2025-03-01", **fields: object
) -> dict:
    """Build a valid bronze row for truck T1; `fields` override the defaults."""
    return {
        "event_id": event_id,
        "event_type": "INSPECTION",
        "event_timestamp": "2025-03-01T00:00:00Z",
        "truck": {"truck_id": "T1"},
        "location": {"site_id": "S1"},
        "_ingestion_timestamp": parse_utc(ingested),
        "_source_file": "events.json",
        **fields,
    }


def make_failure_event(
    event_id: str,
    failure_id: str,
    at: str = "2025-03-01",
    severity: str = "LOW",
    **fields: object,
) -> dict:
    details = {
        "failure_id": failure_id,
        "failure_timestamp": at,
        "failure_type": "TIRE",
    }
    event_fields = {"event_type": "FAILURE", "event_timestamp": at}
    return make_bronze_event(
        event_id,
        **{**event_fields, "failure": {**details, "severity": severity}, **fields},
    )


def make_repair_event(
    event_id: str, failure_id: str, end: str = "2025-03-02", **fields: object
) -> dict:
    details = {
        "repair_id": f"r-{event_id}",
        "addresses_failure_id": failure_id,
        "repair_start_timestamp": "2025-03-01",
        "repair_end_timestamp": end,
    }
    return make_bronze_event(
        event_id, **{"event_type": "REPAIR", "repair": details, **fields}
    )
