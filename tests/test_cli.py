"""Test the CLI end to end, from raw file ingestion to warehouse tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from haulyard.cli import main
from haulyard.jobs import JOBS
from haulyard.maintenance.bronze import land_events
from haulyard.sources.warehouse import SESSION_CATALOG, Warehouse
from tests.support import (
    assert_rows_equal,
    make_failure_event,
    create_df,
    make_repair_event,
)


def test_lists_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS) and all(descriptions.values())


def test_every_job_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"- `{name}`:" not in guide] == []


def test_rejects_unknown_domain(tmp_path):
    with pytest.raises(SystemExit):
        main(["refresh", "payroll", "--root", str(tmp_path)])


def test_commands_with_same_root_share_warehouse(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    root_args = ["--root", str(tmp_path)]
    data_args = ["--data", awkward_dir]
    events = [
        make_failure_event("a", "f1"),
        make_failure_event("b", "f2"),
        make_repair_event("r", "f1"),
    ]
    warehouse = Warehouse(session, SESSION_CATALOG, "maintenance", str(tmp_path))
    land_events(warehouse, create_df(session, events, "bronze_events"))

    main(["ingest", "maintenance", *root_args], session)
    main(["stream", "open-failures", *root_args], session)
    time_column_args = ["--by", "failure_timestamp"]
    main(
        ["compact", "maintenance", "open_failures_live", *time_column_args, *root_args],
        session,
    )
    main(["train", *root_args, *data_args], session)
    main(["score", *root_args, *data_args, "--date", "2025-12-01"], session)
    main(
        ["run", "dim_truck", *root_args, *data_args, "--output", str(tmp_path / "out")],
        session,
    )

    assert_rows_equal(
        session.table("maintenance.open_failures_live").select("failure_id"), [("f2",)]
    )
    assert session.table("maintenance.equipment_failure_predictions").count() == 10
    exported_df = session.read.parquet(str(tmp_path / "out"))
    assert_rows_equal(session.table("maintenance.dim_truck"), exported_df.toArrow())
