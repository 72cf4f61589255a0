"""Test that every job with an SQL definition returns the same rows as that definition."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from haulyard.definitions import sql_definitions
from haulyard.jobs import JOBS
from tests.support import assert_rows_equal, run_sql_with_definitions

DEFINED_JOBS = [name for name in JOBS if name in sql_definitions()]

# Maps each dataset fixture name to the SparkSession fixture it runs with.
SESSION_FIXTURE_BY_DATASET = {
    "sample_dir": "spark",
    "awkward_dir": "spread_spark",
    "empty_dir": "spark",
}


@pytest.fixture(scope="module", params=SESSION_FIXTURE_BY_DATASET)
def runs(request):
    """Run the selected jobs in a thread pool, and yield the source directory and their futures."""
    data_dir = request.getfixturevalue(request.param)
    spark = request.getfixturevalue(SESSION_FIXTURE_BY_DATASET[request.param])
    tests = [item for item in request.session.items if item.module is request.module]
    cases = [test.callspec.params for test in tests]
    selected_jobs = [case["name"] for case in cases if case["runs"] == request.param]

    def run_job(name):
        return JOBS[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield data_dir, {name: pool.submit(run_job, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_definition(runs, name):
    data_dir, futures = runs
    assert_rows_equal(
        futures[name].result(),
        run_sql_with_definitions(data_dir, sql_definitions()[name]),
    )
