"""Job registry. Each job takes a SparkSession and a source directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from haulyard.fleet import jobs as fleet
from haulyard.maintenance.jobs import audits, ingest, layers, reports
from haulyard.ml import jobs as ml
from haulyard.plans import jobs as refreshes
from haulyard.streaming import jobs as streams
from haulyard.transport import jobs as transport

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (
        refreshes,
        ingest,
        layers,
        audits,
        reports,
        fleet,
        transport,
        streams,
        ml,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
