"""Spark session defaults, broadcast join thresholds and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance and housekeeping settings. None of them affects results.
DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # No session loads its own classes, so all sessions can share generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size, which wide event rows would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
}

_BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_SETTING = "spark.sql.adaptive.autoBroadcastJoinThreshold"
_STATIC_BROADCAST_THRESHOLD_BYTES = 128 * 1024


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("haulyard").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit automatic broadcasts to join inputs that are tiny or sized at runtime.

    Spark estimates a narrow projection of a wide Parquet table as its share of the compressed
    bytes, which can be 1% of its in-memory size. The session's threshold is therefore applied to
    the runtime statistics from adaptive query execution (AQE) instead.
    """
    threshold, overrides = spark._jconf.autoBroadcastJoinThreshold(), {}
    if threshold > _STATIC_BROADCAST_THRESHOLD_BYTES:
        aqe_threshold = spark.conf.get(_AQE_BROADCAST_THRESHOLD_SETTING, str(threshold))
        overrides = {
            _AQE_BROADCAST_THRESHOLD_SETTING: aqe_threshold,
            _BROADCAST_THRESHOLD_SETTING: _STATIC_BROADCAST_THRESHOLD_BYTES,
        }
    original_settings = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle."""
    # Each job needs its own copy of the local properties, where Spark tracks the running query.
    targets = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
