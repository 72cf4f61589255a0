"""Dashboard streaming jobs that process all available bronze files in a source data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulyard.sources.warehouse import Warehouse
from haulyard.streaming import monitors
from haulyard.streaming.runner import read_source_stream


def _warehouse_and_events(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, DataFrame]:
    warehouse = Warehouse.of_session(spark, "maintenance")
    return warehouse, read_source_stream(spark, data_dir, "bronze_events")


def stream_site_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and critical failure events per site in hourly event-time windows."""
    return monitors.keep_site_counts_current(*_warehouse_and_events(spark, data_dir))


def stream_failure_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming failures to their repairs and compute the downtime of each pair."""
    return monitors.keep_downtime_pairs_current(*_warehouse_and_events(spark, data_dir))


def stream_repeat_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trucks with repeated failures of the same type within a week."""
    return monitors.keep_failure_bursts_current(*_warehouse_and_events(spark, data_dir))
