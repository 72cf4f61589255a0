"""Helpers for reading tables as streams and running checkpointed streaming queries."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from haulyard.sources.files import Folder
from haulyard.sources.inputs import source_path
from haulyard.sources.schemas import SOURCE_SCHEMAS
from haulyard.sources.warehouse import Table, Warehouse

# A backlog is processed in micro-batches of about this many bytes, each committed separately.
BATCH_BYTES_SETTING = "spark.haulyard.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 64 * 1024**3

_query_start_lock = threading.Lock()


def build_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Build a stream reader that processes every file once, regardless of its age."""
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d", recursiveFileLookup=True
    )


def read_source_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table as a file stream."""
    # A file stream needs a directory or a glob pattern, and the table may be a single file.
    escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", source_path(data_dir, name))
    return (
        build_file_stream_reader(spark)
        .schema(SOURCE_SCHEMAS[name])
        .parquet(f"{escaped_path[:-1]}[{escaped_path[-1]}]")
    )


def read_table_stream(warehouse: Warehouse, table: Table) -> DataFrame:
    """Stream a bronze table's files. They are never replaced, so a missing file is an error."""
    schema = warehouse.read(table).drop(table.partition_by).schema
    return (
        build_file_stream_reader(warehouse.spark)
        .schema(schema)
        .parquet(warehouse.table_folder(table))
    )


def has_checkpoint(warehouse: Warehouse, job_name: str) -> bool:
    """Return whether a job has a checkpoint to resume from."""
    return Folder(warehouse.spark, warehouse.checkpoint_folder(job_name)).exists()


def run_micro_batches(
    warehouse: Warehouse,
    job_name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Call `process_batch` on each micro-batch, resuming from the job's checkpoint.

    An interrupted batch is replayed with the same batch id, so `process_batch` must be idempotent.
    The query stops once it has caught up, unless `every` sets a trigger interval such as
    "1 minute". `settings` are Spark config defaults for this query; session values take precedence.
    """
    writer = stream.writeStream.foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", warehouse.checkpoint_folder(job_name))
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = _start_query(stream.sparkSession, writer, settings or {})
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, defaults: Mapping[str, str]
) -> StreamingQuery:
    """Start a query with `defaults` set temporarily, as it copies the session config on start."""
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
