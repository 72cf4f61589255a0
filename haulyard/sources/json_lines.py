"""Write raw JSON Lines files and ingest each line exactly once."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, unix_micros

from haulyard.sources.rescue import DUPLICATE_KEY_SETTINGS, parse_with_rescue
from haulyard.sources.warehouse import Table, Warehouse
from haulyard.streaming.runner import (
    has_checkpoint,
    build_file_stream_reader,
    run_micro_batches,
)

BATCH_ID = "_batch_id"
RUN_NUMBER = "_run_number"

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_REPLAY_PATH_PATTERN = r"/replay=(-?\d+)_([^/]*)/[^/]+$"


def land_json_lines(
    warehouse: Warehouse,
    df: DataFrame,
    subfolder: str = "events",
    mode: str = "append",
    file_set: str | None = None,
) -> str:
    """Write `df` as JSON Lines to the domain's raw folder and return the folder path.

    `file_set` names an optional partition column, which is omitted from the JSON records.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"Mode must be 'append' or 'overwrite', not {mode!r}")
    folder = warehouse.raw_folder(subfolder)
    writer = df.write.mode(mode).options(
        **_TIMESTAMP_OPTIONS, partitionOverwriteMode="static"
    )
    writer.save(folder, format="json", partitionBy=file_set)
    return folder


def replay_archived_lines(warehouse: Warehouse, lines_df: DataFrame) -> str:
    """Restore archived lines as files in the raw folder and return the folder path.

    `lines_df` has `source_file`, `line_number`, `landed_at` and `line_text`. Each file becomes a
    partition named after its landing time and original name, which ingestion records as metadata.
    A very large file is split into multiple part files, written by separate tasks.
    """
    replay_key = concat_ws("_", unix_micros("landed_at"), "source_file").alias("replay")
    (
        lines_df.select(replay_key, "line_number", "line_text")
        .hint("rebalance", "replay")
        .sortWithinPartitions("replay", "line_number")
        .drop("line_number")
        .write.mode("append")
        .partitionBy("replay")
        .text(warehouse.raw_folder())
    )
    return warehouse.raw_folder()


def _url_decode_sql(expr: str) -> str:
    return f"url_decode(replace({expr}, '+', '%2B'))"


def _ingestion_metadata_columns(folder: str) -> list[str]:
    """Build SQL for the ingestion timestamp and the source file path relative to `folder`.

    Replayed files keep their original landing time and name.
    """
    depth = len(re.findall("[^/]+", folder))
    path = f"regexp_replace(_metadata.file_path, '^(?:[^/]+/+){{{depth}}}', '')"
    is_replay = f"_metadata.file_path RLIKE r'{_REPLAY_PATH_PATTERN}'"
    landed_at = f"regexp_extract(_metadata.file_path, r'{_REPLAY_PATH_PATTERN}', 1)"
    name = f"regexp_extract(_metadata.file_path, r'{_REPLAY_PATH_PATTERN}', 2)"
    ingested_at = (
        f"IF({is_replay}, timestamp_micros(bigint({landed_at})), current_timestamp())"
    )
    # The name is URL-encoded twice: as a partition value, and again as part of a URI.
    file = f"IF({is_replay}, {_url_decode_sql(_url_decode_sql(name))}, {_url_decode_sql(path)})"
    return [f"{ingested_at} AS _ingestion_timestamp", f"{file} AS _source_file"]


def ingest_json_lines(
    warehouse: Warehouse,
    table: Table,
    schema: str,
    run_number: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append the non-blank lines of all new raw files to a bronze table, and return the table.

    The checkpoint tracks the files in each micro-batch, and each batch writes its own partition.
    A batch retried after an interruption only completes that partition, so no line is lost or
    duplicated. `_source_file` is the file path relative to the raw folder, and `run_number` is a
    caller-supplied label for the rows ingested by this run.
    """
    warehouse.make_folders()
    lines_df = (
        build_file_stream_reader(warehouse.spark)
        .text(warehouse.raw_folder(), lineSep="\n")
        .where(col("value").rlike(r"\S"))
        .selectExpr("value", *_ingestion_metadata_columns(warehouse.raw_folder()))
    )
    df = parse_with_rescue(lines_df, schema).withColumn(
        RUN_NUMBER, lit(run_number).cast("int")
    )
    warehouse.ensure(table, df.withColumn(BATCH_ID, lit(0)).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.add_partition(table, batch_id, batch_df)

    if warehouse.has_partition(table, 0) and not has_checkpoint(warehouse, table.name):
        raise ValueError(
            f"{table.name} holds batches, but the checkpoint of its ingest is missing"
        )
    run_micro_batches(
        warehouse, table.name, df, write_batch, every, DUPLICATE_KEY_SETTINGS
    )
    return warehouse.read(table)


def bootstrap_bronze_table(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    """Initialize a bronze table with rows ingested elsewhere, stored as batch -1."""
    warehouse.add_partition(table, -1, df.withColumn(RUN_NUMBER, lit(None).cast("int")))
