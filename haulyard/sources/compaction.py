"""Compaction of the small files left by incremental loads into monthly partitions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, create_map, lit, pmod, trunc, xxhash64
from pyspark.sql.types import DateType

from haulyard.functions.times import utc_month
from haulyard.sources.editions import Layer, StoredTable
from haulyard.sources.files import Folder
from haulyard.sources.inputs import create_summary_df
from haulyard.sources.warehouse import Table, Warehouse

DEFAULT_FILE_BYTES = 128 * 1024**2

_UNDATED = "undated"
# A partition's compressed size is only known after writing, so it may need another pass.
_MAX_PASSES = 4


def compact(
    warehouse: Warehouse,
    table: Table,
    time_column: str,
    target_file_bytes: int = DEFAULT_FILE_BYTES,
) -> None:
    """Compact a table into time-sorted files of about `target_file_bytes`, by UTC month.

    A partition is rewritten only if it has new rows or its files are far from the target size.
    After upserts, all partitions are rewritten to drop superseded rows. The table's rows, name,
    comment and medallion layer are preserved, and the new files replace the old ones atomically.
    """
    stored = warehouse.stored(table)
    if not stored.latest:
        raise LookupError(f"{warehouse.full_name(table.name)} has not been written yet")
    month_col = _month_partition(stored, time_column)
    layout = f"{time_column} {target_file_bytes}"
    layers = stored.latest.layers
    skip_size_check = bool(layers) and layers[0].layout == layout
    for _ in range(_MAX_PASSES):
        partitions, uncompacted = _get_layout(stored, time_column)
        file_sizes = {
            m: (stored.folder / folder).data_file_sizes()
            for m, folder in partitions.items()
        }
        rewrite_bytes = {
            m: sum(s)
            for m, s in file_sizes.items()
            if not (skip_size_check or _is_well_sized(s, target_file_bytes))
        }
        # Collects only one row per month to the driver.
        new_row_counts = (
            dict(stored.read(uncompacted).groupBy(month_col).count().collect())
            if uncompacted
            else {}
        )
        bytes_per_row = sum(layer.n_bytes for layer in uncompacted) / max(
            sum(new_row_counts.values()), 1
        )
        rewrite_bytes |= {
            m: sum(file_sizes.get(m, [])) + n * bytes_per_row
            for m, n in new_row_counts.items()
        }
        if not (rewrite_bytes or uncompacted):
            return
        rows = stored.read(uncompacted).union(
            stored.scan([partitions[m] for m in rewrite_bytes if m in partitions])
        )
        n_files = {
            m: math.ceil(n_bytes / target_file_bytes)
            for m, n_bytes in rewrite_bytes.items()
        }
        write_partitions = partial(
            _write_month_partitions,
            rows.withColumn("_month", month_col),
            time_column,
            n_files,
        )
        unchanged_folders = [
            folder for m, folder in partitions.items() if m not in rewrite_bytes
        ]
        stored.rearrange(
            lambda snapshot_dir: [
                _build_layer(
                    stored,
                    [*unchanged_folders, *write_partitions(snapshot_dir)],
                    layout,
                )
            ]
        )
        skip_size_check = False


def read_month(
    warehouse: Warehouse, table: Table, time_column: str, month: date
) -> DataFrame:
    """Read the UTC month containing the given date, pruning partitions if the table is compacted."""
    stored = warehouse.stored(table)
    month_start = str(month.replace(day=1))
    partitions, uncompacted = _get_layout(stored, time_column)
    compacted_df = stored.scan(
        [partitions[month_start]] if month_start in partitions else []
    )
    return compacted_df.union(
        stored.read(uncompacted).where(
            _month_partition(stored, time_column) == month_start
        )
    )


def files_by_month(warehouse: Warehouse, table: Table, time_column: str) -> DataFrame:
    """Return the data file count and total bytes for each month of a compacted table."""
    stored = warehouse.stored(table)
    partitions, _ = _get_layout(stored, time_column)
    file_sizes = {
        month: (stored.folder / folder).data_file_sizes()
        for month, folder in partitions.items()
    }
    stats_df = create_summary_df(
        warehouse.spark,
        [(month, len(sizes), sum(sizes)) for month, sizes in file_sizes.items()],
        "month_start string, file_count bigint, byte_count bigint",
    )
    return stats_df.withColumn("month_start", col("month_start").try_cast("date"))


def _month_partition(stored: StoredTable, column: str) -> Column:
    is_date = isinstance(stored.schema[column].dataType, DateType)
    month_start = trunc(column, "month") if is_date else utc_month(column)
    return coalesce(month_start.cast("string"), lit(_UNDATED))


def _get_layout(
    stored: StoredTable, time_column: str
) -> tuple[dict[str, str], list[Layer]]:
    """Return the folder of each month compacted on `time_column`, and the uncompacted layers."""
    layers = list(stored.latest.layers)
    has_upserts = stored.table.key and len(layers) > 1
    if (
        has_upserts
        or not layers
        or (layers[0].layout or "").rpartition(" ")[0] != time_column
    ):
        return {}, layers
    return {folder.rpartition("=")[2]: folder for folder in layers[0].folders}, layers[
        1:
    ]


def _is_well_sized(sizes: list[int], target_file_bytes: int) -> bool:
    return (
        len(sizes) <= 1 + 2 * sum(sizes) / target_file_bytes
        and max(sizes) <= 2 * target_file_bytes
    )


def _build_layer(stored: StoredTable, folders: list[str], layout: str) -> Layer:
    n_bytes = sum((stored.folder / folder).size() for folder in folders)
    return Layer(folders, n_bytes, layout=layout)


def _write_month_partitions(
    rows: DataFrame, time_column: str, n_files: Mapping[str, int], place: Folder
) -> list[str]:
    """Write each month's rows evenly across its files and return the partition folders.

    Each file gets its own task; hash partitioning would assign several files to some tasks.
    """
    if not n_files:
        return []

    def lookup_by_month(values: Iterable[int]) -> Column:
        map_args = (lit(value) for pair in zip(n_files, values) for value in pair)
        return create_map(*map_args)[col("_month")]

    partition_id = lookup_by_month(accumulate(n_files.values(), initial=0)) + col(
        "_file"
    )
    (
        rows.withColumn(
            "_file", pmod(xxhash64(*rows.columns), lookup_by_month(n_files.values()))
        )
        .repartitionById(sum(n_files.values()), partition_id.cast("int"))
        .sortWithinPartitions("_month", "_file", time_column)
        .write.parquet(place.path, partitionBy=["_month", "_file"])
    )
    return [
        f"{place.name}/{name}" for name in place.names() if name.startswith("_month=")
    ]
