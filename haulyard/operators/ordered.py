"""Skew-resistant row numbers, running totals, running maxima and as-of joins.

A window shuffles all rows of a key to one task, and an unpartitioned window does so for the whole
table. These operators use a distributed sort instead, which splits even a single key into range
partitions (slices) of roughly equal size. The slice count grows with the data while slice size
stays bounded. Each slice is processed by its own task and combined with the aggregate of the
preceding slices, taken from a summary that has one row per slice and is small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    desc_nulls_first,
    expr,
    greatest,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from haulyard.functions.numbers import or_zero
from haulyard.operators.lineage import checkpoint, materialize, temporary_results

SLICE = "_slice"
POSITION = "_position"

# Approximate maximum number of rows per slice, which bounds memory use per task.
SLICE_ROWS_SETTING = "spark.haulyard.rowsPerSlice"
DEFAULT_SLICE_ROWS = 500_000

# Metadata key on the slice column that stores the slice count.
_N_SLICES = "n_slices"

# A position encodes the slice ID in its upper bits and the row offset in its lower 33 bits.
_POSITIONS_PER_SLICE = 2**33


def sort_into_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort by `keys`, then `order_by`, and add a slice ID and an increasing position to each row.

    End `order_by` with a unique column: tied rows cannot be split across slices. The result is
    checkpointed because range boundaries are sampled and must not change between reads.
    """
    spark = df.sparkSession
    sort_cols = [*keys, *order_by]
    rows_per_slice = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    with temporary_results():
        input_df = materialize(df)
        min_slices = -(-input_df.count() // rows_per_slice)
        if min_slices <= 1:
            return _with_slice_and_position(input_df.orderBy(*sort_cols))
        n_slices = max(min_slices, spark.sparkContext.defaultParallelism)
        sorted_df = input_df.repartitionByRange(
            n_slices, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        return _with_slice_and_position(sorted_df).withMetadata(
            SLICE, {_N_SLICES: n_slices}
        )


def repartition_by_slice(slices: DataFrame) -> DataFrame:
    """Repartition `sort_into_slices` output to one partition per slice for window functions.

    Hash partitioning would assign several slices to the same task.
    """
    n_slices = slices.schema[SLICE].metadata.get(_N_SLICES)
    return slices.repartitionById(n_slices, SLICE) if n_slices else slices


def _with_slice_and_position(sorted_df: DataFrame) -> DataFrame:
    index_cols = {SLICE: spark_partition_id(), POSITION: monotonically_increasing_id()}
    return checkpoint(sorted_df.withColumns(index_cols))


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Prepend column `name` with a global, consecutive, 1-based row number sorted by `order_by`."""
    slices = _with_slice_and_position(df.orderBy(*order_by))
    # Collects only one row per slice to the driver.
    sizes = dict(slices.groupBy(SLICE).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    slice_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        col(SLICE)
    ]
    row_number = slice_offset + col(POSITION) % _POSITIONS_PER_SLICE + 1
    return slices.select(row_number.alias(name), *df.columns)


def with_running_totals(slices: DataFrame, **values: Column) -> DataFrame:
    """Add a global running total of each named, non-null value to `sort_into_slices` output."""
    window = (
        Window.partitionBy(SLICE)
        .orderBy(POSITION)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_slices = _earlier(Window.orderBy(SLICE))
    prior_totals = struct(
        *(or_zero(F.sum(n).over(prior_slices)).alias(n) for n in values)
    )
    carry_df = (
        slices.groupBy(SLICE)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(SLICE, prior_totals.alias("_carry"))
    )
    result = repartition_by_slice(slices).withColumns(
        {n: F.sum(v).over(window) for n, v in values.items()}
    )
    totals = {name: col("_carry")[name] + col(name) for name in values}
    return result.join(broadcast(carry_df), SLICE).withColumns(totals).drop("_carry")


def with_preceding_max(
    slices: DataFrame, keys: Sequence[str], **values: Column
) -> DataFrame:
    """Add the maximum of each named value over the preceding rows with the same key.

    `slices` must come from `sort_into_slices` with the same `keys`. Null values are ignored, the
    first row of each key gets null, and null keys are grouped like any other key.
    """
    prior_rows = _earlier(Window.partitionBy(SLICE, *keys).orderBy(POSITION))
    maxima = {name: F.max(value).over(prior_rows) for name, value in values.items()}
    result = repartition_by_slice(slices).withColumns(maxima)

    # Slices are sorted by key, so the maximum (key, value) pair over all preceding slices
    # belongs to the only key that can continue into the current slice.
    key = struct(*keys)
    slice_maxima = slices.groupBy(SLICE).agg(
        *(
            F.max(struct(key.alias("key"), v.alias("value"))).alias(n)
            for n, v in values.items()
        )
    )
    prior_slices = _earlier(Window.orderBy(SLICE))
    prior_maxima = struct(
        *(F.max(name).over(prior_slices).alias(name) for name in values)
    )
    carry_df = slice_maxima.select(SLICE, prior_maxima.alias("_carry"))

    def merge_prior_max(name: str) -> Column:
        carry = col("_carry")[name]
        return greatest(col(name), when(carry["key"].eqNullSafe(key), carry["value"]))

    return (
        result.join(broadcast(carry_df), SLICE)
        .withColumns({name: merge_prior_max(name) for name in values})
        .drop("_carry")
    )


def with_preceding_value(
    slices: DataFrame, keys: Sequence[str], name: str, value: Column
) -> DataFrame:
    """Add the last non-null `value` from the preceding rows with the same key."""
    indexed_value = when(value.isNotNull(), struct(POSITION, value.alias("value")))
    return with_preceding_max(slices, keys, **{name: indexed_value}).withColumn(
        name, col(name)["value"]
    )


def asof_join(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    candidate_time: str,
    forward: bool = False,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Left join each probe row to the nearest strictly earlier candidate with the same key.

    With `forward`, match the nearest strictly later candidate. Ties on time are resolved by the
    smallest `tie_break` values. Unmatched probes are kept with nulls; null keys and times never
    match. Both sides are unioned and sorted, which avoids generating probe-candidate pairs.
    """
    value_cols = [column for column in candidates.columns if column not in keys]
    valid_candidates = candidates.dropna(subset=[*keys, candidate_time]).select(
        *keys, col(candidate_time).alias("_time"), struct(*value_cols).alias("_offer")
    )
    unioned = probes.withColumn("_time", col(probe_time)).unionByName(
        valid_candidates, allowMissingColumns=True
    )
    order_by = [
        desc_nulls_first("_time") if forward else asc_nulls_first("_time"),
        col("_offer").isNotNull(),
        *(col("_offer")[column].desc() for column in tie_break),
        xxhash64(*unioned.columns),
    ]
    matched = with_preceding_value(
        sort_into_slices(unioned, keys, order_by), keys, "_match", col("_offer")
    )
    return matched.where(col("_offer").isNull()).select(*probes.columns, "_match.*")
