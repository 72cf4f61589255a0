"""Compute the time covered by overlapping intervals defined by `started_at` and `ended_at`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    transform,
    trunc,
    unix_date,
    when,
)

from haulyard.functions.times import (
    last_date_before,
    micros_between,
    utc_date,
    utc_midnight,
)
from haulyard.operators.ordered import sort_into_slices, with_preceding_max


def _split_by_period(
    intervals: DataFrame, name: str, periods: Column, next_period: Column
) -> DataFrame:
    return intervals.withColumn(name, explode(periods)).withColumns(
        {
            "started_at": greatest("started_at", utc_midnight(name)),
            "ended_at": least("ended_at", utc_midnight(next_period)),
        }
    )


def split_by_day(intervals: DataFrame, name: str) -> DataFrame:
    """Split each interval into one row per UTC day, with the date in column `name`."""
    first_day = utc_date("started_at")
    last_day = last_date_before("ended_at")
    days = sequence(unix_date(first_day), unix_date(last_day))
    return _split_by_period(
        intervals, name, transform(days, date_from_unix_date), date_add(name, 1)
    )


def split_by_month(intervals: DataFrame, name: str) -> DataFrame:
    """Split each interval into one row per UTC month, with the month start in column `name`."""
    first_month = trunc(utc_date("started_at"), "month")
    months = sequence(
        first_month, last_date_before("ended_at"), expr("INTERVAL 1 MONTH")
    )
    return _split_by_period(intervals, name, months, add_months(name, 1))


def with_max_prior_end(
    intervals: DataFrame, keys: Sequence[str], id_col: str, **subsets: Column
) -> DataFrame:
    """Add `reach`, the maximum end time of the key's preceding intervals, ordered by start time.

    An interval that starts after `reach` follows a gap, and only the part of an interval after
    `reach` adds coverage. Each named condition in `subsets` adds a column with the same maximum
    over only the intervals that match it.
    """
    subset_ends = {
        name: when(condition, col("ended_at")) for name, condition in subsets.items()
    }
    slices = sort_into_slices(intervals, keys, ["started_at", id_col])
    return with_preceding_max(slices, keys, reach=col("ended_at"), **subset_ends)


def non_overlapping_micros(prior_end_col: str = "reach") -> Column:
    """Return the microseconds not covered by preceding intervals, so sums count overlaps once."""
    return greatest(
        micros_between(greatest("started_at", prior_end_col), "ended_at"), lit(0)
    )


def gap_micros() -> Column:
    """Return the gap before an interval in microseconds, or 0 for a key's first interval."""
    return greatest(micros_between("reach", "started_at"), lit(0))


def with_run_start(intervals: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add the start of each contiguous run (gaps and islands) to `with_max_prior_end` output."""
    run_start = when(col("reach").isNull() | (gap_micros() > 0), col("started_at"))
    return with_preceding_max(intervals, keys, **{name: run_start}).withColumn(
        name, coalesce(run_start, name)
    )
