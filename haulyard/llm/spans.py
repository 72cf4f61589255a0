"""Merge half-open intervals within a document in linear time after sorting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    get,
    size,
    sort_array,
    struct,
    zip_with,
)

from haulyard.llm.corpus import KEY_COLUMNS

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def _zip_spans(starts: Column, stops: Column) -> Column:
    return zip_with(
        starts,
        stops,
        lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
    )


def merge_spans(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent [`start`, `stop`) intervals into sorted `spans` per key.

    With starts and stops sorted separately, a gap occurs wherever a start exceeds the previous
    stop. A document must not have more intervals than positions, so that its group size is bounded
    by its length.
    """
    starts, stops = col("starts"), col("stops")
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(stops, i - 1))
    )
    merged_stops = F.filter(
        stops, lambda stop, i: (i == size(stops) - 1) | (stop < get(starts, i + 1))
    )
    return (
        intervals.groupBy(*KEY_COLUMNS)
        .agg(
            sort_array(collect_list("start")).alias("starts"),
            sort_array(collect_list("stop")).alias("stops"),
        )
        .select(*KEY_COLUMNS, _zip_spans(merged_starts, merged_stops).alias("spans"))
    )


def coalesce_spans(spans: Column) -> Column:
    """Replace null with an empty array of spans."""
    return coalesce(spans, array().cast(SPANS_TYPE))


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps around merged spans in [0, `length`); the first and last may be empty."""
    return _zip_spans(
        array_prepend(spans["stop"], 0), array_append(spans["start"], length)
    )
