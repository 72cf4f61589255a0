"""Streams for the operations dashboard: hourly counts, downtime pairs and failure bursts.

Duplicate deliveries are ignored and corrections do not retract earlier rows. Late data is always
accepted, so no watermark could expire any state. State is therefore stored in tables, and each
batch reads only the buckets it needs. Each `keep_` function takes a stream of bronze rows and
returns the stored table once the stream has caught up; with `every` it keeps running.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from haulyard.functions.times import (
    MICROS_PER_HOUR,
    SECONDS_PER_HOUR,
    hours_between,
    micros_between,
)
from haulyard.maintenance import silver
from haulyard.operators.joins import join_aggregate
from haulyard.sources.upsert import BatchWriter
from haulyard.sources.warehouse import Warehouse
from haulyard.streaming.runner import run_micro_batches
from haulyard.streaming.tables import (
    BURST_KEY,
    COUNTED_EVENTS,
    DOWNTIME_PAIRS,
    FAILURE_AND_REPAIR_TIMES,
    FAILURE_BURSTS,
    FAILURE_RUNS,
    FAILURE_SIGHTINGS,
    SITE_FAILURE_HOURS,
    SITE_HOUR_KEY,
)

MAX_DOWNTIME_HOURS = 720
BURST_GAP_HOURS = 168

_RUN_COLUMNS = (*BURST_KEY, "first_failure", "last_failure")


def _flatten_events_with_ids(bronze: DataFrame) -> DataFrame:
    """Flatten bronze events and drop rows with a null `event_id` or `truck_id`."""
    return silver.flatten_events(bronze).dropna(subset=["event_id", "truck_id"])


def _time_bin(timestamp_col: str, hours: int) -> Column:
    return floor(unix_seconds(timestamp_col) / (hours * SECONDS_PER_HOUR))


def countable_events(bronze: DataFrame) -> DataFrame:
    """Return each failure event with its site and hour, plus an `as_critical` row if critical."""
    critical_flags = when(col("severity") == "CRITICAL", lit([False, True])).otherwise(
        lit([False])
    )
    return (
        _flatten_events_with_ids(bronze)
        .where(silver.IS_FAILURE)
        .dropna(subset=["location_site_id", "event_timestamp"])
        .select(
            col("location_site_id").alias("site_id"),
            F.window("event_timestamp", "1 hour")["start"].alias("window_start"),
            "event_id",
            explode(critical_flags).alias("as_critical"),
        )
    )


def hourly_site_counts(
    events: DataFrame, previous_counts: DataFrame | None = None
) -> DataFrame:
    """Count deduplicated `countable_events` per site and hour, adding any previous counts."""
    critical = col("as_critical").cast("bigint")
    counts = events.select(
        *SITE_HOUR_KEY, (1 - critical).alias("events"), critical.alias("critical")
    )
    if previous_counts is not None:
        counts = counts.union(previous_counts.drop("window_end"))
    window_end = timestamp_seconds(unix_seconds("window_start") + SECONDS_PER_HOUR)
    return counts.groupBy(*SITE_HOUR_KEY, window_end.alias("window_end")).agg(
        F.sum("events").alias("event_count"), F.sum("critical").alias("critical_count")
    )


def update_site_counts(warehouse: Warehouse, events: DataFrame, batch_id: int) -> None:
    """Deduplicate events against earlier batches and upsert only the affected hourly counts."""
    new_events = BatchWriter(warehouse, COUNTED_EVENTS, batch_id).write_unseen(events)
    counts_writer = BatchWriter(warehouse, SITE_FAILURE_HOURS, batch_id)
    previous_counts = (
        None
        if counts_writer.is_first
        else counts_writer.earlier(new_events.select(*SITE_HOUR_KEY))
    )
    counts_writer.write(hourly_site_counts(new_events, previous_counts))


def keep_site_counts_current(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None
) -> DataFrame:
    """Maintain total and critical counts of distinct failure events per site and hour."""
    events = countable_events(bronze)
    warehouse.ensure(SITE_FAILURE_HOURS, hourly_site_counts(events).schema)
    process_batch = partial(update_site_counts, warehouse)
    run_micro_batches(warehouse, SITE_FAILURE_HOURS.name, events, process_batch, every)
    return warehouse.read(SITE_FAILURE_HOURS)


def failure_and_repair_times(bronze: DataFrame) -> DataFrame:
    """Extract failure times with their `truck_id` and repair end times with their `repair_id`."""
    is_failure = silver.is_valid_failure()
    is_repair = silver.is_valid_repair()

    def select_by_event_type(failure_col: str, repair_col: str) -> Column:
        return when(is_failure, col(failure_col)).when(is_repair, col(repair_col))

    return (
        _flatten_events_with_ids(bronze)
        .select(
            select_by_event_type("failure_id", "addresses_failure_id").alias(
                "failure_id"
            ),
            select_by_event_type("failure_timestamp", "repair_end_timestamp").alias(
                "instant"
            ),
            when(is_failure, col("truck_id")).alias("truck_id"),
            when(is_repair, col("repair_id")).alias("repair_id"),
        )
        .dropna(subset=["failure_id", "instant"])
    )


def pair_failures_with_repairs(
    failure_side: DataFrame, repair_side: DataFrame
) -> DataFrame:
    """Join the failures in one `failure_and_repair_times` result to the repairs in another.

    A matching repair ends in the same 720-hour bin as its failure or in the next. Adding the bin
    to the join key keeps a frequently reused failure id from matching repairs in other months.
    """
    time_bin = _time_bin("instant", MAX_DOWNTIME_HOURS)
    failures = failure_side.where(col("repair_id").isNull()).select(
        "failure_id",
        "truck_id",
        col("instant").alias("failure_timestamp"),
        explode(array(time_bin, time_bin + 1)).alias("slot"),
    )
    repairs = repair_side.where(col("repair_id").isNotNull()).select(
        "failure_id",
        "repair_id",
        col("instant").alias("repair_end_timestamp"),
        time_bin.alias("slot"),
    )
    timestamp_cols = ("failure_timestamp", "repair_end_timestamp")
    return (
        failures.join(repairs, ["failure_id", "slot"])
        .where(
            micros_between(*timestamp_cols).between(
                0, MAX_DOWNTIME_HOURS * MICROS_PER_HOUR
            )
        )
        .select("failure_id", "repair_id", "truck_id", *timestamp_cols)
        .withColumn("downtime_hours", hours_between(*timestamp_cols))
    )


def append_downtime_pairs(
    warehouse: Warehouse, times: DataFrame, batch_id: int
) -> None:
    """Append the pairs whose failure, repair or both are new in this batch."""
    state_writer = BatchWriter(warehouse, FAILURE_AND_REPAIR_TIMES, batch_id)
    pairs_writer = BatchWriter(warehouse, DOWNTIME_PAIRS, batch_id)
    if state_writer.is_first:
        new = state_writer.write(times.distinct())
        pairs_writer.write(pair_failures_with_repairs(new, new))
        return
    with warehouse.working_folder() as folder:
        incoming = folder.hold(times.distinct())
        existing = folder.hold(state_writer.earlier(incoming.select("failure_id")))
        new = state_writer.write(incoming.subtract(existing))
        pairs_writer.write(
            pair_failures_with_repairs(new, existing.union(new)).union(
                pair_failures_with_repairs(existing, new)
            )
        )


def keep_downtime_pairs_current(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None
) -> DataFrame:
    """Append pairs of failures and repairs ending within 720 hours, regardless of arrival order."""
    times = failure_and_repair_times(bronze)
    warehouse.ensure(DOWNTIME_PAIRS, pair_failures_with_repairs(times, times).schema)
    process_batch = partial(append_downtime_pairs, warehouse)
    run_micro_batches(warehouse, DOWNTIME_PAIRS.name, times, process_batch, every)
    return warehouse.read(DOWNTIME_PAIRS)


def extract_failure_occurrences(bronze: DataFrame) -> DataFrame:
    """Extract the truck, type, id and time of each failure, dropping rows where any is null."""
    failures = _flatten_events_with_ids(bronze).where(silver.IS_FAILURE)
    return failures.select(*BURST_KEY, "failure_id", "failure_timestamp").dropna()


def _merge_runs(
    new_occurrences: DataFrame, existing_runs: DataFrame | None
) -> DataFrame:
    """Sessionize new occurrences with existing runs, counting the merged ones in `old_runs`.

    Occurrences in one 168-hour bin always share a run, so a window partition holds at most one
    existing run and one bin per week, even for the busiest truck.
    """
    intervals = new_occurrences.groupBy(
        *BURST_KEY, _time_bin("failure_timestamp", BURST_GAP_HOURS).alias("slot")
    ).agg(
        F.min("failure_timestamp").alias("first_failure"),
        F.max("failure_timestamp").alias("last_failure"),
        lit(None).cast("bigint").alias("failure_count"),
    )
    if existing_runs is not None:
        intervals = intervals.drop("slot").unionByName(existing_runs)
    window = Window.partitionBy(*BURST_KEY).orderBy("first_failure")
    max_prior_end = F.max("last_failure").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = micros_between(max_prior_end, "first_failure")
    is_run_start = gap_micros.isNull() | (
        gap_micros > BURST_GAP_HOURS * MICROS_PER_HOUR
    )
    return (
        intervals.withColumn("opening", when(is_run_start, col("first_failure")))
        .withColumn("first_failure", F.max("opening").over(window))
        .groupBy(*BURST_KEY, "first_failure")
        .agg(
            F.max("last_failure").alias("last_failure"),
            count("failure_count").alias("old_runs"),
            F.max("failure_count").alias("old_count"),
        )
    )


def _with_failure_counts(
    runs: DataFrame, new_occurrences: DataFrame, existing_occurrences: DataFrame | None
) -> DataFrame:
    """Add new failure ids to each run's previous count, or recount if it merges existing runs."""
    occurrences = new_occurrences.withColumn("is_new", lit(True))
    if existing_occurrences is not None:
        occurrences = occurrences.union(
            existing_occurrences.withColumn("is_new", lit(False))
        )
    first_bin, last_bin, occurrence_bin = (
        _time_bin(c, BURST_GAP_HOURS) for c in (*_RUN_COLUMNS[-2:], "failure_timestamp")
    )
    run_bins = runs.withColumn("slot", explode(sequence(first_bin, last_bin)))
    partial_counts = (
        join_aggregate(
            occurrences.withColumn("slot", occurrence_bin),
            run_bins,
            [*BURST_KEY, "slot"],
            "inner",
        )
        .groupBy(*_RUN_COLUMNS, "failure_id")
        .agg(bool_and(expr("is_new OR old_runs > 1")).cast("bigint").alias("failures"))
        .drop("failure_id")
    )
    if existing_occurrences is not None:
        partial_counts = partial_counts.union(
            runs.where("old_runs = 1").select(*_RUN_COLUMNS, "old_count")
        )
    return partial_counts.groupBy(*_RUN_COLUMNS).agg(
        F.sum("failures").alias("failure_count")
    )


def failure_runs(sightings: DataFrame) -> DataFrame:
    """Sessionize failures per truck and type into runs with gaps of at most 168 hours."""
    return _with_failure_counts(_merge_runs(sightings, None), sightings, None)


def update_failure_bursts(
    warehouse: Warehouse, sightings: DataFrame, batch_id: int
) -> None:
    """Update runs and bursts for the trucks and failure types with new occurrences in this batch.

    Earlier occurrences are looked up by failure id. A truck's full history is read only when a
    late occurrence merges two of its runs, which may have ids in common.
    """
    state_writer = BatchWriter(warehouse, FAILURE_SIGHTINGS, batch_id)
    runs_writer = BatchWriter(warehouse, FAILURE_RUNS, batch_id)
    new_occurrences = state_writer.write_unseen(sightings)
    if runs_writer.is_first:
        updated_runs = runs_writer.write(failure_runs(new_occurrences))
    else:
        with warehouse.working_folder() as folder:
            runs = folder.hold(
                _merge_runs(
                    new_occurrences,
                    runs_writer.earlier(new_occurrences.select(*BURST_KEY)),
                )
            )
            merged_keys = runs.where("old_runs > 1").select(*BURST_KEY)
            existing_occurrences = state_writer.earlier(
                new_occurrences.select("failure_id")
            ).union(state_writer.earlier(merged_keys))
            updated_runs = runs_writer.write(
                _with_failure_counts(runs, new_occurrences, existing_occurrences)
            )
    BatchWriter(warehouse, FAILURE_BURSTS, batch_id).write(
        updated_runs.where("failure_count >= 2")
    )


def keep_failure_bursts_current(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None
) -> DataFrame:
    """Maintain a table of `failure_runs` with two or more failures, including ongoing runs."""
    occurrences = extract_failure_occurrences(bronze)
    warehouse.ensure(FAILURE_BURSTS, failure_runs(occurrences).schema)
    process_batch = partial(update_failure_bursts, warehouse)
    run_micro_batches(warehouse, FAILURE_BURSTS.name, occurrences, process_batch, every)
    return warehouse.read(FAILURE_BURSTS)
