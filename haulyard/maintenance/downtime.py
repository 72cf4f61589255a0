"""Truck downtime metrics derived from failures and downtime logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    datediff,
    lit,
    sqrt,
    struct,
    unix_date,
    var_pop,
    when,
)

from haulyard.functions.numbers import or_zero, percent, safe_divide
from haulyard.functions.times import MICROS_PER_HOUR, hours_between
from haulyard.operators.intervals import (
    split_by_day,
    split_by_month,
    non_overlapping_micros,
    with_max_prior_end,
    with_run_start,
)
from haulyard.operators.joins import join_aggregate, with_dimension_key
from haulyard.operators.versions import join_one_version

# Silver columns required by `compute_failure_downtime`.
DOWNTIME_INPUTS = (
    "event_id",
    "truck_id",
    "location_site_id",
    "weather_condition",
    "failure_id",
    "failure_type",
    "failure_timestamp",
    "addresses_failure_id",
    "repair_start_timestamp",
    "repair_end_timestamp",
)

_DAILY_GRAIN = ("truck_id", "date_key", "site_id", "cause")


def compute_failure_downtime(failures: DataFrame, repairs: DataFrame) -> DataFrame:
    """Compute the wait until the first repair, repair duration and total downtime per failure."""
    repair_stats = repairs.groupBy(col("addresses_failure_id").alias("failure_id")).agg(
        count("*").alias("repair_count"),
        F.min("repair_start_timestamp").alias("repair_start"),
        F.max("repair_end_timestamp").alias("repair_end"),
    )
    return join_aggregate(failures, repair_stats, ["failure_id"]).select(
        "event_id",
        "failure_id",
        "truck_id",
        col("location_site_id").alias("site_id"),
        "failure_type",
        "weather_condition",
        "failure_timestamp",
        or_zero("repair_count").alias("repair_count"),
        "repair_start",
        "repair_end",
        hours_between("failure_timestamp", "repair_start").alias(
            "diagnostic_wait_hours"
        ),
        hours_between("repair_start", "repair_end").alias("repair_duration_hours"),
        hours_between("failure_timestamp", "repair_end").alias("total_downtime_hours"),
    )


def build_downtime_intervals(downtime: DataFrame, logs: DataFrame) -> DataFrame:
    """Union completed failure and logged downtime intervals, keeping duplicates and overlaps."""
    failure_intervals = downtime.select(
        concat(lit("F:"), "event_id").alias("spell_id"),
        "truck_id",
        "site_id",
        col("failure_type").alias("cause"),
        "weather_condition",
        lit(False).alias("is_planned"),
        col("failure_timestamp").alias("started_at"),
        col("repair_end").alias("ended_at"),
    )
    logged_intervals = logs.withColumns(
        {
            "spell_id": concat(lit("L:"), col("log_id").cast("string")),
            "weather_condition": lit(None).cast("string"),
            "is_planned": coalesce("is_planned", lit(False)),
        }
    )
    return (
        failure_intervals.union(logged_intervals.select(*failure_intervals.columns))
        .where(col("truck_id").isNotNull() & (col("ended_at") > col("started_at")))
        .withColumn("hours", hours_between("started_at", "ended_at"))
    )


def _with_incremental_downtime(spells: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Add each interval's non-overlapping `total` and `unplanned` microseconds within its key."""
    is_unplanned = ~col("is_planned")
    return with_max_prior_end(
        spells, keys, "spell_id", unplanned_reach=is_unplanned
    ).withColumns(
        {
            "total": non_overlapping_micros(),
            "unplanned": when(
                is_unplanned, non_overlapping_micros("unplanned_reach")
            ).otherwise(0),
        }
    )


def _sum_downtime_hours(micros_col: str) -> Column:
    return (F.sum(micros_col) / MICROS_PER_HOUR).alias(f"{micros_col}_downtime_hours")


def daily_downtime(spells: DataFrame) -> DataFrame:
    """Sum downtime hours per truck, day, site and cause, counting overlaps once.

    The weather condition comes from the earliest interval in each group.
    """
    weather_by_start = struct("started_at", "spell_id", "weather_condition")
    daily_intervals = split_by_day(
        spells.withColumn("opening", weather_by_start), "date_key"
    )
    return (
        _with_incremental_downtime(
            daily_intervals.drop("hours", "weather_condition"), _DAILY_GRAIN
        )
        .groupBy(*_DAILY_GRAIN)
        .agg(
            F.min("opening")["weather_condition"].alias("weather_condition"),
            _sum_downtime_hours("unplanned"),
            _sum_downtime_hours("total"),
        )
    )


def monthly_unplanned_downtime(spells: DataFrame) -> DataFrame:
    """Sum unplanned downtime hours per truck and month, counting overlaps once."""
    grain = ("truck_id", "month_start")
    unplanned_intervals = spells.where(~col("is_planned")).select(
        "truck_id", "spell_id", "started_at", "ended_at"
    )
    return (
        with_max_prior_end(
            split_by_month(unplanned_intervals, "month_start"), grain, "spell_id"
        )
        .withColumn("unplanned", non_overlapping_micros())
        .groupBy(*grain)
        .agg(_sum_downtime_hours("unplanned"))
    )


def fact_truck_downtime(
    daily: DataFrame,
    trucks: DataFrame,
    sites: DataFrame,
    causes: DataFrame,
    weather: DataFrame,
) -> DataFrame:
    """Add truck version, conformed site, cause and weather surrogate keys to `daily_downtime`."""
    keyed = join_one_version(daily, trucks, "truck_id", "date_key", "truck_sk")
    keyed = with_dimension_key(keyed, sites, "site_sk", "site_id")
    keyed = with_dimension_key(keyed, causes, "downtime_cause_sk", "cause")
    keyed = with_dimension_key(
        keyed, weather, "weather_condition_sk", "weather_condition"
    )
    return keyed.select(
        *_DAILY_GRAIN,
        "truck_sk",
        "site_sk",
        "downtime_cause_sk",
        "weather_condition_sk",
        "unplanned_downtime_hours",
        "total_downtime_hours",
    )


def downtime_by_truck(spells: DataFrame) -> DataFrame:
    """Summarize outages and the unplanned share of downtime per truck.

    Overlapping or adjacent intervals are merged into a single outage.
    """
    incremental_downtime = _with_incremental_downtime(
        spells.select("truck_id", "spell_id", "is_planned", "started_at", "ended_at"),
        ("truck_id",),
    )
    outages = (
        with_run_start(incremental_downtime, ["truck_id"], "outage_start")
        .groupBy("truck_id", "outage_start")
        .agg(
            count("*").alias("spells"),
            F.sum("total").alias("total"),
            F.sum("unplanned").alias("unplanned"),
        )
    )
    return outages.groupBy("truck_id").agg(
        F.sum("spells").alias("spell_count"),
        count("*").alias("outage_count"),
        (F.max("total") / MICROS_PER_HOUR).alias("longest_outage_hours"),
        _sum_downtime_hours("total"),
        _sum_downtime_hours("unplanned"),
        percent(F.sum("unplanned"), F.sum("total")).alias("unplanned_pct"),
    )


def detect_downtime_anomalies(
    daily: DataFrame,
    baseline_days: int = 28,
    min_z_score: float = 3.0,
    min_stddev: float = 0.01,
) -> DataFrame:
    """Return site-days whose unplanned hours have a high z-score against a trailing baseline.

    Days without downtime count as zeros in the baseline. They are included arithmetically rather
    than as rows, since they can never be anomalies themselves.
    """
    site_days = (
        daily.where(col("site_id").isNotNull())
        .groupBy("site_id", "date_key")
        .agg(F.sum("unplanned_downtime_hours").alias("unplanned_hours"))
    )
    site_window = Window.partitionBy("site_id").orderBy(unix_date("date_key"))
    baseline_window = site_window.rangeBetween(-baseline_days, -1)
    observed_days = count("unplanned_hours").over(baseline_window)
    observed_mean = avg("unplanned_hours").over(baseline_window)
    # Sum of squares within the observed days, plus that between them and the implicit zero days.
    sum_of_squares = observed_days * (
        var_pop("unplanned_hours").over(baseline_window)
        + observed_mean * observed_mean * (1 - observed_days / baseline_days)
    )
    deviation = col("unplanned_hours") - col("baseline_mean")
    return (
        site_days.withColumns(
            {
                "baseline_mean": observed_mean * observed_days / baseline_days,
                "baseline_stddev": sqrt(sum_of_squares / (baseline_days - 1)),
                "first_day": F.min("date_key").over(site_window),
            }
        )
        .where(datediff("date_key", "first_day") >= baseline_days)
        .withColumn("z_score", safe_divide(deviation, "baseline_stddev"))
        .where((col("baseline_stddev") >= min_stddev) & (col("z_score") > min_z_score))
        .drop("first_day")
    )


def downtime_by_cause(spells: DataFrame) -> DataFrame:
    """Aggregate affected trucks and downtime hours per month and cause, counting overlaps once."""
    grain = ("truck_id", "month_start", "cause")
    monthly_intervals = split_by_month(
        spells.drop("site_id", "weather_condition", "hours"), "month_start"
    )
    return (
        _with_incremental_downtime(monthly_intervals, grain)
        .groupBy("month_start", "cause")
        .agg(
            count_distinct("truck_id").alias("truck_count"),
            _sum_downtime_hours("total"),
            _sum_downtime_hours("unplanned"),
        )
    )
