"""Truck reliability metrics: failure frequency, recurrence and associated factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    floor,
    lit,
    rank,
    when,
)

from haulyard.functions.json_text import parse_string_array
from haulyard.functions.numbers import safe_divide
from haulyard.functions.times import hours_between, utc_month
from haulyard.maintenance.facts import with_unambiguous_keys
from haulyard.operators.joins import join_aggregate
from haulyard.operators.lineage import checkpoint
from haulyard.operators.ordered import sort_into_slices, with_preceding_value
from haulyard.operators.ranking import first_per_key, top_per_key


def deduplicate_failures(failures: DataFrame) -> DataFrame:
    """Deduplicate by failure id, keeping the event with the earliest failure timestamp."""
    order = [asc_nulls_last("failure_timestamp"), "event_id"]
    return first_per_key(failures, ["failure_id"], order)


def get_dated_failures(failures: DataFrame) -> DataFrame:
    """Return failures with a non-null timestamp, deduplicated by failure id."""
    return deduplicate_failures(
        failures.where(col("failure_timestamp").isNotNull())
    ).select("failure_id", "truck_id", "failure_type", "failure_timestamp")


def with_failure_recurrence(failures: DataFrame) -> DataFrame:
    """Add the hours since the truck's previous failure, and whether the type is the same.

    Failures with a null timestamp have no previous failure and are never used as one.
    """
    sorted_failures = sort_into_slices(
        failures, ["truck_id"], ["failure_timestamp", "failure_id"]
    )
    current_failure = expr(
        "IF(failure_timestamp IS NULL, NULL, struct(failure_timestamp, failure_type))"
    )
    hours_since_previous = hours_between(
        "previous.failure_timestamp", "failure_timestamp"
    )
    is_repeat = col("previous.failure_type") == col("failure_type")
    return with_preceding_value(
        sorted_failures, ["truck_id"], "previous", current_failure
    ).select(
        *failures.columns,
        hours_since_previous.alias("time_since_last_failure_hours"),
        coalesce(is_repeat, lit(False)).alias("is_repeat_failure_flag"),
    )


def fact_failure_reliability(
    failures: DataFrame, trucks: DataFrame, sites: DataFrame, failure_types: DataFrame
) -> DataFrame:
    """Build one row per failure id with dimension keys and recurrence, keeping undated failures."""
    columns = (
        "failure_id",
        "truck_id",
        "location_site_id",
        "failure_type",
        "failure_timestamp",
    )
    recurrence = with_failure_recurrence(
        deduplicate_failures(failures).select(*columns)
    )
    return with_unambiguous_keys(
        recurrence, "failure_timestamp", trucks, sites, failure_types
    ).select(
        col("failure_id").alias("failure_event_id"),
        *("date_key", "truck_sk", "site_sk", "failure_type_sk"),
        *("time_since_last_failure_hours", "is_repeat_failure_flag"),
    )


def mtbf_by_truck(dated_failures: DataFrame) -> DataFrame:
    """Compute mean time between failures. Gaps sum to last minus first, so no sort is needed."""
    span_hours = hours_between("first_failure", "last_failure")
    return (
        dated_failures.groupBy("truck_id")
        .agg(
            count("*").alias("failure_count"),
            F.min("failure_timestamp").alias("first_failure"),
            F.max("failure_timestamp").alias("last_failure"),
        )
        .withColumn("mtbf_hours", safe_divide(span_hours, col("failure_count") - 1))
    )


def repeat_failure_rate(recurrence: DataFrame) -> DataFrame:
    """Compute the share of failures repeating the truck's previous type, per month and type."""
    is_repeat = col("is_repeat_failure_flag")
    month = utc_month("failure_timestamp").alias("month_start")
    return recurrence.groupBy(month, "failure_type").agg(
        count("*").alias("failure_count"),
        count_if(is_repeat).alias("repeat_count"),
        safe_divide(count_if(is_repeat), count("*")).alias("repeat_rate"),
        count_distinct(when(is_repeat, col("truck_id"))).alias("repeat_trucks"),
    )


def patterns_by_model(failures: DataFrame) -> DataFrame:
    """Compute each failure type's count, share and rank per truck make and model."""
    counts = failures.groupBy("truck_make", "truck_model", "failure_type").agg(
        count("*").alias("failure_count"),
        count_distinct("truck_id").alias("truck_count"),
        count_if(col("severity").isin("HIGH", "CRITICAL")).alias("severe_count"),
    )
    # Failures are pre-aggregated, so each window partition has one row per failure type.
    model_window = Window.partitionBy("truck_make", "truck_model")
    return counts.withColumns(
        {
            "share_of_model": safe_divide(
                "failure_count", F.sum("failure_count").over(model_window)
            ),
            "type_rank": rank().over(model_window.orderBy(desc("failure_count"))),
        }
    )


def least_reliable_trucks(failures: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` trucks with the most failures at each home site."""
    truck_stats = (
        failures.withColumnRenamed("truck_home_site_id", "home_site_id")
        .where(col("home_site_id").isNotNull())
        .groupBy("home_site_id", "truck_id", "failure_id")
        .agg(
            bool_or(col("severity") == "CRITICAL").alias("critical"),
            F.max("failure_timestamp").alias("failed_at"),
        )
        .groupBy("home_site_id", "truck_id")
        .agg(
            count("*").alias("failure_count"),
            count_if("critical").alias("critical_count"),
            F.max("failed_at").alias("last_failure"),
        )
    )
    worst_first = [desc("failure_count"), desc("critical_count"), "truck_id"]
    return top_per_key(
        truck_stats, ["home_site_id"], worst_first, top_n, "site_rank"
    ).select(
        "home_site_id",
        "site_rank",
        "truck_id",
        "failure_count",
        "critical_count",
        "last_failure",
    )


def _with_lift(
    counts: DataFrame, group_keys: list[str], share_column: str, baseline: DataFrame
) -> DataFrame:
    """Add each failure type's share within its group and its `lift` over the baseline share."""
    total = baseline.agg(F.sum("failure_count")).scalar()
    type_counts = baseline.groupBy("failure_type").agg(
        F.sum("failure_count").alias("type_count")
    )
    # Failures are pre-aggregated, so each window partition has one row per failure type.
    group_total = F.sum("failure_count").over(Window.partitionBy(*group_keys))
    shares = counts.withColumn(share_column, safe_divide("failure_count", group_total))
    return (
        join_aggregate(shares, type_counts, ["failure_type"], null_safe=True)
        .withColumn("lift", safe_divide(share_column, safe_divide("type_count", total)))
        .drop("type_count")
    )


def failures_by_weather(failures: DataFrame, band_width_f: int = 10) -> DataFrame:
    """Compute the lift of each failure type per weather condition and temperature band."""
    band = floor(col("weather_temperature_f") / band_width_f) * band_width_f
    group_keys = ["weather_condition", "temperature_band_f"]
    counts = checkpoint(
        failures.withColumn("temperature_band_f", band)
        .groupBy(*group_keys, "failure_type")
        .agg(count("*").alias("failure_count"))
    )
    return _with_lift(counts, group_keys, "share_in_weather", counts)


def signal_lift(failures: DataFrame) -> DataFrame:
    """Compute the confidence and lift of each failure type given each fault code or symptom."""
    symptoms = coalesce(parse_string_array(col("symptoms")), array("symptoms"))
    signals_by_kind = create_map(
        lit("fault_code"),
        array_distinct("fault_codes"),
        lit("symptom"),
        array_distinct(symptoms),
        # Add a sentinel signal to every failure to compute the totals in the same pass.
        lit("any"),
        array(lit("")),
    )
    group_keys = ["signal_kind", "signal"]
    counts = checkpoint(
        failures.where(col("failure_type").isNotNull())
        .select(
            "failure_type", explode(signals_by_kind).alias("signal_kind", "signals")
        )
        .withColumn("signal", explode("signals"))
        .where(col("signal").isNotNull())
        .groupBy(*group_keys, "failure_type")
        .agg(count("*").alias("failure_count"))
    )
    is_total = col("signal_kind") == "any"
    return _with_lift(
        counts.where(~is_total), group_keys, "confidence", counts.where(is_total)
    )
