"""Data quality reports for maintenance events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    when,
)

from haulyard.functions.json_text import is_object, object_keys
from haulyard.maintenance.silver import (
    IS_FAILURE,
    IS_REPAIR,
    DEDUP_ORDER_COLUMNS,
    prepare_for_dedup,
    delivery_rank,
    deduplicate_events,
)
from haulyard.operators.expectations import RuleSet, explode_problems, rule_report
from haulyard.operators.joins import join_aggregate
from haulyard.operators.lineage import materialize
from haulyard.operators.ranking import first_per_key
from haulyard.rules import (
    DOWNTIME_MEASURES,
    DOWNTIME_RULES,
    EVENT_RULES,
    FAILURE_RULES,
    REPAIR_RULES,
)

# The bronze fields that identify or classify an event.
KEY_FIELDS = (
    "event_id",
    "event_type",
    "event_version",
    "truck.truck_id",
    "truck.vin",
    "location.site_id",
    "weather.condition",
    "failure.failure_id",
    "failure.failure_type",
    "failure.failure_code",
    "repair.repair_id",
    "service.vendor_id",
)

# HyperLogLog sketches with 2^14 registers have a standard error of about 0.8 percent.
_SKETCH_BITS = 14


def _rule_scopes() -> dict[RuleSet, Column]:
    """Map each rule set to its row filter; failure and repair rules apply only to clean events."""
    is_clean = EVENT_RULES.accepts()
    return {
        EVENT_RULES: lit(True),
        FAILURE_RULES: is_clean & expr(IS_FAILURE),
        REPAIR_RULES: is_clean & expr(IS_REPAIR),
    }


def silver_rule_report(latest_events: DataFrame) -> DataFrame:
    """Evaluate all silver rules in one pass over deduplicated events with detail columns."""
    return rule_report(latest_events, _rule_scopes())


def _rejection_reason() -> Column:
    """Return a struct of the rejecting `dataset` and its `failed_rules`, or null if valid."""
    reasons = []
    for rules, scope in _rule_scopes().items():
        dataset = lit(rules.dataset)
        failed_rules = rules.broken_rules()
        reason = struct(dataset.alias("dataset"), failed_rules.alias("failed_rules"))
        reasons.append(when(scope & ~rules.accepts(), reason))
    return coalesce(*reasons)


def get_rejected_events(bronze: DataFrame) -> DataFrame:
    """Return the full bronze rows rejected by a silver table, with `dataset` and `failed_rules`.

    Superseded deliveries are excluded, but every row with a null event id is included. Only the few
    invalid rows are shuffled in full. Valid rows contribute just their deduplication sort key,
    which never ties with that of an invalid row.
    """
    events = prepare_for_dedup(bronze.selectExpr("*", "struct(*) AS _delivered"))
    events = events.withColumns(
        {"_verdict": _rejection_reason(), "_order": struct(*DEDUP_ORDER_COLUMNS)}
    )
    invalid = materialize(
        events.where("_verdict IS NOT NULL").select(
            "event_id",
            "_order",
            delivery_rank(events).alias("_rank"),
            "_verdict",
            "_delivered",
        )
    )
    latest_first = [desc("_rank"), desc("_delivered")]
    latest_invalid = first_per_key(
        invalid.where("event_id IS NOT NULL"), ["event_id"], latest_first
    )
    invalid_ids = invalid.select("event_id").distinct()
    latest_valid = (
        join_aggregate(
            events.where("_verdict IS NULL"), invalid_ids, ["event_id"], "left_semi"
        )
        .groupBy("event_id")
        .agg(F.max("_order").alias("_rival"))
    )
    rejected = (
        latest_invalid.join(latest_valid, "event_id", "left")
        .where("_rival IS NULL OR _rival < _order")
        .drop("_rival")
    )
    return rejected.union(invalid.where("event_id IS NULL")).select(
        "_verdict.*", "_delivered.*"
    )


def file_lineage(bronze: DataFrame, clean: DataFrame) -> DataFrame:
    """Count the lines per source file that were unreadable, superseded, rejected or in `clean`."""
    rescued = col("_rescued_data")
    path = col("_source_file").alias("source_path")
    missing_id = col("event_id").isNull()
    is_unreadable = missing_id & rescued.isNotNull() & ~is_object(rescued)
    latest_events = deduplicate_events(
        prepare_for_dedup(bronze.where(~missing_id), columns=())
    )
    line_outcomes = (
        bronze.select(
            path,
            when(is_unreadable, "unreadable").when(missing_id, "no_id").alias("fate"),
        )
        .union(latest_events.where(~EVENT_RULES.accepts()).select(path, lit("invalid")))
        .union(clean.select(path, lit("kept")))
    )

    def count_outcomes(*outcomes: str) -> Column:
        return count_if(col("fate").isin(*outcomes))

    count_with_id = count_if(col("fate").isNull())
    return line_outcomes.groupBy("source_path").agg(
        (count_with_id + count_outcomes("unreadable", "no_id")).alias("line_count"),
        count_outcomes("unreadable").alias("unreadable_count"),
        (count_with_id - count_outcomes("invalid", "kept")).alias("superseded_count"),
        count_outcomes("no_id", "invalid").alias("rejected_count"),
        count_outcomes("kept").alias("kept_count"),
    )


def downtime_rule_report(downtime: DataFrame) -> DataFrame:
    """Report pass, fail and null counts and the worst violation for each downtime rule."""
    rule_stats = []
    for rule, hours_column in DOWNTIME_MEASURES.items():
        passes_rule = expr(DOWNTIME_RULES.warn[rule])
        rule_stats.append(
            struct(
                lit(rule).alias("rule"),
                count_if(passes_rule).alias("passed"),
                count_if(~passes_rule).alias("failed"),
                count_if(col(hours_column).isNull()).alias("null_values"),
                F.min(when(~passes_rule, col(hours_column))).alias("worst_hours"),
            )
        )
    return downtime.agg(array(*rule_stats).alias("lines")).select(inline("lines"))


def summarize_rescued_fields(bronze: DataFrame) -> DataFrame:
    """Summarize rescued data by field path and event version; '$' denotes an entire line."""
    paths = coalesce(object_keys(col("_rescued_data")), array(lit("$")))
    return (
        bronze.where(col("_rescued_data").isNotNull())
        .withColumn("rescued_path", explode(paths))
        .groupBy("rescued_path", "event_version")
        .agg(
            count("*").alias("row_count"),
            count_distinct("_source_file").alias("file_count"),
            F.min("_ingestion_timestamp").alias("first_seen"),
            F.max("_ingestion_timestamp").alias("last_seen"),
        )
    )


def audit_repair_links(failures: DataFrame, repairs: DataFrame) -> DataFrame:
    """Check repair-to-failure referential integrity, returning one row per repair and problem."""
    join_key = "addresses_failure_id"
    keyed_failures = failures.withColumnRenamed("failure_id", join_key)
    by_failure = keyed_failures.groupBy(join_key).agg(
        F.min("failure_timestamp").alias("failed_at"), lit(True).alias("linked")
    )
    by_truck = keyed_failures.select(
        join_key, "truck_id", lit(True).alias("same_truck")
    ).distinct()
    duplicate_ids = (
        repairs.groupBy("repair_id").agg(count("*").alias("uses")).where("uses > 1")
    )

    joined = join_aggregate(repairs, by_failure, [join_key])
    joined = join_aggregate(joined, by_truck, [join_key, "truck_id"])
    joined = join_aggregate(joined, duplicate_ids, ["repair_id"])
    problem = explode_problems(
        no_link=col(join_key).isNull(),
        unknown_failure=col(join_key).isNotNull() & col("linked").isNull(),
        other_truck=col("linked") & col("same_truck").isNull(),
        starts_before_failure=col("repair_start_timestamp") < col("failed_at"),
        repeated_repair_id=col("uses").isNotNull(),
    )
    return joined.select("event_id", problem, "repair_id", join_key, "truck_id")


def profile_text_fields(
    df: DataFrame, paths: tuple[str, ...] = KEY_FIELDS
) -> DataFrame:
    """Compute exact null counts and approximate distinct counts of string fields in one scan."""

    def estimate_distinct_count(path: str) -> Column:
        # The sketch skips empty strings, so every value gets a prefix.
        values = concat(lit("="), col(path))
        return hll_sketch_estimate(hll_sketch_agg(values, _SKETCH_BITS))

    field_stats = [
        struct(
            lit(path).alias("field_path"),
            count("*").alias("row_count"),
            (count("*") - count(path)).alias("null_count"),
            estimate_distinct_count(path).alias("distinct_estimate"),
        )
        for path in paths
    ]
    return df.agg(array(*field_stats).alias("lines")).select(inline("lines"))
