"""Build, merge and audit the SCD Type 2 truck history.

The history has a daily grain. Changes are first deduplicated to one per truck and day, so each
truck's window partition is bounded by the number of days, however often the truck changes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_date,
)

from haulyard.functions.numbers import or_zero
from haulyard.functions.times import utc_date
from haulyard.operators.expectations import explode_problems
from haulyard.operators.joins import join_aggregate
from haulyard.operators.lineage import materialize
from haulyard.operators.ordered import (
    sort_into_slices,
    with_preceding_max,
    with_row_number,
)
from haulyard.operators.ranking import first_per_key
from haulyard.operators.versions import END, START
from haulyard.sources.schemas import TRUCK_ATTRIBUTES
from haulyard.sources.warehouse import Table, Warehouse

VERSION_COLUMNS = ("truck_sk", "truck_id", *TRUCK_ATTRIBUTES, START, END, "is_current")

TRUCK_HISTORY = Table(
    "truck_history", "silver", "Truck versions rebuilt from the edits alone"
)
TRUCK_REGISTER = Table(
    "truck_register", "silver", "The register with all edits merged so far"
)
LATE_CHANGES = Table(
    "truck_changes_too_old",
    "silver",
    "Edits that a merge ignored because the truck already had a version as recent",
)
MERGED_CHANGES = Table(
    "truck_changes_merged", "silver", "The ids of the edits that came in time"
)

_OPEN_END = 2**31 - 1


def _get_latest_versions(versions: DataFrame, *keys: str) -> DataFrame:
    """Return the latest version per key by start date, breaking ties by highest surrogate key."""
    return first_per_key(versions, keys, [desc(START), desc("truck_sk")])


def _get_daily_states(changes: DataFrame) -> DataFrame:
    """Return each truck's attributes after its last change of each day."""
    dated_changes = changes.withColumn(START, utc_date("changed_at"))
    latest = first_per_key(
        dated_changes, ["truck_id", START], [desc("changed_at"), desc("change_id")]
    )
    return latest.select("truck_id", *TRUCK_ATTRIBUTES, START)


def _build_versions(states: DataFrame) -> DataFrame:
    """Drop unchanged daily states and end-date each version at the start of the next."""
    truck_window = Window.partitionBy("truck_id").orderBy(START)
    state = struct(*TRUCK_ATTRIBUTES)
    return (
        states.withColumn("_differs", ~state.eqNullSafe(lag(state).over(truck_window)))
        .where("_differs")
        .drop("_differs")
        .withColumn(END, lead(START).over(truck_window))
        .withColumn("is_current", col(END).isNull())
    )


def build_history(changes: DataFrame) -> DataFrame:
    """Build a gap-free history from change records that each contain a full row image."""
    return with_row_number(
        _build_versions(_get_daily_states(changes)), ["truck_id", START], "truck_sk"
    )


def merge_history(
    history: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the merged history and the late-arriving changes that were not applied.

    History is never restated: a change applies only if it is dated after the start of the truck's
    latest version. Existing versions keep their surrogate keys and new versions get higher ones.
    """
    latest_versions = materialize(_get_latest_versions(history, "truck_id"))
    latest_starts = latest_versions.select(
        "truck_id", col(START).alias("head_start_date")
    )
    joined_changes = join_aggregate(changes, latest_starts, ["truck_id"])
    is_late = coalesce(utc_date("changed_at") <= col("head_start_date"), lit(False))

    states = latest_versions.drop(END, "is_current").unionByName(
        _get_daily_states(joined_changes.where(~is_late)), allowMissingColumns=True
    )
    versions = materialize(_build_versions(states))
    is_existing = col("truck_sk").isNotNull()

    successors = versions.where(is_existing & col(END).isNotNull()).select(
        "truck_sk", col(END).alias("_successor")
    )
    existing = history.join(successors, "truck_sk", "left").withColumns(
        {
            END: least(END, "_successor"),
            "is_current": col("is_current") & col("_successor").isNull(),
        }
    )
    max_sk = history.agg(or_zero(F.max("truck_sk"))).scalar()
    new_versions = with_row_number(
        versions.where(~is_existing).drop("truck_sk"), ["truck_id", START], "truck_sk"
    ).withColumn("truck_sk", col("truck_sk") + max_sk)
    return existing.select(*VERSION_COLUMNS).unionByName(
        new_versions
    ), joined_changes.where(is_late)


def merge_into_register(
    warehouse: Warehouse, register: DataFrame, changes: DataFrame
) -> DataFrame:
    """Merge changes into the stored register, initializing it from `register` if needed.

    Late-arriving changes are quarantined once, unless an earlier merge accepted them. The history
    is replaced atomically, and the merge is idempotent.
    """
    if not warehouse.exists(TRUCK_REGISTER):
        warehouse.replace(TRUCK_REGISTER, register)
    merged, late_changes = merge_history(warehouse.read(TRUCK_REGISTER), changes)
    accepted_ids = changes.select("change_id").subtract(
        late_changes.select("change_id")
    )
    changes_by_table = {
        LATE_CHANGES: late_changes.distinct(),
        MERGED_CHANGES: accepted_ids,
    }
    processed_dfs = [
        warehouse.read(table) for table in changes_by_table if warehouse.exists(table)
    ]
    for table, df in changes_by_table.items():
        for processed_df in processed_dfs:
            df = df.join(processed_df, "change_id", "left_anti")
        warehouse.append(table, df.select(*changes_by_table[table].columns))
    return warehouse.replace(TRUCK_REGISTER, merged)


def audit_history(history: DataFrame) -> DataFrame:
    """Return one row per version and issue. Gaps cause missing fact keys; overlaps duplicate rows."""
    versions = history.select("truck_sk", "truck_id", START, END, "is_current")
    start = unix_date(START)
    end = coalesce(unix_date(END), lit(_OPEN_END))
    sorted_versions = sort_into_slices(versions, ["truck_id"], [START, "truck_sk"])
    problem = explode_problems(
        empty=end <= start,
        overlap=start < col("reach"),
        gap=start > col("reach"),
        wrong_flag=col("is_current") != col(END).isNull(),
    )
    return with_preceding_max(sorted_versions, ["truck_id"], reach=end).select(
        "truck_sk", problem, "truck_id", START, END
    )


def build_monthly_snapshots(
    history: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Snapshot each truck at monthly intervals from `start_date` through the month of `end_date`."""

    def month_offset_sql(column: str) -> str:
        return f"(year({column}) - {start_date.year}) * 12 + month({column}) - {start_date.month}"

    n_months = (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month
    )
    effective_versions = (
        history.selectExpr(
            "*",
            f"greatest({month_offset_sql(START)}, 0) AS _from",
            f"least({month_offset_sql(END)}, {n_months}) AS _to",
        )
        .where("_from <= _to")
        .withColumn("_month", explode(sequence("_from", "_to")))
        .select(
            *history.columns,
            add_months(lit(start_date), "_month").alias("snapshot_date"),
        )
        .where(f"{START} <= snapshot_date AND ({END} IS NULL OR snapshot_date < {END})")
    )
    return _get_latest_versions(effective_versions, "snapshot_date", "truck_id")


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return each truck's current version, taking the latest if several are flagged as current."""
    return _get_latest_versions(history.where("is_current"), "truck_id")
