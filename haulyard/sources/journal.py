"""Change tracking to keep derived rows current when later batches correct their source records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, first, lit

from haulyard.operators.ranking import first_per_key
from haulyard.sources.upsert import BatchWriter

_TOMBSTONE_COLUMN = "_withdrawn"


def apply_versions(
    journal: BatchWriter,
    batch_df: DataFrame,
    key: str,
    version: str,
    group: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Write a batch to the journal and return the affected groups and their current records.

    `batch_df` must have one row per `key`. A record is applied only if its `version` exceeds that
    of the existing record, which then gets a tombstone. A correction that moves a record therefore
    affects both its old and new `group`, while stale and duplicate records affect none. Records
    with a null in `group` belong to no group, but their version is still tracked. The journal
    should have `key` and `group` as its lookup keys.
    """
    latest_first = [desc(version), desc(_TOMBSTONE_COLUMN)]
    incoming_df = batch_df.withColumn(_TOMBSTONE_COLUMN, lit(False))
    if journal.is_first:
        current_df = (
            journal.write(incoming_df).dropna(subset=group).drop(_TOMBSTONE_COLUMN)
        )
        return current_df.select(*group).distinct(), current_df

    existing_df = journal.earlier(batch_df.select(key))
    tombstones_df = first_per_key(existing_df, [key], latest_first).withColumn(
        _TOMBSTONE_COLUMN, lit(True)
    )
    # Each window partition has at most two rows: the incoming record and the latest existing one.
    is_stale = first(_TOMBSTONE_COLUMN).over(
        Window.partitionBy(key).orderBy(*latest_first)
    )
    candidates_df = tombstones_df.unionByName(incoming_df).withColumn(
        "_stale", is_stale
    )
    changes_df = journal.write(candidates_df.where(~col("_stale")).drop("_stale"))

    affected_groups = changes_df.select(*group).dropna().distinct()
    history_df = journal.current(affected_groups)
    return affected_groups, first_per_key(history_df, [key], latest_first).where(
        ~col(_TOMBSTONE_COLUMN)
    ).drop(_TOMBSTONE_COLUMN)
