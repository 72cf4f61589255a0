"""Incrementally upsert batches of event deliveries into a table of clean events.

Deliveries are deduplicated by `delivery_rank` rather than arrival order, so the final table is the
same regardless of how the batches are ordered or split.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from haulyard.maintenance import silver
from haulyard.operators.expectations import rule_report
from haulyard.operators.ranking import first_per_key
from haulyard.rules import EVENT_RULES, validate_rows, record_rule_counts
from haulyard.session import measured_broadcasts, run_concurrently
from haulyard.sources.upsert import BatchWriter
from haulyard.sources.warehouse import Table, Warehouse

RANK_COLUMN = "_rank"


def rank_deliveries(bronze: DataFrame) -> DataFrame:
    """Convert bronze rows to the clean table's schema and add the rank used for deduplication."""
    events = silver.prepare_for_dedup(bronze)
    return events.select(
        *silver.CLEAN_COLUMNS, silver.delivery_rank(events).alias(RANK_COLUMN)
    )


def deduplicate_batch(deliveries: DataFrame) -> DataFrame:
    """Return the highest-ranked delivery of each event."""
    return first_per_key(deliveries, ["event_id"], [desc(RANK_COLUMN)])


def upsert_events(
    warehouse: Warehouse,
    event_table: Table,
    rank_table: Table,
    deliveries: DataFrame,
    batch_id: int,
    run_id: str | None = None,
) -> None:
    """Upsert a batch from `rank_deliveries` into the event table and record its rule counts.

    Only events in this batch are compared with the stored ranks of their earlier deliveries. If the
    highest-ranked delivery is invalid, the stored event is deleted, and that delivery's rank
    prevents older valid deliveries from reinserting it.
    """
    run_id = run_id or f"{event_table.name}-{batch_id}"
    event_writer = BatchWriter(warehouse, event_table, batch_id)
    rank_writer = BatchWriter(warehouse, rank_table, batch_id)
    with measured_broadcasts(warehouse.spark), warehouse.working_folder() as folder:
        if rank_writer.is_first:
            updates = deduplicate_batch(deliveries).drop(RANK_COLUMN)
            valid_events, record_counts = validate_rows(
                warehouse, updates, EVENT_RULES, run_id
            )
        else:
            deliveries = folder.hold(deduplicate_batch(deliveries))
            stored_ranks = rank_writer.earlier(deliveries.select("event_id"))
            max_stored_ranks = stored_ranks.groupBy("event_id").agg(
                F.max(RANK_COLUMN).alias("_rival")
            )
            is_highest_rank = col("_rival").isNull() | (
                col(RANK_COLUMN) >= col("_rival")
            )
            updates = deliveries.join(max_stored_ranks, "event_id", "left").where(
                is_highest_rank
            )
            valid_events = EVENT_RULES.enforce(updates).drop(RANK_COLUMN, "_rival")
            rule_counts = rule_report(deliveries, {EVENT_RULES: lit(True)})
            record_counts = partial(
                record_rule_counts, warehouse, rule_counts, EVENT_RULES, run_id
            )
        delete_keys = updates.where(~EVENT_RULES.accepts()).select("event_id").dropna()
        new_ranks = deliveries.select("event_id", RANK_COLUMN).dropna(subset="event_id")
        writes = [
            partial(event_writer.write, valid_events, delete_keys, record_counts),
            partial(rank_writer.write, new_ranks),
        ]
        run_concurrently(warehouse.spark, writes)
