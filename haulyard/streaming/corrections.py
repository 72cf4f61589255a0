"""Streaming upserts in which a later delivery of an event supersedes the earlier one.

Precedence follows `delivery_rank` rather than arrival order, so results do not depend on batch
order or boundaries. Each `keep_` function takes a stream of bronze rows and returns the target
table once all available data is processed; if `every` is set, it keeps running.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from haulyard.maintenance import silver
from haulyard.maintenance.deliveries import (
    RANK_COLUMN,
    deduplicate_batch,
    rank_deliveries,
    upsert_events,
)
from haulyard.maintenance.facts import open_failures
from haulyard.rules import EVENT_RULES
from haulyard.sources.journal import apply_versions
from haulyard.sources.upsert import BatchWriter
from haulyard.sources.warehouse import Warehouse
from haulyard.streaming.runner import run_micro_batches
from haulyard.streaming.tables import (
    LINK_JOURNAL,
    LIVE_EVENTS,
    LIVE_OPEN_FAILURES,
    LIVE_RANKS,
)

OPEN_FAILURE_COLUMNS = (
    "event_id",
    "failure_id",
    "truck_id",
    "location_site_id",
    "failure_timestamp",
    "failure_type",
    "severity",
)


def keep_events_current(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None
) -> DataFrame:
    """Upsert the stream into a live table with the same rows and columns as the clean events."""
    deliveries_df = rank_deliveries(bronze)
    warehouse.ensure(LIVE_EVENTS, deliveries_df.drop(RANK_COLUMN).schema)
    upsert_batch = partial(upsert_events, warehouse, LIVE_EVENTS, LIVE_RANKS)
    run_micro_batches(warehouse, LIVE_EVENTS.name, deliveries_df, upsert_batch, every)
    return warehouse.read(LIVE_EVENTS)


def failure_links(bronze: DataFrame) -> DataFrame:
    """Return each delivery with the `failure_id` it reports or repairs, null if none is valid."""
    events_df = silver.prepare_for_dedup(bronze, OPEN_FAILURE_COLUMNS)
    is_valid = EVENT_RULES.accepts()
    failure_id = when(is_valid & silver.is_valid_failure(), col("failure_id")).when(
        is_valid & silver.is_valid_repair(), col("addresses_failure_id")
    )
    return (
        events_df.where(col("event_id").isNotNull())
        .withColumns({"failure_id": failure_id, "is_repair": expr(silver.IS_REPAIR)})
        .select(
            *OPEN_FAILURE_COLUMNS,
            "is_repair",
            silver.delivery_rank(events_df).alias(RANK_COLUMN),
        )
    )


def update_open_failures(warehouse: Warehouse, links: DataFrame, batch_id: int) -> None:
    """Apply a micro-batch of `failure_links`, recomputing only the affected failures."""
    with warehouse.working_folder() as folder:
        affected_keys_df, df = apply_versions(
            BatchWriter(warehouse, LINK_JOURNAL, batch_id),
            folder.hold(deduplicate_batch(links)),
            key="event_id",
            version=RANK_COLUMN,
            group=["failure_id"],
        )
    failures_df = df.where(~col("is_repair")).select(*OPEN_FAILURE_COLUMNS)
    repairs_df = df.where("is_repair").select(
        col("failure_id").alias("addresses_failure_id")
    )
    writer = BatchWriter(warehouse, LIVE_OPEN_FAILURES, batch_id)
    writer.write(open_failures(failures_df, repairs_df), affected_keys_df)


def keep_open_failures_current(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None
) -> DataFrame:
    """Maintain the open failures table; a correction that voids a repair reopens its failure."""
    links_df = failure_links(bronze)
    warehouse.ensure(LIVE_OPEN_FAILURES, links_df.select(*OPEN_FAILURE_COLUMNS).schema)
    process_batch = partial(update_open_failures, warehouse)
    run_micro_batches(
        warehouse, LIVE_OPEN_FAILURES.name, links_df, process_batch, every
    )
    return warehouse.read(LIVE_OPEN_FAILURES)
