"""Appends, upserts and deletes on tables that are loaded in numbered batches.

Each batch writes only its own rows and deleted keys. Writes are idempotent: a batch retried after
an interruption sees the table's pre-batch state and gets back the rows it originally wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from haulyard.sources.warehouse import Table, Warehouse


class BatchWriter:
    """Read a table as of one batch and commit that batch's single write.

    Only the latest batch can be retried with the same ID, because later batches depend on earlier
    ones. The first batch overwrites any existing data in the table.
    """

    def __init__(self, warehouse: Warehouse, table: Table, batch_id: int):
        self._warehouse = warehouse
        self._batch_id = batch_id
        self._stored = stored = warehouse.stored(table)
        self.is_repeat = stored.batch == batch_id
        if stored.batch is None:
            self._earlier = ()
        elif stored.batch > batch_id:
            raise ValueError(
                f"{table.name} is at batch {stored.batch}, past batch {batch_id}"
            )
        elif self.is_repeat:
            stored.publish()
            self._earlier = (
                stored.latest.previous_layers if stored.latest.change else ()
            )
        else:
            stored.tidy()
            self._earlier = stored.latest.layers
        self.is_first = not self._earlier

    def earlier(self, lookup_df: DataFrame) -> DataFrame:
        """Return rows from earlier batches that match `lookup_df`. Do not call if `is_first`."""
        return self._stored.read(self._earlier, lookup_df)

    def current(self, lookup_df: DataFrame | None = None) -> DataFrame:
        """Return the table's rows after this batch's write, optionally filtered by `lookup_df`."""
        return self._stored.read(matching=lookup_df)

    def write(
        self,
        df: DataFrame,
        deleted_keys_df: DataFrame | None = None,
        on_written: Callable[[], object] | None = None,
    ) -> DataFrame:
        """Write the batch's rows and read them back.

        In a keyed table, this replaces all existing rows for the keys in `df` and deletes those
        for the keys in `deleted_keys_df`.
        """
        if self.is_repeat:
            return self._stored.changed_rows()
        if self.is_first:
            self._stored.replace(df, on_written, batch=self._batch_id)
        else:
            self._stored.add(df, deleted_keys_df, on_written, batch=self._batch_id)
        return self._stored.changed_rows()

    def write_unseen(self, df: DataFrame) -> DataFrame:
        """Deduplicate `df` and write the rows not already found via the table's first lookup."""
        if self.is_first:
            return self.write(df.distinct())
        with self._warehouse.working_folder() as folder:
            incoming_df = folder.hold(df.distinct())
            existing_df = self.earlier(
                incoming_df.select(*self._stored.table.lookups[0])
            )
            return self.write(incoming_df.subtract(existing_df))
