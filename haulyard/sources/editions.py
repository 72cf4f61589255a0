"""Snapshot-based Parquet tables with atomic commits and incremental writes.

Data files are immutable. Each change writes a new snapshot folder with its rows and a manifest of
the folders that make up the table, and takes effect once the commit marker is written. An append
or upsert adds a layer. Keyed tables are merge-on-read: a key's rows in a newer layer supersede
those in older ones. Layers are merged as they accumulate.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, pmod, posexplode, xxhash64
from pyspark.sql.types import StructType

from haulyard.operators.joins import join_aggregate
from haulyard.sources.files import Folder

if TYPE_CHECKING:
    from haulyard.sources.warehouse import Table, Warehouse

# Target bucket size in bytes for layers that serve key lookups.
BUCKET_BYTES_SETTING = "spark.haulyard.bytesPerBucket"
DEFAULT_BUCKET_BYTES = 64 * 1024**2

MAX_LAYERS = 16

# A table with unmerged upserts is registered as a view over two tables with these suffixes.
VIEW_PARTS = ("base", "changes")

_MAX_BUCKETS = 4096
_MANIFEST_FILE = "_edition.json"
# Spark greatly underestimates the size of key columns in wide rows and would broadcast millions of
# keys on every read. Changes larger than this on disk use a sort-merge join instead.
_SMALL_CHANGE_BYTES = 4 * 1024**2

_LATEST_CHANGES_SQL = """
    SELECT {hint} * FROM {changes}
    LEFT SEMI JOIN (SELECT {key}, max(_layer) AS _layer FROM {changes} GROUP BY {key}) AS changed
    USING ({key}, _layer)"""
_CURRENT_ROWS_SQL = f"""
    SELECT {{hint}} {{columns}} FROM {{base}} LEFT ANTI JOIN {{changes}} AS changed USING ({{key}})
    UNION ALL
    SELECT {{columns}} FROM ({_LATEST_CHANGES_SQL}) WHERE NOT _removed"""


@dataclass(frozen=True)
class Layer:
    """A set of rows written together, stored in folders relative to the table root.

    A bucketed layer stores one copy of its rows per lookup key of the table. `layout` records the
    settings of a compacted layer, in which each folder is a monthly partition.
    """

    folders: Sequence[str]
    n_bytes: int
    n_buckets: int = 1
    layout: str | None = None


@dataclass(frozen=True)
class Snapshot:
    """A table's point-in-time state: its layers (oldest first), last change and previous state.

    `batch` is the ID of the last loaded batch and `stamp` holds writer-defined metadata.
    `change` is None if the last write was a full overwrite.
    """

    schema: dict
    version: str
    layers: Sequence[Layer] = ()
    batch: int | None = None
    stamp: Mapping[str, str] = field(default_factory=dict)
    previous_version: str | None = None
    previous_layers: Sequence[Layer] = ()
    change: Layer | None = None

    @classmethod
    def parse(cls, text: str) -> Snapshot:
        manifest = json.loads(text)
        layer_fields = {
            name: [Layer(**layer) for layer in manifest[name]]
            for name in ("layers", "previous_layers")
        }
        return cls(
            **manifest
            | layer_fields
            | {"change": manifest["change"] and Layer(**manifest["change"])}
        )

    def folders_in_use(self) -> set[str]:
        """Return referenced folders, including previous ones for running queries and batch retries."""
        layers = filter(None, [*self.layers, *self.previous_layers, self.change])
        return {folder for layer in layers for folder in layer.folders}


class StoredTable:
    """A handle for reading a table's latest snapshot and committing new ones."""

    def __init__(self, warehouse: Warehouse, table: Table):
        if table.partition_by:
            raise ValueError(
                f"{table.name} is written by partition and has no editions"
            )
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self.table = table
        self.folder = warehouse.folder / table.name
        self._place = self.folder.latest_edition()
        self.latest = self._place and Snapshot.parse(
            self._place.read_text(_MANIFEST_FILE)
        )

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.latest.schema)

    @property
    def version(self) -> str:
        return self.latest.version

    @property
    def batch(self) -> int | None:
        return self.latest and self.latest.batch

    def read(
        self, layers: Sequence[Layer] | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the given layers.

        If `matching` is given, semi-join the result with it. If its columns form one of the table's
        lookup keys, only the matching buckets are scanned.
        """
        layers = self.latest.layers if layers is None else layers
        paths = self._paths(layers, matching)
        if self.table.key and len(layers) > 1:
            changes_df = self._scan_changes(sum(paths[1:], []))
            df = self._query(
                _CURRENT_ROWS_SQL,
                layers[1:],
                base=self.scan(paths[0]),
                changes=changes_df,
            )
        else:
            df = self.scan(sum(paths, []))
        if matching is None:
            return df
        return join_aggregate(df, matching.distinct(), matching.columns, "left_semi")

    def scan(self, paths: Sequence[str], schema: StructType | None = None) -> DataFrame:
        """Read the given table folders as stored, without applying upserts or deletes."""
        reader = self._spark.read.schema(schema or self.schema).option(
            "recursiveFileLookup", True
        )
        full_paths = [f"{self.folder.path}/{path}" for path in paths]
        return (
            reader.parquet(*full_paths)
            if full_paths
            else reader.parquet(self._place.path).limit(0)
        )

    def changed_rows(self) -> DataFrame:
        """Return the rows written by the last change."""
        if self.latest.change and self.table.key:
            return self._last_change().where("NOT _removed").select(*self.schema.names)
        return self.read([self.latest.change] if self.latest.change else None)

    def changed_keys(self) -> DataFrame:
        """Return the keys written or deleted by the last change (an upsert). Keys may repeat."""
        return self._last_change().select(*self.table.key)

    def create(self, schema: StructType) -> None:
        """Create an empty table with the given schema."""
        self._commit(
            lambda snapshot_dir: Snapshot(schema.jsonValue(), snapshot_dir.name)
        )

    def replace(
        self,
        df: DataFrame,
        before_commit: Callable[[], object] | None = None,
        **metadata: object,
    ) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself.

        `before_commit` runs between the write and the commit. `metadata` sets `Snapshot` fields.
        """

        def write_snapshot(snapshot_dir: Folder) -> Snapshot:
            layer = self._write(snapshot_dir, df)
            if before_commit:
                before_commit()
            previous_layers = self.latest.layers if self.latest else ()
            snapshot = Snapshot(df.schema.jsonValue(), snapshot_dir.name, [layer])
            return replace(snapshot, previous_layers=previous_layers, **metadata)

        self._commit(write_snapshot)

    def add(
        self,
        df: DataFrame,
        deleted_keys: DataFrame | None = None,
        before_commit: Callable[[], object] | None = None,
        **metadata: object,
    ) -> None:
        """Append `df` as a new layer, upserting if the table has a key. Keys must be non-null.

        Keys in `deleted_keys` are deleted unless `df` has new rows for them.
        """
        if not (self.latest and self.latest.layers):
            self.replace(df, before_commit, **metadata)
            return

        def write_snapshot(snapshot_dir: Folder) -> Snapshot:
            changes_df = df.select(*self.schema.names)
            if self.table.key:
                changes_df = changes_df.withColumn("_removed", lit(False))
                if deleted_keys is not None:
                    tombstones_df = deleted_keys.withColumn("_removed", lit(True))
                    changes_df = changes_df.unionByName(
                        tombstones_df, allowMissingColumns=True
                    )
                changes_df = changes_df.withColumn(
                    "_layer", lit(snapshot_dir.edition_number())
                )
            previous = self.latest
            layer = self._write(snapshot_dir, changes_df)
            if before_commit:
                before_commit()
            history = {
                "previous_version": previous.version,
                "previous_layers": previous.layers,
            }
            layers = [*previous.layers, layer]
            return Snapshot(
                previous.schema,
                snapshot_dir.name,
                layers,
                change=layer,
                **history,
                **metadata,
            )

        self._commit(write_snapshot)

    def tidy(self) -> None:
        """Merge the newest layers if there are too many, and bucket the newest one if it is large.

        A layer is included in a merge only if it is at most twice the combined size of the newer
        ones, so a row is rewritten about once each time the table doubles in size.
        """
        layers = self.latest.layers
        start = len(layers) - 1
        if len(layers) >= MAX_LAYERS:
            start -= 1
            while start and layers[start - 1].n_bytes <= 2 * _total_bytes(
                layers[start:]
            ):
                start -= 1
        elif (
            not layers
            or layers[-1].n_buckets > 1
            or self._buckets_for(layers[-1:]) == 1
        ):
            return
        if start and self.table.key:
            changes_df = self._scan_changes(sum(self._paths(layers[start:]), []))
            merged_df = self._query(
                _LATEST_CHANGES_SQL, layers[start:], changes=changes_df
            )
        else:
            merged_df = self.read(layers[start:])
        n_buckets = self._buckets_for(layers[start:])
        self.rearrange(
            lambda snapshot_dir: [
                *layers[:start],
                self._write(snapshot_dir, merged_df, n_buckets),
            ]
        )

    def rearrange(self, write_layers: Callable[[Folder], Sequence[Layer]]) -> None:
        """Commit a new file layout for the same rows, using `write_layers` to write the new files."""
        snapshot = self.latest
        if snapshot.batch is None:
            snapshot = replace(
                snapshot, previous_version=None, previous_layers=(), change=None
            )
        self._commit(
            lambda snapshot_dir: replace(snapshot, layers=write_layers(snapshot_dir))
        )

    def publish(self) -> None:
        """Register the latest snapshot as a catalog table, or a view if it has unmerged upserts."""
        paths = self._paths(self.latest.layers)
        if not (self.table.key and len(paths) > 1):
            self._warehouse.register(
                self.table, self.schema, self._location(sum(paths, []))
            )
            return
        table_names = {}
        schemas = (self.schema, self._change_schema())
        for suffix, schema, folders in zip(
            VIEW_PARTS, schemas, (paths[0], sum(paths[1:], []))
        ):
            backing_table = replace(self.table, name=f"{self.table.name}__{suffix}")
            self._warehouse.register(backing_table, schema, self._location(folders))
            table_names[suffix] = self._warehouse.full_name(backing_table.name)
        query = self._sql(_CURRENT_ROWS_SQL, self.latest.layers[1:], **table_names)
        self._warehouse.register_view(self.table, query)

    def unused_editions(self) -> list[Folder]:
        """Return unreferenced snapshot folders. Only the run that created one ever deletes it."""
        referenced = {
            self._place.name,
            *(f.partition("/")[0] for f in self.latest.folders_in_use()),
        }
        return [
            self.folder / name
            for name in self.folder.edition_names()
            if name not in referenced
        ]

    def _commit(self, write_snapshot: Callable[[Folder], Snapshot]) -> None:
        with self.folder.new_edition() as snapshot_dir:
            snapshot = write_snapshot(snapshot_dir)
            snapshot_dir.write_text(_MANIFEST_FILE, json.dumps(asdict(snapshot)))
        expired_folders = (
            self.latest.folders_in_use() - snapshot.folders_in_use()
            if self.latest
            else ()
        )
        self._place, self.latest = snapshot_dir, snapshot
        self.publish()
        for folder in (
            *self.unused_editions(),
            *(self.folder / name for name in expired_folders),
        ):
            folder.discard()

    def _write(self, snapshot_dir: Folder, df: DataFrame, n_buckets: int = 1) -> Layer:
        if n_buckets > 1:
            bucket_ids = array(
                *(_bucket_id(lookup, n_buckets) for lookup in self.table.lookups)
            )
            bucketed_df = df.select(
                "*", posexplode(bucket_ids).alias("_lookup", "_bucket")
            )
            writer = bucketed_df.hint("rebalance", "_lookup", "_bucket").write
            writer.parquet(snapshot_dir.path, partitionBy=["_lookup", "_bucket"])
        else:
            sort_by = self.table.sort_by
            (df.sortWithinPartitions(sort_by) if sort_by else df).write.parquet(
                snapshot_dir.path
            )
        n_bytes = snapshot_dir.size()
        return Layer([snapshot_dir.name], n_bytes, n_buckets if n_bytes else 1)

    def _buckets_for(self, layers: Sequence[Layer]) -> int:
        """Return a power-of-two bucket count, so each bucket maps to one in any smaller layer."""
        bucket_bytes = int(
            self._spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )
        n_buckets = 1 << (_total_bytes(layers) // bucket_bytes).bit_length()
        return min(n_buckets, _MAX_BUCKETS) if self.table.lookups else 1

    def _paths(
        self, layers: Sequence[Layer], keys_df: DataFrame | None = None
    ) -> list[list[str]]:
        """Return the folders to scan for each layer, pruning buckets by `keys_df` where possible."""
        max_buckets = max((layer.n_buckets for layer in layers), default=1)
        lookup_index, bucket_ids = 0, None
        if (
            max_buckets > 1
            and keys_df is not None
            and tuple(keys_df.columns) in self.table.lookups
        ):
            lookup_index = self.table.lookups.index(tuple(keys_df.columns))
            key_columns = [
                col(name).cast(self.schema[name].dataType) for name in keys_df.columns
            ]
            bucket_ids = [
                row[0]
                for row in keys_df.select(_bucket_id(key_columns, max_buckets))
                .distinct()
                .collect()
            ]

        def get_layer_paths(layer: Layer) -> list[str]:
            if layer.n_buckets == 1:
                return list(layer.folders)
            lookup_path = f"{layer.folders[0]}/_lookup={lookup_index}"
            if bucket_ids is None:
                return [lookup_path]
            bucket_names = {
                f"_bucket={bucket_id % layer.n_buckets}" for bucket_id in bucket_ids
            }
            return [
                f"{lookup_path}/{name}"
                for name in (self.folder / lookup_path).names()
                if name in bucket_names
            ]

        return [get_layer_paths(layer) for layer in layers]

    def _location(self, paths: Sequence[str]) -> str:
        """Return a single path or glob pattern, so the catalog location can change atomically."""
        pattern = "{" + ",".join(paths) + "}" if len(paths) > 1 else "".join(paths)
        return f"{self.folder.path}/{pattern or self._place.name}"

    def _change_schema(self) -> StructType:
        return self.schema.add("_removed", "boolean").add("_layer", "integer")

    def _scan_changes(self, paths: Sequence[str]) -> DataFrame:
        return self.scan(paths, self._change_schema())

    def _last_change(self) -> DataFrame:
        return self._scan_changes(self.latest.change.folders)

    def _sql(self, template: str, change_layers: Sequence[Layer], **tables: str) -> str:
        columns = ", ".join(f"`{name}`" for name in self.schema.names)
        hint = (
            "/*+ MERGE(changed) */"
            if _total_bytes(change_layers) > _SMALL_CHANGE_BYTES
            else ""
        )
        return template.format(
            hint=hint, columns=columns, key=", ".join(self.table.key), **tables
        )

    def _query(
        self, template: str, change_layers: Sequence[Layer], **dfs: DataFrame
    ) -> DataFrame:
        query = self._sql(
            template, change_layers, **{name: f"{{{name}}}" for name in dfs}
        )
        return self._spark.sql(query, **dfs)


def _bucket_id(key_columns: Sequence[Column | str], n_buckets: int) -> Column:
    return pmod(xxhash64(*key_columns), lit(n_buckets))


def _total_bytes(layers: Sequence[Layer]) -> int:
    return sum(layer.n_bytes for layer in layers)
