"""Storage layout and catalog management for a domain's files and tables.

Each domain has one schema for all layers; a table's layer is its `quality` property. Tables are
plain Parquet folders registered in the catalog::

    <root>/<schema>/<raw folder>/events/    landed JSON Lines files
    <root>/<schema>/_checkpoints/<job>/     streaming checkpoints
    <root>/<schema>/models/<name>/          saved MLlib models
    <root>/<schema>/<table>/                table data, versioned or partitioned
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from haulyard.operators.lineage import create_temp_folder
from haulyard.session import run_concurrently
from haulyard.sources.editions import VIEW_PARTS, StoredTable
from haulyard.sources.files import COMMIT_MARKER, Folder
from haulyard.sources.inputs import source_path
from haulyard.sources.schemas import SOURCE_SCHEMAS

SESSION_CATALOG = "spark_catalog"
CATALOG_SETTING = "spark.haulyard.catalog"
ROOT_SETTING = "spark.haulyard.root"

# Raw folder name for each supported domain.
RAW_FOLDERS = {
    "maintenance": "truck_maintenance_events_raw",
    "transport": "transport_events_raw",
}

PartitionValue = int | str | date


@dataclass(frozen=True)
class Table:
    """A table definition: name, layer (bronze, silver or gold) and description.

    A table with `partition_by` is written one partition at a time. All others are versioned: rows
    are upserted by `key`, looked up efficiently by any column set in `lookups`, and sorted within
    each file by `sort_by` to enable data skipping for filters on that column.
    """

    name: str
    layer: str
    comment: str
    partition_by: str | None = None
    key: tuple[str, ...] = ()
    lookups: tuple[tuple[str, ...], ...] = ()
    sort_by: str | None = None


@dataclass(frozen=True)
class Source:
    """An upstream source table. `version` changes with its data, or is None if unknown."""

    rows: DataFrame
    version: str | None

    def read(self) -> DataFrame:
        return self.rows


def new_run_id() -> str:
    """Generate a unique run ID that sorts by start time."""
    return f"run-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _sql_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _columns_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{_quote_identifier(f.name)} {f.dataType.simpleString()}" for f in schema
    )


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


class Warehouse:
    """A domain's catalog schema, stored under a root folder.

    The constructor creates the schema if it is missing. Each table must have one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        catalog: str,
        domain: str,
        root: str,
        schema: str | None = None,
    ):
        if domain not in RAW_FOLDERS:
            raise ValueError(
                f"Unknown domain {domain!r}; choose from {sorted(RAW_FOLDERS)}"
            )
        self.spark = spark
        self.catalog = catalog
        self.domain = domain
        self.root = root
        self.schema = schema or domain
        self.namespace = (
            f"{_quote_identifier(catalog)}.{_quote_identifier(self.schema)}"
        )
        self.folder = Folder(spark, root) / self.schema
        self._create_schema()

    @classmethod
    def scratch(cls, spark: SparkSession, domain: str) -> Warehouse:
        """Create an empty warehouse in the shared temp folder for the application's lifetime."""
        schema = f"{domain}_{uuid.uuid4().hex[:12]}"
        return cls(
            spark, SESSION_CATALOG, domain, create_temp_folder(spark).path, schema
        )

    @classmethod
    def of_session(cls, spark: SparkSession, domain: str) -> Warehouse:
        """Return the session's configured warehouse, or a scratch one if no root is set."""
        root = spark.conf.get(ROOT_SETTING, None)
        if not root:
            return cls.scratch(spark, domain)
        return cls(
            spark, spark.conf.get(CATALOG_SETTING, SESSION_CATALOG), domain, root
        )

    def make_folders(self) -> None:
        """Create the raw and checkpoint folders if they are missing."""
        Folder(self.spark, self.raw_folder()).make()
        (self.folder / "_checkpoints").make()

    def raw_folder(self, subfolder: str = "events") -> str:
        return f"{self.folder.path}/{RAW_FOLDERS[self.domain]}/{subfolder}"

    def checkpoint_folder(self, job: str) -> str:
        return f"{self.folder.path}/_checkpoints/{job}"

    def working_folder(self) -> AbstractContextManager[Folder]:
        """Return a temp folder scoped to a `with` block, so long runs do not accumulate files."""
        return (self.folder / "_working").working_child()

    def model_folder(self, name: str) -> Folder:
        return self.folder / f"models/{name}"

    def table_folder(self, table: Table) -> str:
        return f"{self.folder.path}/{table.name}"

    def full_name(self, name: str) -> str:
        return f"{self.namespace}.{_quote_identifier(name)}"

    def register_sources(self, data_dir: str, names: Iterable[str]) -> None:
        """Register sources as external tables without moving their files."""
        for name in names:
            location = _sql_literal(
                Folder(self.spark, source_path(data_dir, name)).path
            )
            if self.spark.catalog.tableExists(self.full_name(name)):
                self.spark.sql(
                    f"ALTER TABLE {self.full_name(name)} SET LOCATION {location}"
                )
            else:
                self.spark.sql(
                    f"CREATE TABLE {self.full_name(name)} ({SOURCE_SCHEMAS[name]}) "
                    f"USING parquet LOCATION {location}"
                )

    def source(self, name: str) -> DataFrame:
        """Refresh and read a table in this schema that an upstream system populates."""
        self.spark.catalog.refreshTable(self.full_name(name))
        return self.spark.table(self.full_name(name))

    def sources(
        self, names: Sequence[str], data_dir: str | None = None
    ) -> dict[str, Source]:
        """Return source tables by name, registering them first if `data_dir` is given."""
        if data_dir:
            self.register_sources(data_dir, names)
        versions = run_concurrently(
            self.spark, [partial(self._version_of_files, n) for n in names]
        )
        return {
            name: Source(self.source(name), version)
            for name, version in zip(names, versions)
        }

    def stored(self, table: Table) -> StoredTable:
        """Return the versioned storage for an unpartitioned table."""
        return StoredTable(self, table)

    def exists(self, table: Table) -> bool:
        """Return whether the table has been written, in this session or an earlier one."""
        return self.spark.catalog.tableExists(
            self.full_name(table.name)
        ) or self._reattach(table)

    def ensure(self, table: Table, schema: StructType) -> None:
        """Create an empty table if missing, or recover partitions written by other processes."""
        if not table.partition_by:
            if not self.exists(table):
                self.stored(table).create(schema)
        elif self.exists(table):
            self.spark.catalog.recoverPartitions(self.full_name(table.name))
        else:
            (self.folder / table.name).make()
            self.register(table, schema)

    def read(self, table: Table) -> DataFrame:
        if not self.exists(table):
            raise LookupError(f"{self.full_name(table.name)} has not been written yet")
        if table.partition_by:
            return self.spark.table(self.full_name(table.name))
        return self.stored(table).read()

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Atomically overwrite a table and read it back. A failed write keeps the existing rows."""
        stored = self.stored(table)
        stored.replace(df)
        return stored.read()

    def append(self, table: Table, df: DataFrame) -> None:
        """Atomically append rows to a table without rewriting existing files."""
        self.stored(table).add(df)

    def replace_partition(
        self, table: Table, value: PartitionValue, df: DataFrame
    ) -> DataFrame:
        """Idempotently overwrite one partition and read it back, leaving the others unchanged.

        The new rows are materialized before the partition's existing rows are deleted.
        """
        df = df.drop(table.partition_by)
        folder = self._partition_folder(table, value)
        if folder.exists():
            with self.working_folder() as temp_folder:
                temp_folder.hold(df).write.mode("overwrite").parquet(folder.path)
        else:
            df.write.parquet(folder.path)
        self._register_partition(table, value, df)
        return self.spark.read.schema(df.schema).parquet(folder.path)

    def add_partition(self, table: Table, value: PartitionValue, df: DataFrame) -> None:
        """Write a partition exactly once; a retry only completes an interrupted write.

        Files are published once all are staged and never deleted, so streams can read the table.
        """
        folder = self._partition_folder(table, value)
        staging = folder / "_staged"
        if not staging.has(COMMIT_MARKER):
            df.write.mode("overwrite").parquet(staging.path)
            staging.mark(COMMIT_MARKER)
        for name in staging.names():
            if name.endswith(".parquet"):
                staging.hand_over(name, folder)
        self._register_partition(table, value, df)

    def has_partition(self, table: Table, value: PartitionValue) -> bool:
        return self._partition_folder(table, value).exists()

    def partition_values(self, table: Table) -> list[str]:
        """List a table's partition values as strings, based on its folder names."""
        prefix = f"{table.partition_by}="
        names = (self.folder / table.name).names()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def register(
        self, table: Table, schema: StructType, location: str | None = None
    ) -> None:
        """Register an external table in the catalog, with its comment and `quality` property."""
        name = self.full_name(table.name)
        location_sql = _sql_literal(location or self.table_folder(table))
        columns = _columns_ddl(schema)
        table_type = self._kind_of(name)
        if table_type == "VIEW":
            self.spark.sql(f"DROP VIEW {name}")
            for backing_table in (
                self.full_name(f"{table.name}__{part}") for part in VIEW_PARTS
            ):
                if self._kind_of(backing_table) == "EXTERNAL":
                    self.spark.sql(f"DROP TABLE {backing_table}")
        elif table_type:
            if not table.partition_by and self._property(name, "shape") == _digest(
                columns
            ):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location_sql}")
                return
            # Dropping an external table does not delete its files.
            self.spark.sql(f"DROP TABLE {name}")
        partitioning = (
            f"PARTITIONED BY ({table.partition_by})" if table.partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet "
            f"{partitioning or 'OPTIONS (recursiveFileLookup true)'} LOCATION {location_sql} "
            f"COMMENT {_sql_literal(table.comment)} "
            f"TBLPROPERTIES (quality {_sql_literal(table.layer)}, shape '{_digest(columns)}')"
        )
        if table.partition_by:
            self.spark.catalog.recoverPartitions(name)

    def register_view(self, table: Table, query: str) -> None:
        """Register the table as a view over `query`, with its comment and `quality` property."""
        name = self.full_name(table.name)
        if self._kind_of(name) == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} COMMENT {_sql_literal(table.comment)} "
            f"TBLPROPERTIES (quality {_sql_literal(table.layer)}) AS {query}"
        )

    def layer_of(self, table: Table) -> str:
        """Return the table's `quality` property from the catalog."""
        return self._property(self.full_name(table.name), "quality")

    def inventory(
        self, aggregates_by_table: Mapping[Table, Iterable[Column]]
    ) -> DataFrame:
        """Return each table's name, layer, row count and extra aggregates, read from storage."""
        summary_dfs = [
            self.read(table).agg(
                lit(table.name).alias("table_name"),
                lit(self.layer_of(table)).alias("layer"),
                count("*").alias("row_count"),
                *aggregates,
            )
            for table, aggregates in aggregates_by_table.items()
        ]
        return reduce(DataFrame.unionByName, summary_dfs)

    def _property(self, name: str, key: str) -> str | None:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(key)

    def _version_of_files(self, name: str) -> str | None:
        """Hash the file paths, sizes and mtimes of a plain Parquet table; otherwise return None."""
        describe_rows = self.spark.sql(
            f"DESCRIBE EXTENDED {self.full_name(name)}"
        ).collect()
        details = {row.col_name: row.data_type for row in describe_rows}
        if details.get("Provider") != "parquet" or "Partition Provider" in details:
            return None
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        df = reader.load(unquote(details["Location"]))
        return str(
            df.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[
                0
            ]
        )

    def _kind_of(self, name: str) -> str | None:
        """Return the catalog table type (EXTERNAL or VIEW), or None if `name` is not registered."""
        catalog = self.spark.catalog
        table_type = (
            catalog.getTable(name).tableType if catalog.tableExists(name) else None
        )
        if table_type not in (None, "EXTERNAL", "VIEW"):
            raise ValueError(
                f"{name} is managed by the catalog and cannot be redefined here"
            )
        return table_type

    def _partition_folder(self, table: Table, value: PartitionValue) -> Folder:
        return self.folder / f"{table.name}/{table.partition_by}={value}"

    def _register_partition(
        self, table: Table, value: PartitionValue, df: DataFrame
    ) -> None:
        name = self.full_name(table.name)
        if self.spark.catalog.tableExists(name):
            partition = f"PARTITION ({table.partition_by} = {_sql_literal(value)})"
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition}")
        else:
            self.register(table, df.withColumn(table.partition_by, lit(value)).schema)

    def _create_schema(self) -> None:
        path = self.folder.path
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.namespace} LOCATION {_sql_literal(path)}"
        )
        details = dict(self.spark.sql(f"DESCRIBE SCHEMA {self.namespace}").collect())
        if Folder(self.spark, unquote(details["Location"])).path != path:
            raise ValueError(
                f"{self.namespace} is stored at {details['Location']}, not at {path}"
            )

    def _reattach(self, table: Table) -> bool:
        """Re-register a table from an earlier session's files, as in-memory catalogs require."""
        folder = self.folder / table.name
        if not folder.exists():
            return False
        if not table.partition_by:
            stored = self.stored(table)
            if stored.latest:
                stored.publish()
            return bool(stored.latest)
        try:
            schema = self.spark.read.parquet(folder.path).schema
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return False
            raise
        self.register(table, schema)
        return True
