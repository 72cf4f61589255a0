"""Folder and marker file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMPLETE"

_SNAPSHOT_PREFIX = "edition-"

# Paths allocated by this run. Nothing outside them is ever deleted.
_own_paths: set[str] = set()


class Folder:
    """A folder on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._system.makeQualified(hadoop_path)
        self.path = self._location.toString()
        self.name = self.path.rpartition("/")[2]

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def make(self) -> None:
        self._system.mkdirs(self._location)

    def mark(self, marker: str) -> None:
        """Atomically create an empty marker file."""
        self.write_text(marker, "")

    def has(self, marker: str) -> bool:
        return self._system.exists(self._location.suffix(f"/{marker}"))

    def write_text(self, name: str, text: str) -> None:
        stream = self._system.create(self._location.suffix(f"/{name}"))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._location.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def names(self) -> list[str]:
        """Return sorted file and subfolder names, or an empty list if the folder is missing."""
        entries = self._system.listStatus(self._location) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subfolders."""
        return self._system.getContentSummary(self._location).getLength()

    def data_file_sizes(self) -> list[int]:
        """Return the size in bytes of each Parquet file, including those in subfolders."""
        sizes, pending = [], [self._location]
        while pending:
            for entry in self._system.listStatus(pending.pop()):
                if entry.isDirectory():
                    pending.append(entry.getPath())
                elif entry.getPath().getName().endswith(".parquet"):
                    sizes.append(entry.getLen())
        return sizes

    def hand_over(self, name: str, target: Folder) -> None:
        """Move a file into the target folder."""
        source_path, target_path = (
            folder._location.suffix(f"/{name}") for folder in (self, target)
        )
        if not self._system.rename(source_path, target_path):
            raise OSError(f"Cannot move {name} from {self.path} to {target.path}")

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet in a new subfolder and read it back."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def new_child(self, prefix: str = "") -> Folder:
        """Allocate a unique subfolder path owned by this run."""
        child = self / f"{prefix}{uuid.uuid4().hex[:12]}"
        _own_paths.add(child.path)
        return child

    def discard(self) -> None:
        """Delete the folder if this run allocated it or its parent with `new_child`."""
        if self.path in _own_paths or self.path.rpartition("/")[0] in _own_paths:
            # Delete the marker first so that a partially deleted folder never appears committed.
            self._system.delete(self._location.suffix(f"/{COMMIT_MARKER}"), False)
            self._system.delete(self._location, True)
            _own_paths.discard(self.path)

    def temporary_child(self, prefix: str) -> Folder:
        """Create a temporary subfolder that is deleted when the application exits."""
        child = self.new_child(prefix)
        child.make()
        self._system.deleteOnExit(child._location)
        return child

    @contextmanager
    def working_child(self) -> Iterator[Folder]:
        """Yield a temporary subfolder that is deleted when the `with` block exits."""
        child = self.new_child()
        try:
            yield child
        finally:
            child.discard()

    def edition_names(self) -> list[str]:
        """Return snapshot folder names, oldest first, including uncommitted ones."""
        return [name for name in self.names() if name.startswith(_SNAPSHOT_PREFIX)]

    def latest_edition(self) -> Folder | None:
        """Return the latest committed snapshot folder, if any."""
        newest_first = reversed(self.edition_names())
        return next(
            (
                self / name
                for name in newest_first
                if self.has(f"{name}/{COMMIT_MARKER}")
            ),
            None,
        )

    def edition_number(self) -> int:
        return int(self.name.split("-")[1])

    @contextmanager
    def new_edition(self) -> Iterator[Folder]:
        """Yield a new snapshot folder and commit it atomically if the block succeeds."""
        latest = self.latest_edition()
        snapshot_dir = self.new_child(
            f"{_SNAPSHOT_PREFIX}{latest.edition_number() + 1 if latest else 1:08d}-"
        )
        try:
            yield snapshot_dir
        except Exception:
            snapshot_dir.discard()
            raise
        snapshot_dir.mark(COMMIT_MARKER)
