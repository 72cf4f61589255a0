"""Checkpoint and materialize intermediate results so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from haulyard.sources.files import Folder

_intermediates: ContextVar[list[Folder]] = ContextVar("intermediates")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="haulyard-")
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_temp_folder(spark: SparkSession) -> Folder:
    """Create a subfolder of the checkpoint directory, to be deleted when the application exits."""
    return Folder(spark, get_checkpoint_dir(spark)).temporary_child("haulyard-")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so that repeated reads do not recompute it."""
    spark = df.sparkSession
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark)).path
    if not f"{spark.sparkContext.getCheckpointDir()}/".startswith(f"{checkpoint_dir}/"):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` as Parquet, enabling column pruning and accurate join size estimates."""
    folder = create_temp_folder(df.sparkSession)
    _intermediates.get([]).append(folder)
    return folder.hold(df)


@contextmanager
def temporary_results() -> Iterator[None]:
    """Delete data materialized in the block on exit; write or consume results inside the block."""
    temp_folders = []
    token = _intermediates.set(temp_folders)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for folder in temp_folders:
            folder.discard()
