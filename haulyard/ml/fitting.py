"""Shared training utilities: random seed, feature assembly and deterministic fitting."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame

from haulyard.operators.lineage import checkpoint

SEED = 42
EXAMPLES_PER_PARTITION = 100_000

_log = logging.getLogger(__name__)


def class_label(index: Column, n_classes: int) -> Column:
    """Build a `label` column whose metadata declares all classes, even those unseen in training."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    return index.cast("double").alias("label", metadata=metadata)


def build_assembler(columns: Sequence[str]) -> VectorAssembler:
    """Build an assembler that combines `columns` into the `features` vector."""
    return VectorAssembler(inputCols=list(columns), outputCol="features")


def fit(
    estimator: Estimator,
    feature_cols: Sequence[str],
    train_df: DataFrame,
    examples_per_partition: int = EXAMPLES_PER_PARTITION,
) -> PipelineModel:
    """Fit a pipeline to predict `label` from `feature_cols`. It has no stages if input is empty.

    Random forest sampling depends on partitioning and row order. The data is therefore partitioned
    and sorted by value, making the model reproducible on any cluster and for any input order.
    """
    n_examples = train_df.count()
    if not n_examples:
        _log.warning("%s has no examples to learn from", type(estimator).__name__)
        return PipelineModel([])
    columns = [*feature_cols, "label"]
    n_partitions = n_examples // examples_per_partition + 1
    repartitioned = train_df.select(*columns).repartition(n_partitions, *columns)
    train_df = checkpoint(repartitioned.sortWithinPartitions(*columns))
    # A newly fitted random forest references the session through its training summary, and a
    # session with observed metrics cannot be serialized to executors. Copying drops the summary.
    return (
        Pipeline(stages=[build_assembler(feature_cols), estimator]).fit(train_df).copy()
    )
