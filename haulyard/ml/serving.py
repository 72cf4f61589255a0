"""Save the failure classifier and use it for nightly batch scoring or streaming inference."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from haulyard.ml import risk
from haulyard.ml.tables import ALERTS, PREDICTIONS, READING_SCORES
from haulyard.operators.ranking import first_per_key
from haulyard.sources.upsert import BatchWriter
from haulyard.sources.warehouse import Warehouse
from haulyard.streaming.runner import run_micro_batches

MODEL_NAME = "failure_risk"

_SCORE_COLUMNS = ("failure_probability", "failure_risk")


def save_model(warehouse: Warehouse, model: PipelineModel, name: str) -> None:
    """Save a new version of a model, keeping earlier versions."""
    with warehouse.model_folder(name).new_edition() as version:
        model.save(version.path)


def train_and_save(
    warehouse: Warehouse, readings: DataFrame, name: str = MODEL_NAME
) -> PipelineModel:
    """Train and save the random forest model."""
    model = risk.train(readings)
    save_model(warehouse, model, name)
    return model


def load_model(warehouse: Warehouse, name: str = MODEL_NAME) -> PipelineModel:
    """Load the latest model version that `save_model` finished writing."""
    version = warehouse.model_folder(name).latest_edition()
    if not version:
        raise LookupError(f"No model {name!r} has been saved in {warehouse.namespace}")
    return PipelineModel.load(version.path)


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest complete reading for each truck."""
    latest_first = [desc("reading_date"), desc("reading_id")]
    return first_per_key(risk.filter_complete(readings), ["equipment_id"], latest_first)


def score_fleet(
    warehouse: Warehouse, readings: DataFrame, score_date: date
) -> DataFrame:
    """Score each truck's latest reading as of `score_date` and return the scores for all dates.

    High-risk trucks are also stored as alerts. A rerun overwrites only its own date partition.
    """
    latest = latest_readings(readings.where(col("reading_date") <= score_date))
    scores = risk.score(load_model(warehouse), latest).select(
        "equipment_id", "reading_id", *_SCORE_COLUMNS
    )
    stored = warehouse.replace_partition(PREDICTIONS, score_date, scores)
    alerts = stored.where(col("failure_risk") == risk.HIGH_RISK)
    warehouse.replace_partition(ALERTS, score_date, alerts)
    return warehouse.read(PREDICTIONS).select("score_date", *scores.columns)


def score_stream(
    warehouse: Warehouse, readings: DataFrame, trigger_interval: str | None = None
) -> DataFrame:
    """Score a stream's complete readings, append each score exactly once, and return the table."""
    scores = risk.score(load_model(warehouse), readings).select(
        "reading_id", "equipment_id", "reading_date", *_SCORE_COLUMNS
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        BatchWriter(warehouse, READING_SCORES, batch_id).write(batch_df)

    warehouse.ensure(READING_SCORES, scores.schema)
    run_micro_batches(
        warehouse, READING_SCORES.name, scores, write_batch, trigger_interval
    )
    return warehouse.read(READING_SCORES)
