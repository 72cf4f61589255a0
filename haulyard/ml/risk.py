"""Train the failure classifier on labelled condition readings and score readings with it."""

from __future__ import annotations

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from haulyard.ml.fitting import SEED, class_label, fit
from haulyard.sources.inputs import create_summary_df

# Condition reading columns used as model features.
FEATURES = (
    "equipment_age_days",
    "avg_temperature",
    "vibration_level",
    "maintenance_count",
)

# Risk labels: high if the failure probability exceeds 0.5, low otherwise.
HIGH_RISK = "HIGH RISK"
LOW_RISK = "LOW RISK"


def filter_complete(readings: DataFrame) -> DataFrame:
    """Return the readings with no missing features."""
    return readings.dropna(subset=FEATURES)


def filter_labelled(readings: DataFrame) -> DataFrame:
    """Return the complete readings that have a valid label."""
    return filter_complete(readings).where(col("will_fail").isin(0, 1))


def build_random_forest() -> RandomForestClassifier:
    """Build the default failure classifier."""
    return RandomForestClassifier(
        numTrees=20, maxDepth=5, seed=SEED, rawPredictionCol=""
    )


def build_logistic_regression() -> GeneralizedLinearRegression:
    """Build an unregularised logistic regression whose `prediction` is the probability of label 1.

    Iteratively reweighted least squares (IRLS) converges in a few iterations, whereas a
    gradient-based solver would need dozens for the same precision.
    """
    return GeneralizedLinearRegression(family="binomial", tol=1e-8)


def train(readings: DataFrame, classifier: Estimator | None = None) -> PipelineModel:
    """Fit a classifier (the random forest by default) on the labelled readings.

    With no labelled readings, the model has no stages and scores every reading as zero risk.
    """
    training_df = filter_labelled(readings).select(
        *FEATURES, class_label(col("will_fail"), 2)
    )
    return fit(classifier or build_random_forest(), FEATURES, training_df)


def score(model: PipelineModel, readings: DataFrame) -> DataFrame:
    """Add `prediction`, `failure_probability` and `failure_risk` to the complete readings.

    `readings` may be a streaming DataFrame.
    """
    return with_risk(model, filter_complete(readings))


def with_risk(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the three output columns of `score`; `df` must have all of the model's features."""
    scored = model.transform(df)
    if "probability" in scored.columns:
        probability = vector_to_array("probability")[1]
    else:
        probability = col("prediction") if model.stages else lit(0.0)
    is_high_risk = col("failure_probability") > 0.5
    return scored.withColumn("failure_probability", probability).select(
        *df.columns,
        is_high_risk.cast("int").alias("prediction"),
        "failure_probability",
        when(is_high_risk, HIGH_RISK).otherwise(LOW_RISK).alias("failure_risk"),
    )


def feature_importance(readings: DataFrame) -> DataFrame:
    """Rank features by random forest impurity importance, using equal values if all are zero."""
    stages = train(readings).stages
    importances = stages[-1].featureImportances.toArray().tolist() if stages else []
    if not any(importances):
        importances = [1 / len(FEATURES)] * len(FEATURES)
    ranked = sorted(zip(FEATURES, importances), key=lambda pair: (-pair[1], pair[0]))
    return create_summary_df(
        readings.sparkSession,
        [
            (feature, importance, rank)
            for rank, (feature, importance) in enumerate(ranked, start=1)
        ],
        "feature string, importance double, importance_rank int",
    )


def failure_log_odds(readings: DataFrame) -> DataFrame:
    """Return the intercept and the change in the log odds of failure per unit of each feature."""
    row_count = filter_labelled(readings).count()
    coefficients = [0.0] * (1 + len(FEATURES))
    if row_count:
        model = train(readings, build_logistic_regression()).stages[-1]
        coefficients = [model.intercept, *model.coefficients.toArray().tolist()]
    return create_summary_df(
        readings.sparkSession,
        [
            (term, value, row_count)
            for term, value in zip(("intercept", *FEATURES), coefficients)
        ],
        "term string, coefficient double, training_rows bigint",
    )
