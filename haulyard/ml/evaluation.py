"""Out-of-time evaluation of failure classifiers: test data always postdates training data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    trunc,
)

from haulyard.functions.numbers import safe_divide
from haulyard.ml import risk
from haulyard.ml.fitting import SEED
from haulyard.ml.serving import train_and_save
from haulyard.ml.tables import HOLDOUT_SCORES
from haulyard.session import run_concurrently
from haulyard.sources.inputs import create_summary_df
from haulyard.sources.warehouse import Warehouse

# Maps each evaluation count to its SQL predicate over the scored readings.
_OUTCOME_CONDITIONS = {
    "test_rows": "true",
    "test_positives": "will_fail = 1",
    "true_positives": "will_fail = 1 AND prediction = 1",
    "false_positives": "will_fail = 0 AND prediction = 1",
    "true_negatives": "will_fail = 0 AND prediction = 0",
    "false_negatives": "will_fail = 1 AND prediction = 0",
}
_RESULT_SCHEMA = (
    ", ".join(f"{name} bigint" for name in _OUTCOME_CONDITIONS)
    + ", accuracy double, auc double"
)


def _count_outcome(outcome: str) -> Column:
    return count_if(expr(_OUTCOME_CONDITIONS[outcome]))


def _accuracy() -> Column:
    return safe_divide(count_if(col("prediction") == col("will_fail")), count("*"))


def split_train_test(readings: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split labelled readings into train (before `cutoff`) and test (on or after) sets."""
    labelled = risk.filter_labelled(readings)
    return labelled.where(col("reading_date") < cutoff), labelled.where(
        col("reading_date") >= cutoff
    )


def evaluate(scored: DataFrame) -> dict[str, float | None]:
    """Return confusion matrix counts, accuracy and exact ROC AUC (None without both classes)."""
    counts = (_count_outcome(outcome).alias(outcome) for outcome in _OUTCOME_CONDITIONS)
    metrics = scored.agg(*counts, _accuracy().alias("accuracy")).first().asDict()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="failure_probability", labelCol="will_fail", numBins=0
    )
    has_both_classes = 0 < metrics["test_positives"] < metrics["test_rows"]
    return {**metrics, "auc": evaluator.evaluate(scored) if has_both_classes else None}


def compare_models(
    warehouse: Warehouse, readings: DataFrame, cutoff: date
) -> DataFrame:
    """Train three classifiers on data before `cutoff`, save holdout scores and return metrics."""
    spark = warehouse.spark
    classifiers = {
        "logistic_regression": risk.build_logistic_regression(),
        "decision_tree": DecisionTreeClassifier(maxDepth=5, seed=SEED),
        "random_forest": risk.build_random_forest(),
    }
    train_df, test_df = split_train_test(readings, cutoff)
    fit_tasks = [
        partial(risk.train, train_df, classifier) for classifier in classifiers.values()
    ]
    train_rows, *models = run_concurrently(spark, [train_df.count, *fit_tasks])

    output_cols = ("reading_id", "will_fail", "prediction", "failure_probability")
    scores = [
        risk.score(model, test_df).select(lit(name).alias("model"), *output_cols)
        for name, model in zip(classifiers, models)
    ]
    holdout_scores = warehouse.replace(HOLDOUT_SCORES, reduce(DataFrame.union, scores))

    def evaluate_model(name: str) -> tuple:
        return (
            name,
            train_rows,
            *evaluate(holdout_scores.where(col("model") == name)).values(),
        )

    results = run_concurrently(
        spark, [partial(evaluate_model, name) for name in classifiers]
    )
    return create_summary_df(
        spark, results, f"model string, train_rows bigint, {_RESULT_SCHEMA}"
    )


def accuracy_by_month(scored: DataFrame) -> DataFrame:
    """Compute monthly classification metrics on labelled readings to detect model drift."""
    month = trunc("reading_date", "month").alias("month_start")
    true_pos = _count_outcome("true_positives")
    predicted_pos = count_if(col("prediction") == 1)
    return scored.groupBy(month).agg(
        count("*").alias("reading_count"),
        _count_outcome("test_positives").alias("failure_count"),
        avg("vibration_level").alias("avg_vibration"),
        predicted_pos.alias("predicted_failures"),
        true_pos.alias("true_positives"),
        _accuracy().alias("accuracy"),
        safe_divide(true_pos, predicted_pos).alias("precision_rate"),
        safe_divide(true_pos, _count_outcome("test_positives")).alias("recall_rate"),
        avg("failure_probability").alias("avg_probability"),
    )


def retrain_monthly(
    warehouse: Warehouse, readings: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Train and save a random forest on data before each month start; evaluate it on that month."""

    def retrain(month: date) -> tuple:
        train_df, holdout_df = split_train_test(readings, month)
        model = train_and_save(
            warehouse, train_df, f"failure_risk_monthly/{month:%Y-%m}"
        )
        test_df = holdout_df.where(col("reading_date") < add_months(lit(month), 1))
        return month, train_df.count(), *evaluate(risk.score(model, test_df)).values()

    results = run_concurrently(
        warehouse.spark, [partial(retrain, month) for month in months]
    )
    schema = f"month_start date, train_rows bigint, {_RESULT_SCHEMA}"
    return create_summary_df(warehouse.spark, results, schema)
