"""Seasonal forecast of daily failure counts by failure type.

Each type is fitted by weighted least squares, with an intercept, yearly and weekly Fourier terms,
and higher weights for recent days. All types share one date range and therefore one small solver
matrix. Only five sums differ per type, and a single aggregation computes them for any number of
types. Days without failures contribute nothing to the sums, so no zero-filling is needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date, timedelta
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
)

from haulyard.functions.numbers import or_zero
from haulyard.functions.times import utc_date
from haulyard.operators.lineage import materialize

Days = TypeVar("Days", Column, np.ndarray)

PERIODS_IN_DAYS = (365.25, 7)
HALF_LIFE_DAYS = 270

# Ridge penalty that shrinks the seasonal terms towards zero; matters most for short histories.
_FOURIER_PENALTY = 5.0


def _fourier_terms(
    day: Days, sin: Callable[[Days], Days], cos: Callable[[Days], Days]
) -> list[Days]:
    angles = [day * (2 * math.pi / period) for period in PERIODS_IN_DAYS]
    return [
        day * 0.0 + 1.0,
        *(trig_fn(angle) for angle in angles for trig_fn in (sin, cos)),
    ]


def _decay_weight(day: Days) -> Days:
    return 2.0 ** (day / HALF_LIFE_DAYS)


def _build_solver_matrix(first_day: int) -> list[list[float]]:
    """Return the inverse regularised Gram matrix, which maps weighted sums to coefficients."""
    days = np.arange(first_day, 0.0)
    terms = np.array(_fourier_terms(days, np.sin, np.cos))
    penalty = np.diag([0.0] + [_FOURIER_PENALTY] * (len(terms) - 1))
    return np.linalg.inv((terms * _decay_weight(days)) @ terms.T + penalty).tolist()


def forecast_failures(
    dated_failures: DataFrame, start: date, horizon_days: int = 30
) -> DataFrame:
    """Return predicted and actual daily failure counts per type for `horizon_days` from `start`.

    The fit uses every day before `start` since the first failure, including days with no failures.
    """
    day = col("day")
    counts = materialize(
        dated_failures.dropna(subset="failure_type")
        .withColumn("day", datediff(utc_date("failure_timestamp"), lit(start)))
        .groupBy("failure_type", "day")
        .agg(count("*").alias("failures"))
    )
    history = counts.where(day < 0)
    first_day = history.agg(F.min("day")).first()[0] or -1

    terms = _fourier_terms(day, F.sin, F.cos)
    weighted_count = col("failures") * _decay_weight(day)
    weighted_sums = history.groupBy("failure_type").agg(
        array(*(F.sum(weighted_count * term) for term in terms)).alias("sums")
    )
    prediction = sum(
        term * sum(factor * col("sums")[index] for index, factor in enumerate(row))
        for term, row in zip(terms, _build_solver_matrix(first_day))
    )
    end = start + timedelta(days=horizon_days - 1)
    return (
        weighted_sums.withColumn(
            "forecast_date", explode(sequence(lit(start), lit(end)))
        )
        .withColumn("day", datediff("forecast_date", lit(start)))
        .join(counts.where(day >= 0), ["failure_type", "day"], "left")
        .select(
            "failure_type",
            "forecast_date",
            greatest(prediction, lit(0.0)).alias("predicted_failures"),
            or_zero("failures").alias("actual_failures"),
        )
    )
