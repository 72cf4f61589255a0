"""K-means clustering of repairs and trucks, and distance-based repair outlier detection."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    greatest,
    hypot,
    lit,
    log1p,
    percentile_approx,
)

from haulyard.ml.fitting import SEED, build_assembler
from haulyard.operators.lineage import materialize

NUM_CLUSTERS = 3

# K-means converges when no centroid moves more than this fraction of the largest feature IQR.
_RELATIVE_TOLERANCE = 1e-3
_MAX_ITERATIONS = 200

_log = logging.getLogger(__name__)


def with_cluster(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Fit k-means on all rows and add each row's `cluster` and centroid array, `centre`.

    The input is scanned several times, so it should be materialized.
    """
    quartile_exprs = (
        percentile_approx(col_name, [0.25, 0.75], 100) for col_name in feature_cols
    )
    quartiles = df.agg(*quartile_exprs).first()
    if quartiles[0] is None:
        return df.withColumns({"cluster": lit(0), "centre": array(*feature_cols)})
    tolerance = _RELATIVE_TOLERANCE * max(upper - lower for lower, upper in quartiles)
    vectors = build_assembler(feature_cols).transform(df)
    model = KMeans(
        k=NUM_CLUSTERS,
        seed=SEED,
        tol=tolerance,
        maxIter=_MAX_ITERATIONS,
        predictionCol="cluster",
    ).fit(vectors)
    if model.summary.numIter >= _MAX_ITERATIONS:
        _log.warning(
            "The cluster centres were still moving after %d iterations", _MAX_ITERATIONS
        )
    centres = lit([centre.tolist() for centre in model.clusterCenters()])
    return (
        model.transform(vectors)
        .drop("features")
        .withColumn("centre", centres[F.col("cluster")])
    )


def cluster_repairs(timed_repairs: DataFrame) -> DataFrame:
    """Assign repairs to three clusters by unscaled duration and parts cost."""
    feature_cols = ("duration_hours", "parts_cost")
    return with_cluster(
        materialize(timed_repairs.select("event_id", *feature_cols)), feature_cols
    )


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return count, duration and cost statistics for each cluster from `cluster_repairs`."""
    return clustered.groupBy("cluster").agg(
        count("*").alias("event_count"),
        avg("duration_hours").alias("avg_duration_hrs"),
        avg("parts_cost").alias("avg_cost_usd"),
        F.min("duration_hours").alias("min_duration"),
        F.max("duration_hours").alias("max_duration"),
    )


def flag_outliers(clustered: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Flag repairs whose distance to their centroid exceeds the given quantile of all distances."""
    hours = F.col("centre")[0]
    cost = F.col("centre")[1]
    distances = clustered.withColumns(
        {
            "centre_hours": hours,
            "centre_cost": cost,
            "distance": hypot(
                F.col("duration_hours") - hours, F.col("parts_cost") - cost
            ),
        }
    ).drop("centre")
    threshold = distances.agg(percentile_approx("distance", quantile)).first()[0]
    return distances.withColumn("is_outlier", F.col("distance") > lit(threshold))


def profile_trucks(timed_repairs: DataFrame) -> DataFrame:
    """Cluster trucks into three profiles by repair count, average duration and average cost.

    Features are log-transformed and standardised so that no feature dominates and a single truck
    with many repairs does not form its own cluster.
    """
    trucks = materialize(
        timed_repairs.groupBy("truck_id").agg(
            count("*").alias("repair_count"),
            avg("duration_hours").alias("avg_duration_hours"),
            avg("parts_cost").alias("avg_parts_cost"),
        )
    )
    log_cols = {
        f"_{name}": log1p(greatest(name, lit(0.0))) for name in trucks.columns[1:]
    }
    stats = trucks.agg(
        *(array(avg(col), F.stddev(col)) for col in log_cols.values())
    ).first()
    standardised = {
        name: (col - mean) / stddev if stddev else lit(0.0)
        for (name, col), (mean, stddev) in zip(log_cols.items(), stats)
    }
    clustered = with_cluster(trucks.withColumns(standardised), list(standardised))
    return clustered.select(*trucks.columns, F.col("cluster").alias("profile"))
