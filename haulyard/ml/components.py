"""Principal component analysis (PCA) for a small number of numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, covar_samp

from haulyard.functions.numbers import or_zero


def with_principal_components(
    df: DataFrame, columns: Sequence[str], k: int
) -> DataFrame:
    """Add the top `k` principal components (`pc1`, `pc2`, ...) of the standardised columns.

    The columns must be non-null; constant columns contribute 0. Each eigenvector is signed so that
    its largest-magnitude entry is positive. Means and covariances are computed in one pass, whereas
    a scaler followed by a PCA stage would take three.
    """
    stats = df.agg(
        array(*(or_zero(avg(a)) for a in columns)),
        array(*(array(*(or_zero(covar_samp(a, b)) for b in columns)) for a in columns)),
    ).first()
    means, covariance = stats[0], np.array(stats[1])
    stddevs = np.sqrt(np.diag(covariance))
    scales = np.divide(1.0, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
    _, eigenvectors = np.linalg.eigh(covariance * np.outer(scales, scales))

    components = {}
    for rank, eigenvector in enumerate(eigenvectors.T[::-1][:k], start=1):
        weights = (
            eigenvector * np.sign(eigenvector[np.argmax(np.abs(eigenvector))]) * scales
        )
        terms = zip(columns, means, weights.tolist())
        components[f"pc{rank}"] = sum(
            (col(c) - mean) * weight for c, mean, weight in terms
        )
    return df.withColumns(components)
