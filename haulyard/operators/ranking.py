"""Select the first row or the top N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `limit` rows per key by `order_by`, with a 1-based rank in `rank_col`.

    Spark applies the limit in every map task before the shuffle, so even a heavily skewed key
    shuffles at most `limit` rows per task. Null keys form one group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {limit}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key; `order_by` should break all ties between distinct rows."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")
