"""Many-to-one joins.

These joins use no broadcast hints. Spark broadcasts the side with unique keys if it is smaller
than `spark.sql.autoBroadcastJoinThreshold`; otherwise it shuffles both sides and adaptive query
execution (AQE) splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64


def with_dimension_key(
    facts: DataFrame,
    dimension: DataFrame,
    surrogate_key: str,
    business_key: str,
    source: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Look up a dimension's `surrogate_key` for each fact; null or unmatched keys yield null.

    `source` is the fact column that holds the `business_key` and `name` is the output column; both
    default to the dimension's column names.
    """
    lookup_df = dimension.select(
        col(business_key).alias("_member"),
        col(surrogate_key).alias(name or surrogate_key),
    )
    join_condition = col(source or business_key) == col("_member")
    return facts.join(lookup_df, join_condition, "left").drop("_member")


def join_aggregate(
    df: DataFrame,
    agg_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join `df` to `agg_df`, which was just aggregated to one row per join key in `on`.

    A plain join would reuse the aggregation's shuffle, but AQE splits skewed partitions only if
    the join has its own shuffle on both sides. Also joining on a hash of the key forces those
    shuffles. With `null_safe`, null keys match each other.
    """
    aliases = {key: f"_summary_{key}" for key in on}
    key_conditions = [
        col(key).eqNullSafe(col(alias)) if null_safe else col(key) == col(alias)
        for key, alias in aliases.items()
    ]
    cast_keys = [
        col(alias).try_cast(df.schema[key].dataType) for key, alias in aliases.items()
    ]
    hash_condition = xxhash64(*on) == xxhash64(*cast_keys)
    joined = df.join(
        agg_df.withColumnsRenamed(aliases), [hash_condition, *key_conditions], how
    )
    return joined.drop(*aliases.values())
