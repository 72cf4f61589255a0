"""Point-in-time joins to an SCD Type 2 history with one row per entity version.

A version is effective from `effective_start_date` (inclusive) to `effective_end_date` (exclusive);
a null end date means it is open-ended. Joining on the entity key alone would compare each of an
entity's facts with each of its versions. Long histories are therefore split into bins of about a
month and joined on entity and bin, which also spreads the facts of a skewed key over many tasks.
Short histories use a single bin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, expr, struct

from haulyard.operators.joins import join_aggregate
from haulyard.operators.lineage import materialize
from haulyard.operators.ranking import first_per_key

START = "effective_start_date"
END = "effective_end_date"

MAX_SHORT_HISTORY_VERSIONS = 32
BIN_DAYS = 32


def _find_long_histories(history: DataFrame, key: str) -> DataFrame:
    """Return the first and last start date of each entity with a long history.

    Materialized so Spark knows its size and, if small, broadcasts it rather than shuffling facts.
    """
    return materialize(
        history.groupBy(key)
        .agg(
            count("*").alias("_size"),
            F.min(START).alias("_first"),
            F.max(START).alias("_last"),
        )
        .where(col("_size") > MAX_SHORT_HISTORY_VERSIONS)
        .drop("_size")
    )


def _date_bin_sql(date_expr: str) -> str:
    """Return SQL for a date's bin, capped at the last start date to bound open-ended versions."""
    return f"coalesce(int(floor(datediff(least({date_expr}, _last), _first) / {BIN_DAYS})), 0)"


def _split_into_bins(
    history: DataFrame, long_histories: DataFrame, key: str
) -> DataFrame:
    """Split each version into one row per bin (`_slot`) it overlaps, covering `[_from, _until)`."""
    bins = f"sequence({_date_bin_sql(START)}, {_date_bin_sql(f'date_sub({END}, 1)')})"
    bin_start = f"date_add(_first, _slot * {BIN_DAYS})"
    bin_end = (
        f"IF(_slot < {_date_bin_sql('_last')}, date_add({bin_start}, {BIN_DAYS}), NULL)"
    )
    return (
        join_aggregate(
            history.where(f"{END} IS NULL OR {END} > {START}"), long_histories, [key]
        )
        .selectExpr("*", f"explode({bins}) AS _slot")
        .selectExpr(
            "*",
            f"greatest({START}, {bin_start}) AS _from",
            f"least({END}, {bin_end}) AS _until",
        )
    )


def _join_by_bin(
    facts: DataFrame,
    binned_versions: DataFrame,
    long_histories: DataFrame,
    key: str,
    date_col: str,
) -> DataFrame:
    join_condition = f"""
        {key} = _entity AND {_date_bin_sql(date_col)} = _slot
        AND {date_col} >= _from AND (_until IS NULL OR {date_col} < _until)"""
    return (
        join_aggregate(facts, long_histories, [key])
        .join(
            binned_versions.withColumnRenamed(key, "_entity"),
            expr(join_condition),
            "left",
        )
        .drop("_first", "_last", "_entity", "_slot", "_from", "_until")
    )


def join_all_versions(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    date_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add `columns` from every version effective on each fact's `date_col`.

    Overlapping versions produce one row each; unmatched facts are kept with nulls.
    """
    long_histories = _find_long_histories(history, key)
    binned_versions = _split_into_bins(history, long_histories, key).select(
        key, "_slot", "_from", "_until", *columns
    )
    return _join_by_bin(facts, binned_versions, long_histories, key, date_col)


def join_one_version(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    date_col: str,
    surrogate_key: str,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add `surrogate_key` and `columns` from the version effective on `date_col`, without fan-out.

    Overlaps are resolved by the latest start date, then the highest `surrogate_key`. This is done
    on the history side, for each range between consecutive boundaries, so the much larger fact
    table needs no deduplication after the join.
    """
    long_histories = _find_long_histories(history, key)
    # Deduplicate versions that cover the same date range, since only one can be selected. The rows
    # per bin are then bounded by its days, regardless of how many versions the entity has.
    candidates = first_per_key(
        _split_into_bins(history, long_histories, key),
        [key, "_slot", "_from", "_until"],
        [desc(START), desc(surrogate_key)],
    )
    bins = candidates.groupBy(key, "_slot").agg(
        collect_list(struct(START, surrogate_key, *columns, "_from", "_until")).alias(
            "_pieces"
        )
    )
    boundaries = "sort_array(array_compact(array_union(_pieces._from, _pieces._until)))"
    effective_version = """array_max(filter(_pieces, piece ->
        piece._from <= _from AND (piece._until IS NULL OR _from < piece._until)))"""
    resolved_ranges = (
        bins.selectExpr("*", f"{boundaries} AS _boundaries")
        .selectExpr("*", "posexplode_outer(_boundaries) AS (_index, _from)")
        .selectExpr(
            "*",
            "get(_boundaries, _index + 1) AS _until",
            f"{effective_version} AS _winner",
        )
        .select(
            key,
            "_slot",
            "_from",
            "_until",
            *(f"_winner.{c}" for c in (surrogate_key, *columns)),
        )
    )
    return _join_by_bin(facts, resolved_ranges, long_histories, key, date_col)
