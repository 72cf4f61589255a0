"""Weighted source mixing by Pareto order sampling, using only built-in expressions.

If a source's target is 2.4 times its size, every document gets two guaranteed copies. The
remaining 0.4 is sampled without replacement up to a fixed word budget. As in Rosén's
Pareto sampling, documents are ranked by their random odds divided by their inclusion odds, and
the lowest ranks are selected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    nanvl,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from haulyard.llm.corpus import Corpus, count_words
from haulyard.operators.joins import join_aggregate
from haulyard.operators.lineage import materialize
from haulyard.operators.ordered import (
    POSITION,
    SLICE,
    repartition_by_slice,
    sort_into_slices,
    with_row_number,
)

_RANDOM_BITS = 52
# Nonzero so that documents without a priority are still ordered randomly among themselves.
_LOWEST_PRIORITY = 1e-100


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    priority: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add `size` in words, `source_size`, the source's `target` and the number of `copies`.

    `weights` has one `weight` per `source`. A budget of `share` times the total word count is
    allocated by weight. Each target is capped at `max_copies` times the source size, and the excess
    is redistributed. A source's sampled word count is within half a document of its target. The
    column named by `priority` scales a document's inclusion odds. The default is the log of the
    size, which favours full documents over fragments. Documents with a null or non-positive
    priority are sampled last.

    Null is treated as a regular source, and sources without a positive weight are not sampled.
    Texts that are null or have no words get zero copies. Rows with the same id and text tie and
    are sampled together as one larger document. The result depends only on the rows and `seed`.

    Only sizes and ranks are sorted, in balanced slices, so no source is collected in a single task.

    Texts are never truncated, and empty input returns no rows. Input columns of any name are
    preserved unless an output column has the same name.
    """
    corpus = Corpus(docs)
    seeded_hash = xxhash64(lit(seed), corpus.id, corpus.digest)
    uniform = (shiftrightunsigned(seeded_hash, 64 - _RANDOM_BITS) + 0.5) / float(
        2**_RANDOM_BITS
    )
    raw_priority = corpus[priority].cast("double") if priority else log1p("size")
    rows = corpus.rows.withColumns(
        {
            "source": corpus["source"],
            "size": count_words(corpus.text),
            "uniform": uniform,
        }
    ).withColumn(
        "priority", greatest(nanvl(raw_priority, lit(0.0)), lit(_LOWEST_PRIORITY))
    )

    sizes = materialize(rows.select("source", "size", "uniform", "priority"))
    quotas = _compute_quotas(sizes, weights, share, max_copies)
    plan = materialize(
        _join_on_source(quotas, _compute_rank_cutoffs(_join_on_source(sizes, quotas)))
    )

    extra_copy = when(_pareto_rank() <= col("last_rank"), 1).otherwise(0)
    return corpus.result(
        _join_on_source(rows, plan),
        size="size",
        source_size="source_size",
        target="target",
        copies=when(col("size") > 0, col("certain") + extra_copy)
        .otherwise(0)
        .cast("int"),
    )


def replicate_rows(plan: DataFrame) -> DataFrame:
    """Repeat each row of a mix plan `copies` times."""
    corpus = Corpus(plan)
    copy = explode(array_repeat(lit(0), corpus["copies"]))
    return corpus.result(corpus.rows.withColumn("copy", copy))


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights from `pattern` round-robin to sources sorted by code point, nulls last."""
    sources = docs.select("source").distinct()
    numbered = with_row_number(sources, [asc_nulls_last("source")], "number")
    weight = lit([float(w) for w in pattern])[(col("number") - 1) % len(pattern)]
    return numbered.select("source", weight.alias("weight"))


def _join_on_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    return join_aggregate(df, per_source, ["source"], null_safe=True)


def _compute_quotas(
    sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target, split into `certain` full copies and a `remainder` in words."""
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.max(col("weight").cast("double")).alias("weight")
    )
    sources = materialize(
        _join_on_source(source_sizes, source_weights).withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )
    cap = col("source_size") * max_copies
    target = least(
        cap.cast("double"), col("weight") * _solve_words_per_weight(sources, cap, share)
    )
    full_copies = coalesce(floor(try_divide(target, "source_size")), lit(0))
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        full_copies.alias("certain"),
        (target - full_copies * col("source_size")).alias("remainder"),
    )


def _solve_words_per_weight(sources: DataFrame, cap: Column, share: float) -> float:
    """Find the words per unit weight by water-filling, redistributing capped sources' excess."""
    level = 0.0
    while True:
        is_capped = col("weight") * level >= cap
        total_words, capped_words, uncapped_weight = sources.select(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_level = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _pareto_rank() -> Column:
    """Return random odds over inclusion odds, or infinity if the latter are zero or null."""
    random_odds = col("uniform") / (1 - col("uniform"))
    source_odds = try_divide("remainder", col("source_size") - col("remainder"))
    rank = try_divide(random_odds, source_odds * col("priority"))
    return coalesce(rank, lit(float("inf")))


def _compute_rank_cutoffs(sizes: DataFrame) -> DataFrame:
    """Find the rank at which each source's cumulative word count is closest to its remainder."""
    ranked = (
        sizes.where("size > 0 AND remainder > 0")
        .groupBy("source", "remainder", _pareto_rank().alias("rank"))
        .agg(F.sum("size").alias("size"))
    )
    slices = sort_into_slices(ranked, ["source"], ["rank"])
    source_running_total = F.sum("words").over(
        Window.partitionBy("source").orderBy(SLICE)
    )
    slice_offsets = (
        slices.groupBy("source", SLICE)
        .agg(F.sum("size").alias("words"))
        .select(
            "source",
            SLICE,
            (source_running_total - col("words")).alias("in_earlier_slices"),
        )
    )
    slice_running_total = F.sum("size").over(
        Window.partitionBy("source", SLICE).orderBy(POSITION)
    )
    running_totals = repartition_by_slice(slices).withColumn(
        "in_slice", slice_running_total
    )
    return (
        join_aggregate(running_totals, slice_offsets, ["source", SLICE], null_safe=True)
        .where("in_earlier_slices + in_slice - size / 2 <= remainder")
        .groupBy("source")
        .agg(F.max("rank").alias("last_rank"))
    )
