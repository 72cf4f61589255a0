"""Size-bounded sharding by extendible hashing, using only built-in expressions.

All documents start in one bucket. Only buckets over the size limit are split, on the next bit of
their documents' hashes, so each shard corresponds to a hash prefix. Adding documents can split
shards but never moves documents between existing ones.

The directory maps each occupied fixed-length prefix to its bucket. When a few buckets need more
bits, another level is added for just those buckets instead of doubling the whole directory.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    substr,
    when,
    xxhash64,
)

from haulyard.llm.corpus import Corpus
from haulyard.operators.joins import join_aggregate
from haulyard.operators.lineage import materialize
from haulyard.operators.ordered import with_row_number

_HASH_BITS = 62
# Extra bits of depth per level, beyond what uniformly filled buckets would need.
_SPARE_BITS = 4


def assign_shards(
    docs: DataFrame, max_bytes: int = 64 << 20, seed: int = 0
) -> DataFrame:
    """Add `n_bytes` (text size), `shard_id` and `shard_depth` (hash prefix length in bits).

    A shard id is "h" followed by the prefix bits. Shards hold at most `max_bytes` of text, except
    that a larger document gets its own shard. Null text counts as 0 bytes, and null ids are hashed
    like any other. Rows with the same id and text have the same hash; if together they exceed the
    limit, they are split across overflow pages and the page number is appended to the shard id.

    The directory is built from byte totals per prefix and has a few rows per shard.

    Texts are never truncated, and empty input returns no rows. Input columns of any name are
    preserved unless an output column has the same name.
    """
    if max_bytes < 1:
        raise ValueError("A shard must hold at least one byte")
    corpus = Corpus(docs)
    hash_bits = shiftrightunsigned(
        xxhash64(lit(seed), corpus.id, corpus.digest), 64 - _HASH_BITS
    )
    # A leading sentinel bit keeps prefixes of different lengths numerically distinct.
    rows = corpus.rows.withColumns(
        {
            "hash": hash_bits + (1 << _HASH_BITS),
            "n_bytes": octet_length(corpus.text).cast("long"),
        }
    )
    levels = list(
        _build_directory(materialize(rows.select("hash", "n_bytes")), max_bytes)
    )

    assigned = rows.withColumn("found", lit(None))
    for depth, level in levels:
        assigned = (
            assigned.join(
                level, _prefix(col("hash"), _HASH_BITS, depth) == col("slot"), "left"
            )
            .withColumn("found", coalesce("found", "bucket"))
            .drop("slot", "bucket")
        )
    shard_id = concat(lit("h"), substr(F.bin("found.prefix"), lit(2)))
    assigned = assigned.withColumn("shard_id", shard_id)
    if not all(level.where("bucket.overflows").isEmpty() for _, level in levels):
        overflow_rows = _with_overflow_pages(
            assigned.where("found.overflows"), max_bytes
        )
        assigned = assigned.where("NOT found.overflows").unionByName(overflow_rows)
    return corpus.result(
        assigned, n_bytes="n_bytes", shard_id="shard_id", shard_depth="found.depth"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one Parquet file per shard to a new directory; no shard is split across tasks."""
    sharded.repartition("shard_id").write.partitionBy("shard_id").parquet(path)


def _prefix(bits: Column, length: int, depth: Column | int) -> Column:
    return call_function("shiftright", bits, lit(length) - depth)


def _build_directory(
    sizes: DataFrame, max_bytes: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each level's depth and `slot` to `bucket` mapping; null defers to the next level."""
    min_depth = 0
    max_slot_bytes = sizes.select(F.sum("n_bytes")).first()[0] or 0
    while max_slot_bytes is not None:
        depth = min(
            min_depth + (max_slot_bytes // max_bytes).bit_length() + _SPARE_BITS,
            _HASH_BITS,
        )
        slot = _prefix(col("hash"), _HASH_BITS, depth)
        level = materialize(
            _build_directory_level(
                sizes.withColumn("slot", slot), min_depth, depth, max_bytes
            )
        )
        yield depth, level.select("slot", "bucket")
        oversized = level.where("bucket IS NULL")
        sizes = sizes.join(oversized, slot == col("slot"), "left_semi")
        min_depth = depth + 1
        max_slot_bytes = oversized.select(F.max("slot_bytes")).first()[0]


def _build_directory_level(
    sizes: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each slot to its shortest prefix that fits the size limit or cannot be split further."""
    slots = sizes.groupBy("slot").agg(
        F.sum("n_bytes").alias("slot_bytes"),
        count("*").alias("n_rows"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    prefixes = slots.withColumn("depth", explode(sequence(lit(min_depth), lit(depth))))
    prefixes = prefixes.withColumn("prefix", _prefix(col("slot"), depth, col("depth")))
    within_limit = F.sum("slot_bytes") <= max_bytes
    is_final = within_limit | (F.min("lowest") == F.max("highest"))
    final_prefixes = (
        prefixes.groupBy("prefix")
        .agg(
            is_final.alias("final"),
            (~within_limit & (F.sum("n_rows") > 1)).alias("overflows"),
        )
        .where("final")
    )
    bucket = when(col("final"), struct("depth", "prefix", "overflows"))
    return (
        join_aggregate(prefixes, final_prefixes, ["prefix"])
        .groupBy("slot", "slot_bytes")
        .agg(F.min(bucket).alias("bucket"))
    )


def _with_overflow_pages(duplicates: DataFrame, max_bytes: int) -> DataFrame:
    """Split each bucket's equal-sized rows into size-bounded pages without collecting them."""
    with_ids = materialize(
        duplicates.withColumn("serial", monotonically_increasing_id())
    )
    numbered = with_row_number(with_ids, ["shard_id", "serial"], "number")
    shard_offsets = numbered.groupBy("shard_id").agg(F.min("number").alias("first"))
    page = expr(
        f"(number - first) DIV greatest({max_bytes} DIV greatest(n_bytes, 1), 1)"
    )
    return (
        join_aggregate(numbered, shard_offsets, ["shard_id"])
        .withColumn("shard_id", concat_ws("-", "shard_id", page))
        .select(*duplicates.columns)
    )
