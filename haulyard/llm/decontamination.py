"""Benchmark contamination detection using size-partitioned MinHash containment search.

An item fully contained in a long document still has near-zero Jaccard similarity with it, so
plain MinHash cannot find it. As in LSH Ensemble (Zhu et al., 2016), items are partitioned by
size, and each partition converts the containment threshold into its own Jaccard threshold.
Documents are split into passages about as long as the partition's items, which keeps that
threshold high regardless of document length. An item that shares a MinHash value with any passage
is a candidate, and is verified by exact containment against the shingles of the whole document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from haulyard.llm.arrays import (
    RaggedArray,
    run_start_mask,
    hash_words,
    is_member,
    hash_multipliers,
    slice_by_bytes,
    concat_ranges,
    hash_shingles,
)
from haulyard.llm.corpus import KEY_COLUMNS, Corpus
from haulyard.operators.lineage import materialize

_LEAKS_TYPE = "array<struct<item_id: long, containment: double>>"
# Approximate index overhead per item, excluding its shingles.
_SIGNATURE_BYTES = 1024


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
    max_index_bytes: int = 32 << 20,
) -> DataFrame:
    """Add a `contaminated` flag and `leaks`, the `item_id` and `containment` of each matched item.

    `benchmark` has an integer `item_id` column and a `text` column. Containment is the fraction of
    an item's distinct shingles that occur anywhere in the document, ignoring case and punctuation;
    an item with fewer than `shingle_words` words must appear in full. Every reported leak meets
    `threshold`, and the false negative rate at the threshold is at most `miss_rate`. Documents and
    items whose text is null or has no words never match. Duplicate items count once, duplicate
    documents are each reported, and an empty benchmark flags no documents.

    The benchmark is indexed in blocks whose estimated size is checked against `max_index_bytes`.
    Each block is sent to the tasks for one pass over the documents. With a single block, the
    documents are not shuffled. Additional passes materialize only the leaks they find, which are
    joined back to the documents once.

    Texts are never truncated, and empty input returns no rows. Input columns are preserved,
    whatever their names, unless they collide with an output column.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("The threshold and the miss rate must be shares above 0")
    corpus = Corpus(docs)

    def find_leaks(items: DataFrame) -> Column:
        index = _ItemIndex(items.toArrow(), threshold, shingle_words, miss_rate)
        return _search_index(index, make_valid_utf8(corpus.text))

    def materialize_leaks(items: DataFrame) -> DataFrame:
        return materialize(
            corpus.keyed().select(
                *KEY_COLUMNS, explode(find_leaks(items)).alias("leak")
            )
        )

    first_block, *remaining_blocks = _split_benchmark(benchmark, max_index_bytes)
    df, leaks = corpus.rows, find_leaks(first_block)
    if remaining_blocks:
        extra_leaks = reduce(
            DataFrame.unionByName, map(materialize_leaks, remaining_blocks)
        )
        df = corpus.attach(
            extra_leaks.groupBy(*KEY_COLUMNS).agg(collect_set("leak").alias("further"))
        )
        leaks = concat(leaks, coalesce("further", array().cast(_LEAKS_TYPE)))
    df = df.withColumn("leaks", sort_array(array_distinct(leaks)))
    return corpus.result(df, contaminated=size("leaks") > 0, leaks="leaks")


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition items into one or more blocks that each fit `max_bytes` or hold one item."""
    items = (
        benchmark.where("text IS NOT NULL")
        .select(col("item_id").cast("long"), make_valid_utf8("text").alias("text"))
        .distinct()
    )
    is_valid_block = (F.sum(octet_length("text") + _SIGNATURE_BYTES) <= max_bytes) | (
        count("*") == 1
    )
    for bits in range(63):
        block_col = pmod(xxhash64("item_id", "text"), lit(1 << bits))
        block_validity = dict(items.groupBy(block_col).agg(is_valid_block).collect())
        if all(block_validity.values()):
            break
    return [
        items.where(block_col == block_id) for block_id in sorted(block_validity)
    ] or [items]


def _search_index(index: _ItemIndex, text: Column) -> Column:
    def search_batch(texts: pa.Array) -> pa.Array:
        leaks = [
            matches
            for chunk_slice in slice_by_bytes(texts)
            for matches in index.search(texts[chunk_slice])
        ]
        leak_type = pa.struct({"item_id": pa.int64(), "containment": pa.float64()})
        return pa.array(leaks, pa.list_(leak_type))

    return arrow_udf(search_batch, _LEAKS_TYPE)(text)


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", "")


def signature_length(
    min_shingles: int, passage_length: int, threshold: float, miss_rate: float
) -> int:
    """Return the MinHash signature length needed to keep false negatives within `miss_rate`.

    The bound applies to items with at least `min_shingles` shingles, searched in passages of
    `passage_length` shingles. Each shared shingle has the minimum hash in both the item and its
    passage with probability at least 1 / |union|, and these events are mutually exclusive.
    """
    jaccard = threshold * min_shingles / (min_shingles + passage_length - 1)
    return math.ceil(math.log(miss_rate) / math.log1p(-jaccard)) if jaccard < 1 else 1


class _SizePartition:
    """A MinHash index of items whose shingle count is in `[min_shingles, 2 * min_shingles)`."""

    def __init__(
        self,
        shingle_sets: RaggedArray,
        min_shingles: int,
        threshold: float,
        miss_rate: float,
    ):
        self.sets = shingle_sets
        self._passage = min_shingles
        self._factors = hash_multipliers(
            signature_length(min_shingles, min_shingles, threshold, miss_rate)
        )
        minhashes = np.concatenate(
            [
                np.minimum.reduceat(shingle_sets.values * factor, shingle_sets.starts)
                for factor in self._factors
            ]
        )
        sort_indices = np.argsort(minhashes)
        self._minima, lengths = np.unique(minhashes[sort_indices], return_counts=True)
        self._holders = RaggedArray(
            (sort_indices % len(shingle_sets)).astype(np.int32), lengths
        )
        # Prefilter on the low bits to reject most lookups before the binary search.
        self._mask = (16 << len(self._minima).bit_length()) - 1
        self._occupied = np.zeros(self._mask + 1, bool)
        self._occupied[self._minima & self._mask] = True

    def candidates(self, shingles: RaggedArray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (document index, item indices) where items share a MinHash value with a passage."""
        n_passages = -(-shingles.lengths // self._passage)
        doc_indices = np.repeat(np.arange(len(shingles)), n_passages)
        starts = shingles.starts[doc_indices] + self._passage * concat_ranges(
            0 * n_passages, n_passages
        )
        positions = np.minimum(
            starts + np.arange(self._passage)[:, None], shingles.stops[doc_indices] - 1
        )
        passages = shingles.values[positions]
        hits = []
        for factor in self._factors:
            minhashes = (passages * factor).min(axis=0)
            prefiltered = np.flatnonzero(
                self._occupied.take((minhashes & self._mask).view(np.int64))
            )
            matched = prefiltered[is_member(minhashes[prefiltered], self._minima)]
            hits.append(
                np.stack(
                    [
                        doc_indices[matched],
                        np.searchsorted(self._minima, minhashes[matched]),
                    ]
                )
            )
        hit_docs, hit_entries = np.unique(np.concatenate(hits, axis=1), axis=1)
        starts = np.flatnonzero(run_start_mask(hit_docs))
        for doc_index, doc_entries in zip(
            hit_docs[starts], np.split(hit_entries, starts[1:])
        ):
            yield doc_index, np.unique(self._holders.take(doc_entries).values)


class _ItemIndex:
    """An index over one block of benchmark items, partitioned by shingle width and set size."""

    def __init__(
        self, items: pa.Table, threshold: float, shingle_words: int, miss_rate: float
    ):
        self._threshold = threshold
        self._partitions: dict[int, list[tuple[list, _SizePartition]]] = {}
        words = hash_words(items["text"].combine_chunks(), _normalize_words)
        widths = np.minimum(words.lengths, shingle_words)
        for width in np.unique(widths[widths > 0]).tolist():
            item_indices = np.flatnonzero(widths == width)
            shingle_sets = hash_shingles(words.take(item_indices), width).as_sets()
            size_buckets = 1 << np.log2(shingle_sets.lengths).astype(np.int64)
            for min_shingles in np.unique(size_buckets).tolist():
                members = np.flatnonzero(size_buckets == min_shingles)
                partition = _SizePartition(
                    shingle_sets.take(members), min_shingles, threshold, miss_rate
                )
                item_ids = items["item_id"].take(item_indices[members]).to_pylist()
                self._partitions.setdefault(width, []).append((item_ids, partition))

    def search(self, texts: pa.Array) -> list[list[tuple[int, float]]]:
        """Return the id and exact containment of every matched item for each text."""
        words = hash_words(texts, _normalize_words)
        leaks = [[] for _ in range(len(texts))]
        for width, partitions in self._partitions.items():
            doc_shingles = hash_shingles(words, width)
            for item_ids, partition in partitions:
                for doc_index, item_indices in partition.candidates(doc_shingles):
                    shingle_sets = partition.sets.take(item_indices)
                    n_shared = shingle_sets.count(
                        is_member(shingle_sets.values, np.sort(doc_shingles[doc_index]))
                    )
                    containments = zip(
                        item_indices, (n_shared / shingle_sets.lengths).tolist()
                    )
                    leaks[doc_index] += [
                        (item_ids[i], score)
                        for i, score in containments
                        if score >= self._threshold
                    ]
        return leaks
