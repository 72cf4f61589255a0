"""Near-duplicate detection by b-bit MinHash (Li and König, 2010).

1. Compute each text's LSH band keys and a signature that packs the low bits of its MinHash values.
2. Deduplicate documents with identical shingle sets, keeping one representative.
3. Compare documents that share a band by the Hamming distance of their signatures. Group those
   that may meet the threshold, allowing for estimation error, into candidate clusters.
4. Reread only the texts in candidate clusters to verify pairs against their full shingle sets.

Boilerplate shared by very many documents can fill an LSH bucket with dissimilar texts. These
oversized buckets are split by an exact prefix filter (Bayardo et al., 2007) instead of step 3.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from haulyard.llm.arrays import (
    RaggedArray,
    hash_words,
    hash_multipliers,
    slice_by_bytes,
    mix64,
    hash_shingles,
)
from haulyard.llm.components import connected_components, links_in_groups
from haulyard.llm.corpus import KEY_COLUMNS, KEY_SCHEMA, NULL_ID, Corpus
from haulyard.operators.joins import join_aggregate
from haulyard.operators.lineage import materialize
from haulyard.operators.ranking import first_per_key

_SKETCH_SCHEMA = f"{KEY_SCHEMA}, n_shingles long, set_hash binary, bands array<long>, signature binary"
_WORD_BITS = 64
# Number of shingles that count as one row when sizing blocks of texts.
_SHINGLES_PER_ROW = 400
# Buckets with more blocks than this are oversized and use the prefix filter.
_CROWD_BLOCKS = 32


class BBitMinHash:
    """MinHash scheme for finding sets with a Jaccard similarity of at least `percent`.

    Uses enough bands of `band_rows` MinHash values to keep the false negative rate at or below
    `miss_rate` for pairs at the threshold. The signature filter may add up to the same rate again.
    """

    def __init__(
        self,
        percent: int = 80,
        shingle_words: int = 5,
        bits: int = 2,
        band_rows: int = 6,
        miss_rate: float = 1e-6,
    ):
        if not 0 < percent < 100 or bits not in (1, 2, 4, 8):
            raise ValueError(
                "The similarity must be 1 to 99 percent, and the bits 1, 2, 4 or 8"
            )
        self.percent = percent
        self.shingle_words = shingle_words
        self.bits = bits
        similarity = percent / 100
        self.n_bands = math.ceil(
            math.log(miss_rate) / math.log1p(-(similarity**band_rows))
        )
        self.n_minima = self.n_bands * band_rows
        mismatch_prob = (1 - similarity) * (1 - 0.5**bits)
        self.lowest_estimate = self._corrected(
            _binomial_upper_quantile(self.n_minima, mismatch_prob, miss_rate)
        )

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the distinct shingle hashes of each text after ASCII lowercasing."""
        return hash_shingles(
            hash_words(texts, pc.ascii_lower), self.shingle_words
        ).as_sets()

    def sketch(self, sets: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the band keys and packed b-bit signatures, each with one row per set."""
        values_per_word = _WORD_BITS // self.bits
        minhashes = np.zeros(
            (len(sets), -(-self.n_minima // values_per_word) * values_per_word),
            np.uint64,
        )
        nonempty = np.flatnonzero(sets.lengths)
        multipliers = hash_multipliers(self.n_minima)
        for column, multiplier in enumerate(multipliers):
            minhashes[nonempty, column] = np.minimum.reduceat(
                sets.values * multiplier, sets.starts[nonempty]
            )
        bands = mix64(minhashes[:, : self.n_minima]).reshape(
            len(sets), self.n_bands, -1
        )
        # Multiply-shift hashing: a shingle's hash is the upper 32 bits of the product.
        low_bits = (minhashes >> 32) & ((1 << self.bits) - 1)
        shifts = np.arange(0, _WORD_BITS, self.bits, dtype=np.uint64)
        return bands.sum(axis=2), (
            low_bits.reshape(len(sets), -1, values_per_word) << shifts
        ).sum(axis=2)

    def estimate(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate the Jaccard similarity of one set to others from their signatures."""
        diff_bits = other_signatures ^ signature
        for step in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> (1 << step)
        low_bit_mask = ((1 << _WORD_BITS) - 1) // ((1 << self.bits) - 1)
        return self._corrected(np.bitwise_count(diff_bits & low_bit_mask).sum(axis=1))

    def _corrected(self, n_mismatches: np.ndarray | int) -> np.ndarray | float:
        """Convert mismatches to similarity, correcting for the `2**-bits` collision probability."""
        return 1 - n_mismatches / self.n_minima / (1 - 0.5**self.bits)


def _binomial_upper_quantile(trials: int, p: float, alpha: float) -> int:
    """Return the smallest count a binomial variable exceeds with probability at most `alpha`."""
    tail_prob = 0.0
    for count in range(trials, 0, -1):
        log_comb = math.log(math.comb(trials, count))
        tail_prob += math.exp(
            log_comb + count * math.log(p) + (trials - count) * math.log1p(-p)
        )
        if tail_prob > alpha:
            return count
    return 0


def find_near_duplicates(
    docs: DataFrame, scheme: BBitMinHash | None = None, block_rows: int = 1_000
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Adds `n_shingles`, `component_id` (the component's smallest id) and `kept` (true for that id).

    Each document is represented by its distinct shingles, or by its whole word sequence if it is
    shorter than a shingle. Every edge is verified against the full sets. Texts that are null or
    have no words never match. Null ids sort last, so `component_id` is null only if all ids in the
    component are null. Rows that share an id are each evaluated on their own text; rows with the
    same id and text get the same result.

    Each task compares at most two blocks of about `block_rows` documents. The block size does not
    affect the result.

    Texts are never truncated, and empty input returns no rows. Input columns of any name are
    preserved unless an output column has the same name.
    """
    corpus = Corpus(docs)
    component_id = nullif(col("first.id"), lit(NULL_ID))
    return corpus.result(
        corpus.attach(_find_components(corpus, scheme or BBitMinHash(), block_rows)),
        n_shingles="n_shingles",
        component_id=coalesce(component_id, corpus["doc_id"]),
        kept=col("first.id") == col("id"),
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: BBitMinHash | None = None, block_rows: int = 1_000
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, even if ids or rows repeat."""
    corpus = Corpus(docs)
    components = _find_components(corpus, scheme or BBitMinHash(), block_rows)
    duplicates = components.where(col("first") != struct(*KEY_COLUMNS)).select(
        *KEY_COLUMNS
    )
    tiebreaker = [xxhash64(to_json(struct(*corpus.rows.drop(corpus["text"]).columns)))]
    return corpus.result(
        first_per_key(corpus.keyed(), KEY_COLUMNS, tiebreaker).join(
            duplicates, KEY_COLUMNS, "anti"
        )
    )


def _find_components(corpus: Corpus, scheme: BBitMinHash, block_rows: int) -> DataFrame:
    """Return each document key with `n_shingles` and `first`, the smallest key in its component."""
    if block_rows < 2:
        raise ValueError("A block must hold two documents")
    texts = corpus.texts()
    sketches = texts.mapInArrow(partial(_compute_sketches, scheme), _SKETCH_SCHEMA)
    sketches = materialize(sketches.withColumn("node", monotonically_increasing_id()))
    representatives = materialize(
        first_per_key(sketches.where("n_shingles > 0"), ["set_hash"], ["node"])
    )

    def with_texts(nodes: DataFrame) -> DataFrame:
        joined = nodes.join(representatives, "node").join(texts, KEY_COLUMNS)
        return first_per_key(joined, ["node"], KEY_COLUMNS)

    band_entries = representatives.select(explode("bands").alias("group"), "node")
    buckets = _find_candidate_buckets(band_entries)
    is_oversized = col("size") > _CROWD_BLOCKS * block_rows
    candidates = band_entries.join(buckets.where(~is_oversized), "group", "semi").join(
        representatives, "node"
    )
    candidate_edges = links_in_groups(
        candidates.select("group", "node", "signature", lit(1).alias("weight")),
        partial(_make_candidate_filter, scheme),
        block_rows,
    )
    if not buckets.where(is_oversized).isEmpty():
        oversized_bucket_nodes = (
            band_entries.join(buckets.where(is_oversized), "group", "semi")
            .select("node")
            .distinct()
        )
        candidate_edges = candidate_edges.union(
            _link_by_prefix_filter(with_texts(oversized_bucket_nodes), scheme)
        )

    members = explode(array("node", "root")).alias("node")
    candidate_clusters = connected_components(candidate_edges).select(
        col("root").alias("group"), members
    )
    weight = least(ceil(col("n_shingles") / _SHINGLES_PER_ROW), lit(block_rows // 2))
    candidate_docs = with_texts(candidate_clusters.distinct()).select(
        "group", "node", "signature", "text", weight.alias("weight")
    )
    verified_edges = links_in_groups(
        candidate_docs, partial(_make_pair_verifier, scheme), block_rows
    )

    set_components = representatives.join(
        connected_components(verified_edges), "node", "left"
    ).select("set_hash", coalesce("root", "node").alias("component"))
    documents = sketches.groupBy(*KEY_COLUMNS, "n_shingles", "set_hash").agg(
        F.min("node").alias("node")
    )
    doc_components = materialize(
        join_aggregate(documents, set_components, ["set_hash"]).select(
            *KEY_COLUMNS, "n_shingles", coalesce("component", "node").alias("component")
        )
    )
    min_keys = doc_components.groupBy("component").agg(
        F.min(struct(*KEY_COLUMNS)).alias("first")
    )
    return join_aggregate(doc_components, min_keys, ["component"]).drop("component")


def _compute_sketches(
    scheme: BBitMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in (batch[row_slice] for row_slice in slice_by_bytes(batch["text"])):
            sets = scheme.sets(chunk["text"])
            bands, signatures = scheme.sketch(sets)
            yield pa.record_batch(
                {
                    "id": chunk["id"],
                    "digest": chunk["digest"],
                    "n_shingles": sets.lengths,
                    "set_hash": [
                        xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))
                    ],
                    "bands": list(bands.view(np.int64)),
                    "signature": [signature.tobytes() for signature in signatures],
                }
            )


def _find_candidate_buckets(band_entries: DataFrame) -> DataFrame:
    """Return the band key and `size` of each multi-member bucket, deduplicated by membership."""
    return materialize(
        band_entries.groupBy("group")
        .agg(F.count("*").alias("size"), bit_xor(xxhash64("node")).alias("members"))
        .where("size > 1")
        .groupBy("size", "members")
        .agg(F.min("group").alias("group"))
        .drop("members")
    )


def _link_by_prefix_filter(docs: DataFrame, scheme: BBitMinHash) -> DataFrame:
    """Return candidate edges that put every pair meeting the threshold in the same component.

    Such a pair shares at least k shingles, where k is the threshold times the size of either set.
    The rarest shared shingle therefore remains in both sets after dropping the k - 1 most frequent
    shingles from each.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[row_slice] for row_slice in slice_by_bytes(batch["text"])
            ):
                sets = scheme.sets(chunk["text"])
                exploded = chunk.drop_columns("text").take(sets.owners())
                yield exploded.append_column(
                    "shingle", pa.array(sets.values.view(np.int64))
                )

    texts = docs.select("node", "n_shingles", "text")
    shingles = materialize(
        texts.mapInArrow(explode_shingles, "node long, n_shingles long, shingle long")
    )
    shared_shingles = shingles.groupBy("shingle").count().where("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    prefix_shingles = materialize(
        join_aggregate(shingles, shared_shingles, ["shingle"], "inner")
        .withColumn("rank", row_number().over(frequency_window).cast("long"))
        .where(100 * col("rank") >= scheme.percent * col("n_shingles"))
        .select("shingle", "node")
    )
    roots = prefix_shingles.groupBy("shingle").agg(F.min("node").alias("root"))
    edges = (
        join_aggregate(prefix_shingles, roots, ["shingle"])
        .where("node != root")
        .select("node", "root")
    )
    return materialize(edges.distinct())


def _make_candidate_filter(
    scheme: BBitMinHash, tile: pa.Table
) -> Callable[[int, np.ndarray], np.ndarray]:
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint64)
    signatures = signatures.reshape(len(tile), -1)

    def is_candidate(row: int, other_rows: np.ndarray) -> np.ndarray:
        return (
            scheme.estimate(signatures[row], signatures[other_rows])
            >= scheme.lowest_estimate
        )

    return is_candidate


def _make_pair_verifier(
    scheme: BBitMinHash, tile: pa.Table
) -> Callable[[int, np.ndarray], np.ndarray]:
    is_candidate = _make_candidate_filter(scheme, tile)
    sets = scheme.sets(tile["text"].combine_chunks())
    _, codes, counts = np.unique(sets.values, return_inverse=True, return_counts=True)
    # Shingles unique to one text cannot contribute to an intersection.
    shared_shingles = RaggedArray(codes, sets.lengths).where(counts[codes] > 1)

    def is_match(row: int, other_rows: np.ndarray) -> np.ndarray:
        matches = is_candidate(row, other_rows)
        in_row = np.zeros(len(counts), bool)
        in_row[shared_shingles[row]] = True
        candidate_sets = shared_shingles.take(other_rows[matches])
        intersection_sizes = candidate_sets.count(in_row[candidate_sets.values])
        union_sizes = (
            sets.lengths[row] + sets.lengths[other_rows[matches]] - intersection_sizes
        )
        matches[np.flatnonzero(matches)] = (
            100 * intersection_sizes >= scheme.percent * union_sizes
        )
        return matches

    return is_match
