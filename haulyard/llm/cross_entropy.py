"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models are estimated: a target model on the target documents and a background model on
all documents. They share the same tokenization, order, interpolation and corpus-wide vocabulary.

Neither model fits on one machine, and neither is pruned. Instead, documents are hash-partitioned
into blocks. Each block counts its own n-grams, fetches their global totals through
`count_exchange`, and uses those totals to score its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    lit,
    pmod,
    posexplode_outer,
    xxhash64,
)

from haulyard.llm.arrays import (
    RaggedArray,
    run_start_mask,
    distinct_documents,
    hash_trimmed_words,
    hash_ngrams,
    slice_by_bytes,
    sort_with_indices,
)
from haulyard.llm.corpus import KEY_COLUMNS, KEY_SCHEMA, Corpus, group_round_robin
from haulyard.llm.count_exchange import (
    HASH_BITS,
    REQUEST_SCHEMA,
    Tier,
    resolve_requests,
    plan_tiers,
    read_totals,
)
from haulyard.operators.joins import join_aggregate
from haulyard.operators.lineage import materialize

_END_OF_TEXT = 1 << 63
_PUNCTUATION = b".,;:!?\"'()"
# Text chunk size, small enough for the intermediate arrays to stay in the CPU cache.
_CACHED_BYTES = 1 << 18
# Tasks deduplicate words within text chunks of this size before Spark merges the results.
_VOCABULARY_BYTES = 16 << 20

_SCORE_SCHEMA = (
    f"{KEY_SCHEMA}, n_tokens long, target_loss double, background_loss double"
)


def score_cross_entropy(
    docs: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    interpolation: float = 0.7,
    block_bytes: int = 8 << 20,
    fan_in: int = 4_096,
) -> DataFrame:
    """Add `n_tokens`, each model's mean loss in bits per token, and their difference, `score`.

    A lower score means a document is more similar to those whose `doc_id` is in `target_ids`.
    Tokens are words stripped of surrounding punctuation, plus an end-of-text token, which is the
    only token of a null or empty text. Each n-gram order weights its own estimate by
    `interpolation` and gives the remaining weight to the next lower order, ending in a uniform
    distribution. An unseen context backs off to the lower order entirely.

    Scoring is leave-one-out: a document's own counts are excluded, so being a target gives it no
    advantage. With no targets, the target model is uniform. A null id is never a target, and rows
    with the same id and text count as one document.

    `block_bytes` bounds memory per task, and `fan_in` bounds the number of partial counts a task
    aggregates; neither affects the scores. With the defaults, two aggregation tiers cover 128 TiB.

    Texts are never truncated, and empty input returns no rows. Input columns are preserved,
    whatever their names, unless they collide with an output column.
    """
    if order < 1 or not 0 < interpolation < 1:
        raise ValueError(
            "The order must be positive and the interpolation between 0 and 1"
        )
    if fan_in < 2:
        raise ValueError("A task must add up at least two partial counts")
    corpus = Corpus(docs)
    texts = corpus.texts()
    n_bytes, n_duplicates, n_distinct_words = _measure_corpus(texts)
    n_blocks = n_bytes // block_bytes + 1
    tiers = plan_tiers(n_blocks, order, fan_in)
    block_col = pmod(xxhash64("id", "digest"), lit(n_blocks)).cast("int").alias("block")

    distinct_target_ids = target_ids.select(
        col("doc_id").cast("long").alias("id")
    ).distinct()
    targets = join_aggregate(texts, distinct_target_ids, ["id"], "left_semi").select(
        block_col, "id"
    )
    targets = materialize(targets.distinct())
    if n_duplicates:
        texts = texts.mapInArrow(
            lambda batches: map(distinct_documents, batches), texts.schema
        )
    blocks = group_round_robin(texts.select("*", block_col), "block", n_blocks)

    requests = blocks.cogroup(
        group_round_robin(targets, "block", n_blocks)
    ).applyInArrow(
        lambda rows, target_rows: _Block(rows, target_rows["id"], order).requests(
            tiers[0]
        ),
        REQUEST_SCHEMA,
    )
    responses = resolve_requests(requests, tiers).withColumnRenamed("sender", "block")
    side_inputs = responses.unionByName(targets, allowMissingColumns=True)

    def score_block(rows: pa.Table, side_input: pa.Table) -> pa.Table:
        totals = read_totals(side_input.filter(pc.is_valid(side_input["shard"])))
        block = _Block(rows, side_input["id"].drop_null(), order)
        return block.losses(totals, interpolation, n_distinct_words + 1)

    scores = blocks.cogroup(
        group_round_robin(side_inputs, "block", n_blocks)
    ).applyInArrow(score_block, _SCORE_SCHEMA)
    return corpus.result(
        corpus.attach(scores),
        n_tokens="n_tokens",
        target_loss="target_loss",
        background_loss="background_loss",
        score=col("target_loss") - col("background_loss"),
    )


def _iter_word_hashes(texts: pa.Array) -> Iterator[RaggedArray]:
    """Yield the word hashes of all texts in cache-sized chunks."""
    for chunk_slice in slice_by_bytes(texts, _CACHED_BYTES):
        yield hash_trimmed_words(texts[chunk_slice], _PUNCTUATION)


def _measure_corpus(texts: DataFrame) -> tuple[int, int, int]:
    """Return the total bytes, the within-batch duplicate row count, and the distinct word count."""

    def summarize_chunk(rows: pa.RecordBatch, n_duplicates: int) -> pa.RecordBatch:
        hashes = np.concatenate(
            [chunk.values for chunk in _iter_word_hashes(rows["text"])]
        ).view(np.int64)
        hashes.sort()
        distinct_hashes = pa.array(
            [hashes.compress(run_start_mask(hashes))], pa.list_(pa.int64())
        )
        return pa.record_batch(
            {
                "bytes": [rows.nbytes],
                "repeats": [n_duplicates],
                "words": distinct_hashes,
            }
        )

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_duplicates = len(batch) - len(
                distinct_documents(batch.select(KEY_COLUMNS))
            )
            for chunk_slice in slice_by_bytes(batch["text"], _VOCABULARY_BYTES):
                yield summarize_chunk(
                    batch[chunk_slice], 0 if chunk_slice.start else n_duplicates
                )

    sum_exprs = (
        expr(f"coalesce(sum(IF(pos > 0, 0, {name})), 0)")
        for name in ("bytes", "repeats")
    )
    return tuple(
        texts.mapInArrow(
            summarize_batches, "bytes long, repeats long, words array<long>"
        )
        .select("bytes", "repeats", posexplode_outer("words"))
        .select(*sum_exprs, count_distinct("col"))
        .first()
    )


def _mean_loss(
    tokens: RaggedArray, counts: list[np.ndarray], interpolation: float, vocab_size: int
) -> np.ndarray:
    """Return each text's mean loss in bits per token.

    `counts[n]` holds the count of the n-gram ending at each token.
    """
    probs = np.full(len(tokens.values), 1 / vocab_size)
    for n in range(1, len(counts)):
        context_counts = np.roll(counts[n - 1], 1)
        # Every text has one start and one end, so the start padding reuses the end-of-text count.
        context_counts[tokens.starts] = counts[min(n - 1, 1)][tokens.stops - 1]
        ngram_probs = np.where(
            context_counts > 0, counts[n] / np.maximum(context_counts, 1), probs
        )
        probs += interpolation * (ngram_probs - probs)
    return np.add.reduceat(-np.log2(probs), tokens.starts) / tokens.lengths


class _Block:
    """A block of documents, with the hashes of the n-grams ending at each token."""

    def __init__(self, rows: pa.Table, target_ids: pa.ChunkedArray, order: int):
        rows = distinct_documents(rows)
        self._rows = rows.drop_columns("text")
        self._order = order
        self._is_target = np.isin(rows["id"].to_numpy(), target_ids.to_numpy())
        ngram_hashes, lengths = [], []
        for words in _iter_word_hashes(rows["text"].combine_chunks()):
            tokens = RaggedArray(
                np.insert(words.values, words.stops, _END_OF_TEXT), words.lengths + 1
            )
            ngram_hashes.append(
                np.column_stack(hash_ngrams(tokens, order)).ravel() >> (64 - HASH_BITS)
            )
            lengths.append(tokens.lengths)
        self._grams = np.concatenate(ngram_hashes)
        self._n_tokens = np.concatenate(lengths)
        self._portions = list(pairwise(accumulate(map(len, lengths), initial=0)))

    def requests(self, tier: Tier) -> pa.Table:
        """Build requests to `tier` with this block's target and background n-gram counts."""
        # Pack the is-target flag into the lowest bit so it stays with its n-gram through the sort.
        sort_keys = self._grams << 1
        sort_keys |= np.repeat(self._is_target, self._n_tokens * self._order)
        sort_keys.sort()
        target_cumsum = np.cumsum(sort_keys.astype(np.uint8) & 1, dtype=np.int32)
        sort_keys >>= 1
        run_ends = np.flatnonzero(np.roll(run_start_mask(sort_keys), -1))
        # The empty n-gram (hash 0) ends at every token, so it holds each model's total token count.
        counts = np.empty((len(run_ends) + 1, 2), np.int32)
        counts[0] = self._n_tokens[self._is_target].sum(), self._n_tokens.sum()
        counts[1:, 0] = np.diff(target_cumsum[run_ends], prepend=np.int32(0))
        counts[1:, 1] = np.diff(run_ends, prepend=-1)
        hashes = np.insert(sort_keys[run_ends], 0, 0)
        return tier.requests(self._rows["block"][0].as_py(), hashes, counts)

    def losses(
        self, totals: np.ndarray, interpolation: float, vocab_size: int
    ) -> pa.Table:
        """Compute each document's mean losses from both models' totals per distinct n-gram."""
        totals = totals.view(np.int64)
        codes, leave_one_out_counts = self._counts_elsewhere(totals)
        token_totals = totals[0] - np.column_stack(
            [self._n_tokens * self._is_target, self._n_tokens]
        )
        losses = np.empty((2, len(codes)))
        for start, stop in self._portions:
            chunk_codes = codes.values[codes.starts[start] : codes.stops[stop - 1]]
            tokens = RaggedArray(
                leave_one_out_counts.take(chunk_codes, axis=0),
                codes.lengths[start:stop],
            )
            for model, ngram_counts in enumerate(tokens.values.T):
                counts = [
                    np.repeat(token_totals[start:stop, model], tokens.lengths),
                    *ngram_counts,
                ]
                losses[model, start:stop] = _mean_loss(
                    tokens, counts, interpolation, vocab_size
                )
        return pa.table(
            {
                "id": self._rows["id"],
                "digest": self._rows["digest"],
                "n_tokens": self._n_tokens,
                "target_loss": losses[0],
                "background_loss": losses[1],
            }
        )

    def _counts_elsewhere(self, totals: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
        """Compute leave-one-out counts by subtracting each document's own counts from the totals.

        Each distinct (document, n-gram) pair gets an integer code. Returns the codes of the n-grams
        ending at each token, and the leave-one-out counts indexed by code.
        """
        sorted_hashes, sort_indices = sort_with_indices(self._grams)
        doc_indices = np.arange(len(self._n_tokens), dtype=np.int32)
        ngram_doc_indices = np.repeat(doc_indices, self._n_tokens * self._order).take(
            sort_indices
        )
        is_new_ngram = run_start_mask(sorted_hashes)
        is_new_pair = is_new_ngram | run_start_mask(ngram_doc_indices)
        codes = np.empty(len(sort_indices), np.int32)
        codes[sort_indices] = np.cumsum(is_new_pair, dtype=np.int32) - 1
        del sorted_hashes, sort_indices

        run_starts = np.flatnonzero(is_new_pair)
        in_doc_counts = np.diff(run_starts, append=len(codes))
        leave_one_out_counts = totals.take(np.cumsum(is_new_ngram[run_starts]), axis=0)
        leave_one_out_counts[:, 1] -= in_doc_counts
        in_doc_counts *= self._is_target[ngram_doc_indices[run_starts]]
        leave_one_out_counts[:, 0] -= in_doc_counts
        return (
            RaggedArray(codes.reshape(-1, self._order), self._n_tokens),
            leave_one_out_counts,
        )
