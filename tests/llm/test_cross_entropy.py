"""Test cross-entropy scores against a pure Python reference and on held-out documents."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from haulyard.llm import jobs
from haulyard.llm.arrays import RaggedArray, hash_trimmed_words, sort_with_indices
from haulyard.llm.count_exchange import HASH_BITS, plan_tiers
from haulyard.llm.cross_entropy import score_cross_entropy
from haulyard.llm.varints import pack, pack_fixed, unpack, unpack_fixed
from tests.llm.samples import (
    collect_ordered_by_id,
    create_documents_df,
    read_texts,
    split_words,
)
from tests.support import get_physical_plan


def brute_force_cross_entropy(texts, target_ids, order):
    """Return each text's token count and mean losses under the target and background models."""
    stripped = (
        [word.strip(".,;:!?\"'()") for word in split_words(text)] for text in texts
    )
    tokens = [[*filter(None, words), None] for words in stripped]
    vocab_size = len({token for doc_tokens in tokens for token in doc_tokens})

    def get_ngrams(doc_tokens):
        padded = (0,) * order + tuple(doc_tokens)
        positions = range(order, len(padded))
        return [
            [(padded[i - n : i], padded[i]) for n in range(order)] for i in positions
        ]

    def count_ngrams(doc_ids):
        ngrams = [
            ngram
            for doc_id in doc_ids
            for token_ngrams in get_ngrams(tokens[doc_id])
            for ngram in token_ngrams
        ]
        return Counter(ngrams) + Counter((context,) for context, _ in ngrams)

    def compute_loss(model_counts, excluded_counts, doc_id):
        total = 0.0
        for token_ngrams in get_ngrams(tokens[doc_id]):
            prob = 1 / vocab_size
            for ngram in token_ngrams:
                if (
                    context_count := model_counts[ngram[:1]]
                    - excluded_counts[ngram[:1]]
                ):
                    prob = (
                        0.7
                        * (model_counts[ngram] - excluded_counts[ngram])
                        / context_count
                        + 0.3 * prob
                    )
            total -= math.log2(prob)
        return total / len(tokens[doc_id])

    target = count_ngrams(target_ids)
    background = count_ngrams(range(len(texts)))
    results = []
    for doc_id, doc_counts in enumerate(
        count_ngrams([doc_id]) for doc_id in range(len(texts))
    ):
        doc_target_counts = doc_counts if doc_id in target_ids else Counter()
        results.append(
            (
                len(tokens[doc_id]),
                compute_loss(target, doc_target_counts, doc_id),
                compute_loss(background, doc_counts, doc_id),
            )
        )
    return results


def losses(scored_df):
    return collect_ordered_by_id(
        scored_df, "n_tokens", "target_loss", "background_loss"
    )


@pytest.mark.parametrize(
    "order, n_targets, block_bytes, fan_in",
    [(1, 10, 1 << 20, 100), (2, 0, 1 << 20, 100), (3, 15, 400, 100), (2, 15, 400, 3)],
)
def test_scores_are_independent_of_blocks_tiers_and_duplicate_rows(
    spread_spark, order, n_targets, block_bytes, fan_in
):
    rng = random.Random(order)
    texts = [
        " ".join(rng.choices(["a", "b,", "B", "(b)", "é", "…", "."], k=n))
        for n in range(40)
    ]
    texts += [None, "only here", texts[20]]
    target_ids = set(rng.sample(range(len(texts)), n_targets))
    docs_df = create_documents_df(spread_spark, texts)
    duplicated_df = docs_df.union(docs_df)
    target_df = duplicated_df.where(duplicated_df.doc_id.isin(target_ids))
    scored_df = score_cross_entropy(
        duplicated_df, target_df, order, block_bytes=block_bytes, fan_in=fan_in
    )
    np.testing.assert_allclose(
        losses(scored_df)[::2], brute_force_cross_entropy(texts, target_ids, order)
    )


def test_job_matches_brute_force_on_full_corpus(spark, sample_dir):
    labels = jobs.read_table(spark, sample_dir, "labels").collect()
    target_ids = {row.doc_id for row in labels if (row.quality, row.toxic) == (1, 0)}
    expected = brute_force_cross_entropy(read_texts(sample_dir), target_ids, 2)
    np.testing.assert_allclose(
        losses(jobs.cross_entropy_scores(spark, sample_dir)), expected
    )


def test_held_out_high_quality_documents_score_lower_than_low_quality(
    spark, sample_dir
):
    labels_df = jobs.read_table(spark, sample_dir, "labels")
    docs_df = jobs.read_table(spark, sample_dir, "documents")
    scored_df = score_cross_entropy(
        docs_df, labels_df.where("quality = 1 AND doc_id % 4 > 0")
    )
    held_out_pdf = scored_df.join(
        labels_df.where("quality = 0 OR doc_id % 4 = 0"), "doc_id"
    ).toPandas()
    high_quality_scores, low_quality_scores = (
        held_out_pdf.score[held_out_pdf.quality == label].values for label in (1, 0)
    )
    assert (high_quality_scores[:, None] < low_quality_scores).mean() > 0.7


@pytest.mark.parametrize(
    "n_blocks, n_tiers", [(1, 1), (10, 1), (11, 2), (100, 2), (777, 3)]
)
@pytest.mark.parametrize("ngram", [0, 2**HASH_BITS // 3, 2**HASH_BITS - 1])
def test_hot_ngram_reduces_to_one_shard_within_fan_in_limit(n_blocks, n_tiers, ngram):
    tiers, senders = plan_tiers(n_blocks, 2, fan_in=10), range(n_blocks)
    entry = np.array([ngram], np.uint64), np.ones((1, 2))
    for tier in tiers:
        senders = Counter(
            tier.requests(sender, *entry)["shard"][0].as_py() for sender in senders
        )
        assert max(senders.values()) <= 10 and max(senders) < tier.n_shards
    assert (len(tiers), len(senders)) == (n_tiers, 1)


def test_varint_packing_round_trips():
    values = np.array([0, 127, 128, 2**14, 2**56 - 1, 2**63, 2**64 - 1], np.uint64)
    packed = pack(RaggedArray(values, np.array([2, 1, 4])))
    assert packed[:2].to_pylist() == [b"\x00\x7f", b"\x80\x01"]
    unpacked = unpack(pa.chunked_array([packed[:1], packed[1:]]))
    assert (unpacked.values.tolist(), unpacked.lengths.tolist()) == (
        values.tolist(),
        [2, 1, 4],
    )


@pytest.mark.parametrize("width", [1, 5, 7])
def test_fixed_width_packing_round_trips(width):
    values = np.array([0, 256**width - 1, 1, 256**width // 3], np.uint64)
    packed = pack_fixed(RaggedArray(values, np.array([1, 3])), width)
    assert [len(row) for row in packed.to_pylist()] == [width, 3 * width]
    unpacked = unpack_fixed(pa.chunked_array([packed[:1], packed[1:]]), width)
    assert (unpacked.values.tolist(), unpacked.lengths.tolist()) == (
        values.tolist(),
        [1, 3],
    )


def test_hashes_match_iff_words_match_after_trimming_punctuation():
    # Synthetic text fragments with control characters and punctuation in every position.
    rng = random.Random(5)
    fragments = [*"ab.( \t\r\0\x1c\xa0é", "abcdefgh", "12345678"]
    texts = ["".join(rng.choices(fragments, k=n % 30)) for n in range(3000)] + [
        "." * 99,
        "x" * 999,
    ]
    trimmed = [
        [*filter(None, (word.strip(".(") for word in split_words(text)))]
        for text in texts
    ]
    hashes = hash_trimmed_words(pa.array(texts), b".(")
    assert hashes.lengths.tolist() == [len(words) for words in trimmed]
    pairs = set(
        zip((word for words in trimmed for word in words), hashes.values.tolist())
    )
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values.tolist()))
    assert hash_trimmed_words(pa.array(["", " . "]), b".(").lengths.tolist() == [0, 0]


def test_sort_distinguishes_values_differing_only_in_low_bits():
    values = np.array(
        random.Random(6).choices([0, 1, 2, 2**63, 2**63 + 1], k=500), np.uint64
    )
    sorted_values, indices = sort_with_indices(values)
    assert list(zip(sorted_values.tolist(), indices.tolist())) == sorted(
        zip(values.tolist(), range(500))
    )


def test_plan_uses_map_in_arrow_only_with_duplicate_rows(spark):
    docs_df = create_documents_df(spark, ["a b", "a b", "c"])
    assert "MapInArrow" not in get_physical_plan(score_cross_entropy(docs_df, docs_df))
    assert "MapInArrow" in get_physical_plan(
        score_cross_entropy(docs_df.union(docs_df).coalesce(1), docs_df)
    )
