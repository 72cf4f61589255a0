"""Test benchmark contamination detection against exact containment for all item-document pairs."""

from __future__ import annotations

import random
import re
from unittest.mock import patch

import pytest

from haulyard.llm import jobs
from haulyard.llm.decontamination import detect_contamination, signature_length
from haulyard.operators.lineage import materialize
from tests.llm.samples import (
    collect_ordered_by_id,
    create_documents_df,
    generate_text,
    read_texts,
    split_words,
)
from tests.support import create_df, get_physical_plan

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(texts, items, threshold):
    def tokenize(text):
        return tuple(
            filter(
                None, (re.sub(r"[\W_]", "", word.lower()) for word in split_words(text))
            )
        )

    def get_shingles(words, width):
        return {words[i : i + width] for i in range(len(words) - width + 1)}

    widths = [min(len(tokenize(item)), 5) for item in items]
    shingled_items = [
        (item_id, width, get_shingles(tokenize(items[item_id]), width))
        for item_id, width in enumerate(widths)
        if width
    ]
    leaks = []
    for words in map(tokenize, texts):
        doc_shingles = {width: get_shingles(words, width) for width in set(widths)}
        scores = [
            (item_id, len(shingles & doc_shingles[width]) / len(shingles))
            for item_id, width, shingles in shingled_items
        ]
        leaks.append(
            [
                {"item_id": item_id, "containment": score}
                for item_id, score in scores
                if score >= threshold
            ]
        )
    return leaks


def test_job_finds_all_leaks_without_shuffle(spark, sample_dir):
    expected = brute_force_contamination(
        read_texts(sample_dir), read_texts(sample_dir, "benchmark"), 0.5
    )
    result_df = jobs.benchmark_leaks(spark, sample_dir)
    assert any(expected)
    assert collect_ordered_by_id(result_df, "leaks", "contaminated") == [
        (leaks, bool(leaks)) for leaks in expected
    ]
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "threshold, index_bytes", [(0.3, 1 << 20), (0.5, 8_000), (1.0, 1 << 20)]
)
def test_detects_full_partial_and_fragmented_items_of_varying_length(
    spark, threshold, index_bytes
):
    rng = random.Random(1)
    items = [
        generate_text(f"item{size}", size)
        for size in (1, 3, 5, 6, 9, 14, 24, 44, 100, 300)
    ]
    texts = [
        None,
        "",
        f"{generate_text(1, 20_000)} {items[4]} {generate_text(2, 20_000)}",
        *items,
    ]
    for words in map(str.split, items * 6):
        split_index, stop = sorted(rng.randrange(len(words) + 1) for _ in range(2))
        parts = [
            words[:split_index],
            [generate_text(rng.random())],
            words[split_index:stop],
            [generate_text(rng.random(), 900)],
        ]
        texts.append(" ".join(word for part in parts for word in part))
    texts.append(items[6].upper().replace(" ", ",\n– "))
    items += [None, "", "?!"]
    benchmark_df = create_df(spark, [*enumerate(items)] * 2, BENCHMARK_SCHEMA)
    result_df = detect_contamination(
        create_documents_df(spark, texts),
        benchmark_df,
        threshold,
        max_index_bytes=index_bytes,
    )
    assert collect_ordered_by_id(result_df, "leaks") == brute_force_contamination(
        texts, items, threshold
    )


def test_multi_block_benchmark_materializes_only_leaks_and_preserves_duplicate_rows(
    spread_spark,
):
    items = [generate_text(f"item{n}", 20) for n in range(4)]
    texts = [generate_text(1), " ".join(items), f"{generate_text(2)} {items[2]}", None]
    docs_df = create_documents_df(spread_spark, texts)
    benchmark_df = create_df(spread_spark, [*enumerate(items)], BENCHMARK_SCHEMA)
    with patch(
        "haulyard.llm.decontamination.materialize", wraps=materialize
    ) as materialize_spy:
        result_df = detect_contamination(
            docs_df.union(docs_df), benchmark_df, max_index_bytes=1
        )
    assert [call.args[0].columns for call in materialize_spy.mock_calls] == [
        ["id", "digest", "leak"]
    ] * 3
    leaks = collect_ordered_by_id(result_df, "leaks")
    assert leaks[::2] == leaks[1::2] == brute_force_contamination(texts, items, 0.5)


def test_empty_benchmark_flags_no_documents(spark):
    result_df = detect_contamination(
        create_documents_df(spark, [generate_text(1), None]),
        create_df(spark, [], BENCHMARK_SCHEMA),
    )
    assert (
        collect_ordered_by_id(result_df, "contaminated", "leaks") == [(False, [])] * 2
    )


def test_lower_thresholds_and_longer_passages_need_longer_signatures():
    baseline = signature_length(16, 16, 0.5, 1e-6)
    assert baseline < min(
        signature_length(16, 16, 0.3, 1e-6), signature_length(16, 64, 0.5, 1e-6)
    )
    assert signature_length(1, 1, 1.0, 1e-6) == 1
