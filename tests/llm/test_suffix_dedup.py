"""Test substring deduplication against a brute-force sliding-window search."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from haulyard.llm import jobs
from haulyard.llm.suffix_dedup import (
    longest_previous_factors,
    remove_repeated_substrings,
    sort_suffixes,
)
from haulyard.sources.inputs import source_path
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_documents_df,
    generate_text,
    read_texts,
    split_words,
)
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    create_df,
    get_physical_plan,
)


def brute_force_substring_dedup(texts, width, keep_first):
    """Return the retained bytes and removed spans for each text."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [hash(t[pos : pos + width]) for pos in range(len(t) - width + 1)]
        for t in encoded
    ]
    window_counts = Counter(w for doc_windows in windows for w in doc_windows)
    seen = set()
    results = []
    for text, doc_windows in zip(encoded, windows):
        removed_mask = bytearray(len(text))
        for pos, window in enumerate(doc_windows):
            if window in seen if keep_first else window_counts[window] > 1:
                removed_mask[pos : pos + width] = b"\1" * width
            seen.add(window)
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"\1+", removed_mask)
        ]
        results.append(
            (
                bytes(b for b, is_removed in zip(text, removed_mask) if not is_removed),
                spans,
            )
        )
    return results


def brute_force_shared_spans(texts, width):
    """Return, per text, the count and spans of words in n-grams shared with another text."""
    tokenized = [split_words(text) for text in texts]
    ngrams = [
        [tuple(w[pos : pos + width]) for pos in range(len(w) - width + 1)]
        for w in tokenized
    ]
    doc_frequency = Counter(ngram for doc_ngrams in ngrams for ngram in set(doc_ngrams))
    results = []
    for words, doc_ngrams in zip(tokenized, ngrams):
        shared_mask = bytearray(len(words))
        for pos, ngram in enumerate(doc_ngrams):
            if doc_frequency[ngram] > 1:
                shared_mask[pos : pos + width] = b"\1" * width
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"\1+", shared_mask)
        ]
        results.append((sum(shared_mask), spans))
    return results


@pytest.mark.parametrize("least", [1, 4])
def test_longest_previous_factors_match_brute_force(least):
    text = bytes(random.Random(1).choices(b"ab\0", k=300))
    depth = 12
    starts = np.arange(len(text) - depth + 1)
    suffix_array, lcp = sort_suffixes(np.frombuffer(text, np.uint8), starts, depth)
    suffixes = [text[pos : pos + depth] for pos in starts]
    assert [suffixes[pos] for pos in suffix_array] == sorted(suffixes)
    for pos, actual in zip(
        suffix_array, longest_previous_factors(suffix_array, lcp, least)
    ):
        match_lengths = [
            len(os.path.commonprefix([suffixes[pos], other]))
            for other in suffixes[:pos]
        ]
        assert actual == max(
            (length for length in match_lengths if length >= least), default=0
        )


@pytest.mark.parametrize(
    "width, keep_first, bucket_windows",
    [
        (1, True, 500),
        (14, True, 8),
        (14, False, 8),
        (50, True, 60),
        (50, False, 1 << 16),
    ],
)
def test_dedup_matches_brute_force_on_random_periodic_and_shared_text(
    spread_spark, width, keep_first, bucket_windows
):
    rng = random.Random(width)
    shared_text = generate_text("shared", 12)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(40)]
    texts += [
        f"{generate_text(n, 5)}{shared_text[n % 9 : -1 - n % 31]}{generate_text(-n, 5)}"
        for n in range(1, 60)
    ]
    texts += ["z" * width, "y" * (width + 1), "vw" * (width // 2 + 1), "é" * 300]
    texts += [None, "", texts[3]]
    deduped_df = remove_repeated_substrings(
        create_documents_df(spread_spark, texts), width, keep_first, bucket_windows
    )
    assert collect_ordered_by_id(
        deduped_df, "kept_bytes", "removed_spans"
    ) == brute_force_substring_dedup(texts, width, keep_first)


def test_long_texts_are_searched_without_truncation(spark):
    long_text = generate_text("long", 30_000)
    texts = [
        long_text,
        f"{generate_text(1)} {long_text[60_000:]} {generate_text(2)}",
        "x" * 150_000,
    ]
    deduped_df = remove_repeated_substrings(create_documents_df(spark, texts))
    assert collect_ordered_by_id(
        deduped_df, "kept_bytes", "removed_spans"
    ) == brute_force_substring_dedup(texts, 400, True)


def test_splitting_multibyte_character_leaves_valid_utf8(spark):
    deduped_df = remove_repeated_substrings(
        create_documents_df(spark, ["abcdé", "abcdè"]), min_bytes=5
    )
    assert collect_ordered_by_id(deduped_df, "text", "kept_bytes")[1] == ("�", b"\xa8")


@pytest.mark.parametrize("keep_first, left", [(True, "abcde"), (False, "")])
def test_duplicate_rows_tie_and_null_ids_sort_last(spark, keep_first, left):
    rows = [(1, "abcde"), (1, "abcde"), (None, "vwxyz"), (2, "vwxyz!")]
    deduped_df = remove_repeated_substrings(
        create_df(spark, rows, DOCUMENTS_SCHEMA), 5, keep_first
    )
    expected = [(1, left), (1, left), (None, ""), (2, "vwxyz!" if keep_first else "!")]
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected)


def test_job_removes_all_copies_and_shuffles_texts_once(spread_spark, sample_dir):
    texts = read_texts(sample_dir)
    expected = [
        (
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (kept_bytes, spans) in zip(
            texts, brute_force_substring_dedup(texts, 400, False)
        )
    ]
    result_df = jobs.repeated_substrings(spread_spark, sample_dir)
    rows = sorted(result_df.collect())
    assert [(row.n_removed, row.n_spans, row.kept_sha256) for row in rows] == expected
    assert "ReusedExchange" in get_physical_plan(result_df)


def test_job_flags_documents_with_removed_bytes(spark, tmp_path):
    # Synthetic passages: two at the 400-byte removal threshold and one a byte below it.
    cross_doc_text, within_doc_text, short_text = (
        generate_text(seed).replace("é", "e")[:size]
        for seed, size in enumerate([400, 400, 399])
    )
    cases = [
        (f"<{cross_doc_text}>", 400, True),
        (f"[{cross_doc_text}]", 400, True),
        (f"{within_doc_text}|{within_doc_text}", 800, True),
        (f"<{short_text}>", 0, False),
        (f"[{short_text}]", 0, False),
        (generate_text("long", 2_000), 0, False),
        ("", 0, False),
        (None, 0, False),
    ]
    rows = [{"doc_id": n, "text": case[0]} for n, case in enumerate(cases)]
    pq.write_table(
        create_arrow_table(rows, DOCUMENTS_SCHEMA),
        source_path(str(tmp_path), "documents"),
    )
    result_df = jobs.repeated_substrings(spark, str(tmp_path))
    assert collect_ordered_by_id(result_df, "n_removed", "has_repeats") == [
        case[1:] for case in cases
    ]
    assert result_df.columns[:5] == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]


def test_job_reports_shared_passages_over_50_words_below_removal_threshold(
    spark, tmp_path
):
    # Synthetic passages of short words, all well under 400 bytes.
    cross_doc_text, within_doc_text, short_text = (
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in zip("abc", [51, 51, 50])
    )
    cases = [
        (f"{generate_text(1)} {cross_doc_text} {generate_text(2)}", 51),
        (f"{generate_text(3)} {cross_doc_text}", 51),
        (cross_doc_text.replace(" ", "\r\n"), 51),
        (f"{within_doc_text} | {within_doc_text}", 0),
        (f"{generate_text(4)} {short_text} {generate_text(5)}", 0),
        (f"{generate_text(6)} {short_text} {generate_text(7)}", 0),
        ("", 0),
        (None, 0),
    ]
    rows = [{"doc_id": n, "text": text} for n, (text, _) in enumerate(cases)]
    pq.write_table(
        create_arrow_table(rows, DOCUMENTS_SCHEMA),
        source_path(str(tmp_path), "documents"),
    )
    result_df = jobs.repeated_substrings(spark, str(tmp_path))
    assert collect_ordered_by_id(result_df, "n_shared_words", "n_removed") == [
        (count, 0) for _, count in cases
    ]


@pytest.mark.parametrize(
    "width, bucket_windows", [(1, 40), (9, 8), (51, 60), (51, 1 << 16)]
)
def test_shared_words_match_brute_force_on_random_periodic_and_long_text(
    spread_spark, width, bucket_windows
):
    rng = random.Random(width)
    shared_words = generate_text("shared", 70).split()
    texts = [" ".join(rng.choices("ab", k=rng.randrange(70))) for _ in range(20)]
    texts += [
        " ".join(
            [
                generate_text(n, 5),
                *shared_words[n % 9 : -1 - n % 17],
                generate_text(-n, 5),
            ]
        )
        for n in range(1, 40)
    ]
    texts += [
        "x " * 300,
        "v w " * 200,
        "w v " * 26,
        "y " * width,
        "y\t" * (width - 1),
        texts[3],
    ]
    texts += [*EDGE_CASE_TEXTS[:-1], generate_text("long", bucket_windows + 900)]
    texts += [texts[-1][-8_000:]]
    result_df = remove_repeated_substrings(
        create_documents_df(spread_spark, texts),
        bucket_windows=bucket_windows,
        report_words=width,
    )
    assert collect_ordered_by_id(
        result_df, "n_shared_words", "shared_spans"
    ) == brute_force_shared_spans(texts, width)
    assert collect_ordered_by_id(
        result_df, "kept_bytes", "removed_spans"
    ) == brute_force_substring_dedup(texts, 400, True)


def test_shared_word_counts_treat_each_row_as_separate_document(spread_spark):
    cases = [
        (1, "a b c", 3),
        (1, "a b c", 3),
        (1, "d e f", 0),
        (2, "g h", 0),
        (2, "g h", 0),
    ]
    cases += [(None, "i j k l", 3), (None, "j k l m", 3), (None, None, 0)]
    docs = create_df(spread_spark, [case[:2] for case in cases], DOCUMENTS_SCHEMA)
    result_df = remove_repeated_substrings(docs, report_words=3)
    assert_rows_equal(result_df.select("doc_id", "text", "n_shared_words"), cases)
