"""Test chunked tokenization against encoding the full text in a single call."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from haulyard.llm import jobs
from haulyard.llm.encoders import read_encoder
from haulyard.llm.token_counts import (
    count_short_text_tokens,
    count_tokens,
    encode_in_chunks,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_documents_df,
    generate_text,
    read_texts,
    get_tokenizer_path,
)

# Synthetic fragments that are sensitive to chunk boundaries: special tokens, contractions,
# repeated characters and multi-byte characters.
FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|endof",
        "'ll",
        "'",
        "re",
        "the",
        "a" * 40,
        "1234",
        "!!",
        "İ",
        "é",
    ),
    *(" ", " ", " " * 30, "\n", "\r\n", " ", "😀", "漢字", "▁", "<s>"),
]


@pytest.fixture(
    scope="module",
    params=["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"],
)
def path(request):
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def encoder(path):
    return read_encoder(path)()


@cache
def library_ids(path):
    """Return a function that encodes a full text in one call to the tokenizer's native library."""
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def get_reference_token_counts(path, texts):
    return [len(library_ids(path)(text or "")) for text in texts]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=20, max_size=90),
    st.integers(1, 50),
    st.data(),
)
def test_chunked_encoding_matches_full_encoding(
    path, encoder, fragments, overlap, data
):
    text = "".join(fragments)
    chunks = encode_in_chunks(
        encoder, text, overlap + data.draw(st.integers(1, 40)), overlap
    )
    assert np.concatenate(list(chunks)).tolist() == library_ids(path)(text)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join))
)
def test_batched_counts_match_individual_counts(path, encoder, texts):
    counts = count_short_text_tokens(encoder, pa.array(texts, pa.string()))
    assert counts.tolist() == get_reference_token_counts(path, texts)


def test_overlap_expands_for_word_longer_than_chunk(path, encoder):
    text = f"{generate_text(1, 100)} {'ab' * 900} {generate_text(2, 1_000)}"
    chunks = list(encode_in_chunks(encoder, text, 200, 40))
    assert len(chunks) > 6 and np.concatenate(chunks).tolist() == library_ids(path)(
        text
    )


def test_counts_match_reference_for_edge_cases_and_special_tokens(spark, path):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>"]
    counts_df = count_tokens(create_documents_df(spark, texts), path, 500, 50)
    assert collect_ordered_by_id(counts_df, "n_tokens") == get_reference_token_counts(
        path, texts
    )
    assert (get_reference_token_counts(path, texts)[-1] == 1) == path.endswith(".json")


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="neither"):
        read_encoder("ranks.tiktoken")


def test_job_reports_bytes_tokens_and_over_limit_flag(spark, corpus_dir):
    texts = read_texts(corpus_dir)
    n_tokens = get_reference_token_counts(get_tokenizer_path(), texts)
    expected = [
        (len((text or "").encode()), n, n > 512) for text, n in zip(texts, n_tokens)
    ]
    counts_df = jobs.token_counts(spark, corpus_dir)
    assert (
        collect_ordered_by_id(counts_df, "n_bytes", "n_tokens", "over_limit")
        == expected
    )
