"""Exact token counts for texts of any length, using overlapping chunks.

A tokenizer needs about a hundred times a text's size in memory, so very long texts are encoded in
overlapping chunks. Tokens at either end of a chunk may be wrong because their context is missing.
Two chunks are therefore spliced only at a stable boundary, where:

- the encoder starts a word in both chunks, so no token merge can cross the boundary;
- the left chunk, which is correct except near its end, has enough lookahead past the boundary;
- both chunks encode the next word as the same tokens at the same offsets.

Word splitting is stateless and runs left to right, so from such a boundary onward the right chunk
matches the encoding of the full text. If the overlap has no stable boundary, it is doubled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from haulyard.llm.arrays import bytes_of, slice_by_bytes
from haulyard.llm.corpus import Corpus
from haulyard.llm.encoders import Encoder, read_encoder

_ENCODE_BATCH_BYTES = 1 << 16
_COUNT_BATCH_BYTES = 16 << 20


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add `n_tokens`, equal to the token count from encoding the full text in a single call.

    `tokenizer_path` is a `tokenizers` `.json` file or a SentencePiece `.model` file; executors do
    not need access to it. No tokens are added, nothing is truncated or padded, and special-token
    strings in a text get the library's default handling. A null or empty text has 0 tokens, invalid
    UTF-8 bytes count as U+FFFD, and duplicate rows are each counted. Working memory is bounded by
    `chunk_chars` or the longest single word, whichever is larger. No shuffle is required.

    Texts of any length are supported, and an empty input returns no rows. All input columns are
    preserved unless a result column has the same name.
    """
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("The overlap must be positive and shorter than a chunk")
    build_encoder = read_encoder(tokenizer_path)

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = build_encoder()
        for batch in batches:
            counts = np.zeros(len(batch), np.int64)
            for row_slice in slice_by_bytes(batch, _COUNT_BATCH_BYTES):
                counts[row_slice] = _count_batch_tokens(
                    encoder, batch[row_slice], chunk_chars, overlap_chars
                )
            yield pa.array(counts)

    corpus = Corpus(docs)
    n_tokens = arrow_udf(count, "long")(make_valid_utf8(corpus.text))
    return corpus.result(corpus.rows, n_tokens=n_tokens)


def _count_batch_tokens(
    encoder: Encoder, texts: pa.Array, chunk_chars: int, overlap_chars: int
) -> np.ndarray:
    counts = np.zeros(len(texts), np.int64)
    fits_in_chunk = pc.utf8_length(texts).to_numpy() <= chunk_chars
    counts[fits_in_chunk] = count_short_text_tokens(
        encoder, texts.filter(fits_in_chunk)
    )
    for row in np.flatnonzero(~fits_in_chunk):
        counts[row] = sum(
            map(
                len,
                encode_in_chunks(
                    encoder, texts[row].as_py(), chunk_chars, overlap_chars
                ),
            )
        )
    return counts


def count_short_text_tokens(encoder: Encoder, texts: pa.Array) -> np.ndarray:
    """Count tokens in texts that fit in one chunk, encoding each distinct word once when safe."""
    if not encoder.breaks_before_spaces:
        return _encoded_lengths(encoder, texts)
    data = bytes_of(texts)
    previous = data.values[:-1]
    current = data.values[1:]
    is_boundary = np.ones(len(data.values) + 1, bool)
    is_boundary[1:-1] = (
        (current == ord(" ")) & (previous >= ord("!")) & (previous <= ord("~"))
    )
    is_boundary[data.starts] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.values)]
    words = pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, buffers
    ).dictionary_encode()
    lengths = _encoded_lengths(encoder, words.dictionary)[words.indices.to_numpy()]
    return np.diff(
        np.append(0, np.cumsum(lengths))[np.searchsorted(offsets, data.stops)],
        prepend=0,
    )


def _encoded_lengths(encoder: Encoder, texts: pa.Array) -> np.ndarray:
    batches = (
        texts[row_slice].to_pylist()
        for row_slice in slice_by_bytes(texts, _ENCODE_BATCH_BYTES)
    )
    return np.fromiter(
        chain.from_iterable(map(encoder.lengths, batches)), np.int64, len(texts)
    )


def encode_in_chunks(
    encoder: Encoder, text: str, chunk_chars: int, overlap_chars: int
) -> Iterator[np.ndarray]:
    """Yield arrays of token ids whose concatenation equals the encoding of the full text."""
    left = _Chunk(encoder, text, 0, chunk_chars)
    emitted_until = 0
    while left.stop < len(text):
        right_start = max(left.stop - overlap_chars, emitted_until)
        overlap = overlap_chars
        while left.stop < len(text):
            right = _Chunk(
                encoder, text, right_start, left.stop + chunk_chars - overlap_chars
            )
            boundary = _find_stable_boundary(left, right, left.stop - encoder.lookahead)
            if boundary is not None:
                yield left.between(emitted_until, boundary)[:, 0]
                left, emitted_until = right, boundary
                break
            left = _Chunk(encoder, text, left.start, left.stop + overlap)
            overlap *= 2
    yield left.between(emitted_until, len(text))[:, 0]


class _Chunk:
    """The encoding of `text[start:stop]`, with offsets relative to the full text."""

    def __init__(self, encoder: Encoder, text: str, start: int, stop: int):
        self.start, self.stop = start, stop
        self.tokens, is_word_start = encoder.encode(text[start:stop])
        self.tokens[:, 1:] += start
        self.word_starts = self.tokens[is_word_start, 1]

    def between(self, start: int, stop: int) -> np.ndarray:
        """Return the id, start and stop of each token that starts in `[start, stop)`."""
        first, last = np.searchsorted(self.tokens[:, 1], [start, stop])
        return self.tokens[first:last]


def _find_stable_boundary(left: _Chunk, right: _Chunk, max_offset: int) -> int | None:
    """Return the start of the first complete word that both chunks encode identically, if any."""
    candidates = left.word_starts[
        (left.word_starts > right.start) & (left.word_starts <= max_offset)
    ]
    common_starts = candidates[np.isin(candidates, right.word_starts)].tolist()
    for start, stop in zip(common_starts, common_starts[1:]):
        if start < stop and np.array_equal(
            left.between(start, stop), right.between(start, stop)
        ):
            return start
    return None
