"""Executor-side helpers that encode words and shingles as flat arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Process texts in slices of roughly this size to bound per-task memory usage.
SLICE_BYTES = 1 << 20


class RaggedArray:
    """Variable-length arrays, one per text, stored in a single flat array."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self.values = values
        self.lengths = lengths
        self.stops = np.cumsum(lengths)
        self.starts = self.stops - lengths

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.starts[row] : self.stops[row]]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> RaggedArray:
        lengths = self.lengths[rows]
        return RaggedArray(
            self.values[concat_ranges(self.starts[rows], lengths)], lengths
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by `mask` in each row."""
        indices = np.flatnonzero(mask)
        return np.diff(np.searchsorted(indices, self.stops), prepend=0)

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray(self.values[mask], self.count(mask))

    def as_sets(self) -> RaggedArray:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = RaggedArray(self.values.copy(), self.lengths)
        for row in range(len(self)):
            sorted_rows[row].sort()
        is_first = run_start_mask(sorted_rows.values)
        is_first[self.starts[self.lengths > 0]] = True
        return sorted_rows.where(is_first)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort unsigned values in ascending order and return them with their original indices.

    Sorting keys that pack each value's high bits with its index is several times faster than
    `argsort`, which is only needed as a fallback for the few values that differ only in low bits.
    """
    index_bits = len(values).bit_length()
    keys = values - values.min()
    keys >>= max(int(keys.max()).bit_length() + index_bits - 64, 0)
    keys <<= index_bits
    keys |= np.arange(len(values), dtype=np.uint32)
    keys.sort()
    keys &= (1 << index_bits) - 1
    indices = keys.view(np.int64)
    sorted_values = values.take(indices)
    if (sorted_values[1:] < sorted_values[:-1]).any():
        order = np.argsort(sorted_values, kind="stable")
        return sorted_values.take(order), indices.take(order)
    return sorted_values, indices


def is_member(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Check whether each value occurs in a sorted, non-empty array."""
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each at most `target_bytes` plus its last text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(lengths) - lengths) // target_bytes)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def distinct_documents(rows: pa.RecordBatch | pa.Table) -> pa.RecordBatch | pa.Table:
    """Deduplicate and sort rows by `id` and `digest`."""
    ids = rows["id"].to_numpy()
    digests = rows["digest"].to_numpy()
    order = np.lexsort((digests, ids))
    return rows.take(order[run_start_mask(ids[order]) | run_start_mask(digests[order])])


def bytes_of(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the bytes in a string or binary array."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)
    )


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of sliding 8-byte windows as little-endian integers."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that diffuses each input bit across all 64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd multipliers, each of which permutes the 64-bit hash space."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


def hash_words(
    texts: pa.Array, normalize: Callable[[pa.Array], pa.Array] | None = None
) -> RaggedArray:
    """Split on ASCII whitespace, apply `normalize` if given, and hash the non-empty words."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    words = (normalize(encoded.dictionary) if normalize else encoded.dictionary).cast(
        pa.large_binary()
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, np.asarray(words)), np.uint64, len(words)
    )
    codes = encoded.indices.to_numpy()
    is_word = pc.binary_length(words).to_numpy() > 0
    lengths = tokens.value_lengths().to_numpy().astype(np.int64)
    return RaggedArray(hashes.take(codes), lengths).where(is_word.take(codes))


def hash_trimmed_words(texts: pa.Array, marks: bytes) -> RaggedArray:
    """Split on ASCII whitespace, strip leading and trailing `marks`, and hash each word.

    Operates on raw bytes without allocating strings, so the hashes differ from `hash_words`.
    """
    padding, separator = pa.array([b" " * 8, b""], pa.large_binary())
    padded = bytes_of(
        pc.binary_join_element_wise(texts.cast(pa.large_binary()), padding, separator)
    )
    data = padded.values
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    in_gap = is_space.copy()
    for mark in marks:
        in_gap |= data == mark
    boundaries = np.flatnonzero(np.diff(in_gap, prepend=True))
    # A gap without whitespace is punctuation inside a word, not a word boundary.
    gaps = boundaries[1:-1].reshape(-1, 2)
    candidates = np.flatnonzero(~(is_space[gaps[:, 0]] | is_space[gaps[:, 1] - 1]))
    inner_gaps = candidates[
        ~np.logical_or.reduceat(is_space, gaps[candidates].ravel())[::2]
    ]
    starts = np.delete(boundaries[::2], inner_gaps + 1)
    stops = np.delete(boundaries[1::2], inner_gaps)
    n_words = np.diff(np.searchsorted(starts, padded.stops), prepend=0)
    return RaggedArray(
        _hash_spans(eight_byte_windows(data), starts, stops - starts), n_words
    )


def _hash_spans(
    windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum the hashes of each span's 8-byte chunks, salted by their distance to the span's end."""

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        chunk_bytes = windows[positions] << (64 - 8 * np.minimum(remaining, 8))
        return mix64(chunk_bytes + remaining * hash_multipliers(1))

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_spans] - 1) // 8
    spans = np.repeat(long_spans, n_extra)
    offsets = 8 * concat_ranges(np.ones_like(long_spans), n_extra)
    np.add.at(
        hashes, spans, hash_chunks(starts[spans] + offsets, lengths[spans] - offsets)
    )
    return hashes


def hash_ngrams(words: RaggedArray, max_n: int) -> list[np.ndarray]:
    """Hash the n-gram ending at each word, for n from 1 to `max_n`.

    Each text is left-padded with a padding token.
    """
    starts = words.starts[words.lengths > 0]
    ngrams = [words.values]
    for multiplier in hash_multipliers(max_n - 1):
        prefix_hashes = np.roll(ngrams[-1], 1)
        prefix_hashes[starts] = 1
        ngrams.append(
            (prefix_hashes ^ (prefix_hashes >> 32)) * multiplier + words.values
        )
    return ngrams


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle of `width` words. A shorter text yields one shingle of all its words."""
    is_shingle = np.ones(len(words.values), bool)
    is_shingle[
        concat_ranges(words.starts, np.clip(words.lengths - 1, 0, width - 1))
    ] = False
    return RaggedArray(hash_ngrams(words, width)[-1], words.lengths).where(is_shingle)
