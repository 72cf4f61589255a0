"""Compact binary encodings for lists of unsigned integers: LEB128 varints and fixed-width."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from haulyard.llm.arrays import RaggedArray, bytes_of, eight_byte_windows

_CONTINUATION_BIT = 128


def pack(lists: RaggedArray) -> pa.Array:
    """Encode each list as one binary value of varints. Fastest when most fit in a single byte."""
    multibyte_indices = np.flatnonzero(lists.values >= _CONTINUATION_BIT)
    remaining = lists.values[multibyte_indices].astype(np.uint64)
    n_extra_bytes = np.ones(len(multibyte_indices), np.uint8)
    for bits in range(14, int(remaining.max(initial=0)).bit_length(), 7):
        n_extra_bytes += remaining >= 1 << bits
    extra_offsets = np.append(0, np.cumsum(n_extra_bytes, dtype=np.int64))
    first_bytes = lists.values.astype(np.uint8)
    first_bytes[multibyte_indices] = remaining.astype(np.uint8) | _CONTINUATION_BIT

    data = np.empty(len(first_bytes) + extra_offsets[-1], np.uint8)
    is_first_byte = np.ones(len(data), bool)
    positions = multibyte_indices + extra_offsets[:-1]
    while len(remaining):
        positions = positions + 1
        remaining = remaining >> 7
        has_more = remaining >= _CONTINUATION_BIT
        data[positions], is_first_byte[positions] = (
            remaining.astype(np.uint8) | (has_more.view(np.uint8) << 7),
            False,
        )
        positions = positions[has_more]
        remaining = remaining[has_more]
    data[is_first_byte] = first_bytes
    return _to_binary_array(
        data,
        lists.stops + extra_offsets[np.searchsorted(multibyte_indices, lists.stops)],
    )


def unpack(packed: pa.ChunkedArray) -> RaggedArray:
    """Decode lists encoded by `pack`."""
    data = bytes_of(packed.combine_chunks())
    is_last_byte = data.values < _CONTINUATION_BIT
    values = data.values[is_last_byte].astype(np.uint64)
    continuation_positions = np.flatnonzero(~is_last_byte)
    penultimate_indices = np.flatnonzero(is_last_byte[continuation_positions + 1])
    positions = continuation_positions[penultimate_indices]
    multibyte_indices = positions - penultimate_indices
    while len(multibyte_indices):
        values[multibyte_indices] = (values[multibyte_indices] << 7) | (
            data.values[positions] & (_CONTINUATION_BIT - 1)
        )
        has_more = ~is_last_byte[positions - 1]
        positions = positions[has_more] - 1
        multibyte_indices = multibyte_indices[has_more]
    return RaggedArray(
        values,
        np.diff(
            data.stops - np.searchsorted(continuation_positions, data.stops), prepend=0
        ),
    )


def pack_fixed(lists: RaggedArray, width: int) -> pa.Array:
    """Encode each list as one binary value, using the low `width` bytes of each integer."""
    values = np.ascontiguousarray(lists.values, "<u8")
    low_bytes = np.ndarray(len(values), f"V{width}", values, strides=8)
    return _to_binary_array(low_bytes.copy().view(np.uint8), lists.stops * width)


def unpack_fixed(packed: pa.ChunkedArray, width: int) -> RaggedArray:
    """Decode lists encoded by `pack_fixed`."""
    data = bytes_of(packed.combine_chunks())
    windows = eight_byte_windows(np.pad(data.values, (0, 7)))
    return RaggedArray(windows[::width] & ((1 << 8 * width) - 1), data.lengths // width)


def _to_binary_array(data: np.ndarray, stops: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(np.append(0, stops)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(stops), buffers).cast(
        pa.binary()
    )
