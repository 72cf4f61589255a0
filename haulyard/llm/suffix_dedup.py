"""Exact substring deduplication using longest previous factor (LPF) arrays.

The LPF of a position is the longest substring starting there that also starts at an earlier
position. In suffix array order, the best earlier match is the nearest suffix on either side with a
smaller position (Crochemore and Ilie, 2008). A substring is a duplicate if the LPF covers it.

A suffix array over the whole corpus would require shuffling every byte position. However, only
suffixes that share their first `min_bytes` bytes (their window) need to be compared. Equal windows
have the same anchor, or minimizer: the minimum hash of the short substrings they contain. Suffix
arrays are therefore built per bucket, partitioned by anchor, and only for recurring anchors.
Adjacent windows usually share an anchor and are shuffled as a single run of bytes. A skewed anchor
is salted across several buckets, whose distinct windows are then compared as 128-bit hashes.

A passage of many short words can be shorter than `min_bytes`. To report such passages when
documents share them, the same anchoring and bucketing is applied to windows of words, which are
shuffled and sorted as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    ceil,
    col,
    collect_set,
    count,
    expr,
    greatest,
    isnull,
    length,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from haulyard.llm.arrays import (
    RaggedArray,
    bytes_of,
    run_start_mask,
    distinct_documents,
    hash_trimmed_words,
    hash_multipliers,
    slice_by_bytes,
    concat_ranges,
    mix64,
    sort_with_indices,
)
from haulyard.llm.corpus import KEY_COLUMNS, KEY_SCHEMA, Corpus, group_round_robin
from haulyard.llm.spans import complement_spans, merge_spans, coalesce_spans
from haulyard.operators.lineage import materialize

# Number of windows per batch when computing anchors. This also caps the length of a run.
_WINDOW_BATCH_SIZE = 1 << 16
_COMPARISON_BATCH_SIZE = 1 << 12

_RUN_SCHEMA = f"{KEY_SCHEMA}, start int, n_windows int, anchor long, recurs boolean"
_EXTRACTED_RUN_SCHEMA = f"{KEY_SCHEMA}, is_repeated_row boolean, start int, bucket int, is_split boolean, bytes binary"
_MATCH_SCHEMA = f"{KEY_SCHEMA}, start int, stop int, window_hash binary"

# Encodes texts as the symbols (bytes or hashes) that windows are built from.
_SymbolEncoder = Callable[[pa.Array], RaggedArray]


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    bucket_windows: int = 1 << 16,
    report_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that has an earlier occurrence.

    Occurrences are ordered by `doc_id`, then by start offset. If `keep_first` is false, the first
    occurrence is removed too. Matches may overlap, never cross document boundaries, and are
    evaluated against the original input.

    Adds `n_bytes`, `n_removed`, `removed_spans` (maximal, half-open) and `kept_bytes`, and replaces
    `text`. A partially removed character becomes U+FFFD. A null text has 0 bytes and stays null.
    Duplicate rows (same id and text) are not ordered relative to each other: they get the same
    result, and match each other only if `keep_first` is false. A task sorts about `bucket_windows`
    suffixes at a time; this setting does not affect the result.

    If `report_words` is set, passages of at least that many words that also appear in another input
    row are reported, regardless of their size in bytes or the ASCII whitespace between words.
    Reporting removes nothing. Every row containing such a passage gets its `shared_spans`, as word
    offsets, and their total length, `n_shared_words`.

    Texts are never truncated, and an empty input returns no rows. All input columns are preserved
    unless a result column has the same name.
    """
    if min_bytes < 1:
        raise ValueError("A repeated string needs at least one byte")
    if report_words is not None and report_words < 1:
        raise ValueError("A shared passage needs at least one word")
    corpus = Corpus(docs)
    rows, report_columns = _rows(corpus), {}
    if report_words:
        shared = _find_shared_passages(corpus, report_words, bucket_windows)
        rows = _join_on_document_key(
            corpus, rows, shared.withColumnRenamed("spans", "shared"), "left"
        ).drop(*KEY_COLUMNS)
        shared_spans = coalesce_spans(col("shared"))
        report_columns = {
            "n_shared_words": _total_length(shared_spans),
            "shared_spans": shared_spans,
        }

    candidates, n_buckets = _find_candidate_runs(
        corpus, bytes_of, min_bytes, bucket_windows
    )
    runs = _extract_runs(corpus, candidates, bytes_of, min_bytes)
    matches = group_round_robin(runs, "bucket", n_buckets).applyInArrow(
        lambda bucket: _ByteBucket(bucket, min_bytes).findings(keep_first),
        _MATCH_SCHEMA,
    )
    removed_spans = merge_spans(_resolve_split_anchors(matches, keep_first))

    data, spans = col("bytes"), col("spans")
    retained_segments = transform(
        complement_spans(spans, length(data)),
        lambda gap: substr(data, gap.start + 1, gap.stop - gap.start).cast("string"),
    )
    return corpus.result(
        _join_on_document_key(corpus, rows, removed_spans, "left")
        .withColumns(
            {"bytes": corpus.text.cast("binary"), "spans": coalesce_spans(spans)}
        )
        .withColumn("kept", array_join(retained_segments, "")),
        text=when(corpus["text"].isNotNull(), make_valid_utf8("kept")),
        n_bytes=length(data).cast("long"),
        n_removed=_total_length(spans),
        removed_spans=spans,
        kept_bytes=col("kept").cast("binary"),
        **report_columns,
    )


def _find_shared_passages(corpus: Corpus, width: int, bucket_windows: int) -> DataFrame:
    """Return each document's word `spans` covered by `width`-word windows found in another one."""
    candidates, n_buckets = _find_candidate_runs(
        corpus, _hash_raw_words, width, bucket_windows
    )
    # Materializing the few candidate runs releases the shuffle data for all runs. Force a
    # sort-merge join: they compress so well that Spark would underestimate and broadcast them.
    runs = _extract_runs(
        corpus,
        materialize(candidates).hint("merge"),
        partial(_hash_word_windows, width),
        1,
    )
    matches = group_round_robin(runs, "bucket", n_buckets).applyInArrow(
        lambda bucket: _WordBucket(bucket, width).findings(), _MATCH_SCHEMA
    )
    key = struct(*KEY_COLUMNS)
    return merge_spans(
        _filter_confirmed_repeats(
            matches,
            F.min(key).over(_same_hash_window()) < F.max(key).over(_same_hash_window()),
        )
    )


def _rows(corpus: Corpus) -> DataFrame:
    return corpus.rows.withColumn("text_digest", corpus.digest)


def _join_on_document_key(
    corpus: Corpus, rows: DataFrame, keyed_df: DataFrame, how: str
) -> DataFrame:
    """Join on id and digest. Identical columns and join keys let Spark shuffle the texts once."""
    return rows.join(
        keyed_df, [corpus.id == col("id"), expr("text_digest = digest")], how
    )


def _total_length(spans: Column) -> Column:
    return aggregate(
        spans, lit(0), lambda acc, span: acc + span.stop - span.start
    ).cast("long")


def _hash_raw_words(texts: pa.Array) -> RaggedArray:
    return hash_trimmed_words(texts, marks=b"")


def _hash_word_windows(width: int, texts: pa.Array) -> RaggedArray:
    """Hash every window of `width` consecutive words by repeatedly doubling the window size."""
    words = _hash_raw_words(texts)
    hashes, size = words.values, 1
    while size < width:
        step = min(size, width - size)
        hashes = mix64(mix64(hashes[:-step]) + hashes[step:])
        size = size + step
    n_windows = np.maximum(words.lengths - (width - 1), 0)
    return RaggedArray(hashes[concat_ranges(words.starts, n_windows)], n_windows)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"]))


def _runs(
    symbols: _SymbolEncoder, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows sharing an anchor, flagging runs in which it recurs."""
    for batch in _split_batches(batches):
        texts = symbols(batch["text"])
        boundaries = np.sort(np.concatenate([texts.starts, texts.stops - (width - 1)]))
        for base in range(0, len(texts.values) - width + 1, _WINDOW_BATCH_SIZE):
            anchors, positions = _compute_minimizers(
                texts.values[base:][: _WINDOW_BATCH_SIZE + width - 1], width
            )
            is_run_start = run_start_mask(anchors)
            is_run_start[
                boundaries[
                    slice(*np.searchsorted(boundaries, [base, base + len(anchors)]))
                ]
                - base
            ] = True
            run_starts = np.flatnonzero(is_run_start)
            lengths = np.diff(run_starts, append=len(anchors))
            rows = np.searchsorted(texts.stops, base + run_starts, side="right")
            runs = {
                "id": batch["id"].take(rows),
                "digest": batch["digest"].take(rows),
                "start": (base + run_starts - texts.starts[rows]).astype(np.int32),
                "n_windows": lengths.astype(np.int32),
                "anchor": anchors[run_starts].view(np.int64),
                "recurs": positions[run_starts] != positions[run_starts + lengths - 1],
            }
            yield pa.record_batch(runs).filter(
                base + run_starts + width <= texts.stops[rows]
            )


def _compute_minimizers(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum k-gram hash and its position, for k up to `width` / 3."""
    hashes, size = data.astype(np.uint64), 1
    for multiplier in hash_multipliers(max(width // 3, 1).bit_length() - 1):
        hashes = hashes[:-size] * multiplier + hashes[size:]
        size = 2 * size
    hashes *= hash_multipliers(1)
    # Pack the position into the low bits so that the minimum also gives the argmin.
    position_bits = len(hashes).bit_length()
    minima = (hashes >> position_bits << position_bits) | np.arange(
        len(hashes), dtype=np.uint64
    )
    while size < width:
        step = min(len(hashes) - len(minima) + 1, width - size)
        minima = np.minimum(minima[:-step], minima[step:])
        size = size + step
    positions = (minima & ((1 << position_bits) - 1)).view(np.int64)
    return hashes.take(positions), positions


def _find_candidate_runs(
    corpus: Corpus, symbols: _SymbolEncoder, width: int, bucket_windows: int
) -> tuple[DataFrame, int]:
    """Return each document's bucketed runs with a recurring anchor, and the number of buckets."""
    runs = materialize(
        corpus.texts().mapInArrow(partial(_runs, symbols, width), _RUN_SCHEMA)
    )
    # A short run carries nearly as many bytes as a typical one, so give it the same weight.
    weight = F.sum(greatest("n_windows", lit(width // 3))).alias("weight")
    recurring_anchors = materialize(
        runs.groupBy("anchor")
        .agg(weight, expr("count(*) > 1 OR any(recurs) AS recurs"))
        .where("recurs")
        .drop("recurs")
    )
    n_buckets = (
        recurring_anchors.select(F.sum("weight")).first()[0] or 0
    ) // bucket_windows + 1
    n_salts = ceil(2 * col("weight") / bucket_windows)
    salt = pmod(xxhash64(*KEY_COLUMNS, "start"), n_salts)
    bucket = pmod(xxhash64("anchor", salt), lit(n_buckets)).cast("int")
    run = struct(
        "start", "n_windows", bucket.alias("bucket"), (n_salts > 1).alias("is_split")
    )
    candidates = (
        runs.join(recurring_anchors, "anchor")
        .groupBy(*KEY_COLUMNS)
        .agg(collect_set(run).alias("runs"), count("*").alias("n_runs"))
        .select(*KEY_COLUMNS, "runs", expr("n_runs > size(runs) AS is_repeated_row"))
    )
    return candidates, n_buckets


def _extract_runs(
    corpus: Corpus, candidates: DataFrame, symbols: _SymbolEncoder, width: int
) -> DataFrame:
    """Return one row per candidate run, with the symbols its windows cover as bytes."""
    return (
        _join_on_document_key(corpus, _rows(corpus), candidates, "inner")
        .select(
            *KEY_COLUMNS,
            corpus.text.cast("binary").alias("text"),
            "runs",
            "is_repeated_row",
        )
        .mapInArrow(
            partial(_extract_run_batches, symbols, width), _EXTRACTED_RUN_SCHEMA
        )
    )


def _extract_run_batches(
    symbols: _SymbolEncoder, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(map(distinct_documents, batches)):
        texts = symbols(batch["text"])
        data = texts.values.data
        all_runs = batch["runs"].flatten()
        parent_indices = batch["runs"].value_parent_indices().to_numpy()
        for offset in range(0, len(parent_indices), _COMPARISON_BATCH_SIZE):
            runs, rows = (
                all_runs.slice(offset, _COMPARISON_BATCH_SIZE),
                parent_indices[offset:][:_COMPARISON_BATCH_SIZE],
            )
            starts = texts.starts[rows] + runs.field("start").to_numpy()
            stops = starts + runs.field("n_windows").to_numpy() + (width - 1)
            yield pa.record_batch(
                {
                    name: batch[name].take(rows)
                    for name in (*KEY_COLUMNS, "is_repeated_row")
                }
                | {name: runs.field(name) for name in ("start", "bucket", "is_split")}
                | {
                    "bytes": [
                        bytes(data[a:b])
                        for a, b in zip(starts.tolist(), stops.tolist())
                    ]
                }
            )


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `depth` bytes.

    Returns the sort order and the length of each suffix's longest common prefix (LCP) with its
    predecessor.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}")[:, 0])
    lcp = np.zeros(len(order), np.int64)
    for offset in range(0, len(order) - 1, _COMPARISON_BATCH_SIZE):
        adjacent = prefixes[order[offset : offset + _COMPARISON_BATCH_SIZE + 1]]
        is_mismatch = np.ones((len(adjacent) - 1, depth + 1), bool)
        np.not_equal(adjacent[1:], adjacent[:-1], out=is_mismatch[:, :depth])
        lcp[offset + 1 : offset + len(adjacent)] = is_mismatch.argmax(axis=1)
    return order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each sorted suffix's longest match at an earlier position, or 0 below `min_length`."""
    left_lengths = _match_with_previous_smaller(positions, lcp, min_length)
    right_lengths = _match_with_previous_smaller(
        positions[::-1], np.append(0, lcp[:0:-1]), min_length
    )
    return np.maximum(left_lengths, right_lengths[::-1])


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Find the LCP with the nearest preceding suffix at a smaller position by pointer jumping."""
    previous = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.arange(len(positions))
    while len(active):
        is_greater = positions[previous[active]] >= positions[active]
        active = active[is_greater & (match_lengths[active] >= min_length)]
        skipped = previous[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        previous[active] = previous[skipped]
    return np.where(match_lengths >= min_length, match_lengths, 0)


class _Bucket:
    """The runs of one bucket in corpus order. A window is identified by its run and offset."""

    _run: np.ndarray
    _offset: np.ndarray

    def __init__(self, rows: pa.Table, width: int):
        sorted_rows = rows.sort_by(
            [(name, "ascending") for name in (*KEY_COLUMNS, "start")]
        )
        is_new_doc = run_start_mask(sorted_rows["id"].to_numpy()) | run_start_mask(
            sorted_rows["digest"].to_numpy()
        )
        positions = (np.cumsum(is_new_doc) << 32) + sorted_rows["start"].to_numpy()
        is_new_run = run_start_mask(positions)
        self._runs = sorted_rows.filter(is_new_run)
        self._width = width
        self._run_positions = positions[is_new_run]

    def _of_run(self, column: str) -> np.ndarray:
        return self._runs[column].to_numpy()[self._run]

    def _stretches(self, mask: np.ndarray) -> pa.Table:
        """Return one range per contiguous sequence of windows selected by `mask`."""
        starts = np.flatnonzero(run_start_mask(mask) | run_start_mask(self._run))
        sizes = np.diff(starts, append=len(mask)) + (self._width - 1)
        starts, sizes = starts[mask[starts]], sizes[mask[starts]]
        return self._ranges(self._run[starts], self._offset[starts], sizes)

    def _ranges(
        self,
        runs: np.ndarray,
        offsets: np.ndarray | int,
        sizes: np.ndarray | int,
        hashes: list[bytes] | None = None,
    ) -> pa.Table:
        starts = self._runs["start"].to_numpy()[runs] + offsets
        return pa.table(
            {
                **{name: self._runs[name].take(runs) for name in KEY_COLUMNS},
                "start": starts.astype(np.int32),
                "stop": (starts + sizes).astype(np.int32),
                "window_hash": pa.array(hashes or [None] * len(runs), pa.binary()),
            }
        )


class _ByteBucket(_Bucket):
    """A suffix array over the byte windows of one bucket.

    Among identical runs, only the earliest is sorted; the others are duplicates in their entirety.
    """

    def __init__(self, rows: pa.Table, width: int):
        super().__init__(rows, width)
        encoded = self._runs["bytes"].combine_chunks().dictionary_encode()
        self._codes = encoded.indices.to_numpy()
        self._contents = bytes_of(encoded.dictionary)
        self._earliest = np.unique(self._codes, return_index=True)[1]

        # The attributes below have one entry per window of the earliest runs.
        n_windows = self._contents.lengths - (width - 1)
        self._run = np.repeat(self._earliest, n_windows)
        self._offset = concat_ranges(np.zeros_like(n_windows), n_windows)
        self._place = concat_ranges(self._contents.starts, n_windows)
        self._order, self._common = sort_suffixes(
            self._contents.values, self._place, width
        )
        self._positions = (self._run_positions[self._run] + self._offset)[self._order]

    def findings(self, keep_first: bool) -> pa.Table:
        """Return confirmed duplicate ranges and the hashed windows to compare across buckets."""
        is_duplicate = self._matches_smaller(self._positions)
        unresolved = np.flatnonzero(~is_duplicate & self._of_run("is_split"))
        if not keep_first:
            has_duplicate_run = np.bincount(self._codes)[self._codes[self._run]] > 1
            is_duplicate |= self._matches_smaller(-self._positions)
            is_duplicate |= has_duplicate_run | self._of_run("is_repeated_row")
        tables = [
            self._later_runs(),
            self._stretches(is_duplicate),
            self._hashed(unresolved),
        ]
        return pa.concat_tables(tables)

    def _matches_smaller(self, positions: np.ndarray) -> np.ndarray:
        has_match = np.empty(len(positions), bool)
        has_match[self._order] = (
            longest_previous_factors(positions, self._common, self._width) > 0
        )
        return has_match

    def _later_runs(self) -> pa.Table:
        duplicate_runs = np.delete(np.arange(len(self._runs)), self._earliest)
        return self._ranges(
            duplicate_runs, 0, self._contents.lengths[self._codes[duplicate_runs]]
        )

    def _hashed(self, windows: np.ndarray) -> pa.Table:
        data = self._contents.values.data
        starts = self._place[windows].tolist()
        hashes = [
            xxhash.xxh3_128_digest(data[start : start + self._width])
            for start in starts
        ]
        return self._ranges(
            self._run[windows], self._offset[windows], self._width, hashes
        )


class _WordBucket(_Bucket):
    """A bucket whose runs contain one hash per word window."""

    def __init__(self, rows: pa.Table, width: int):
        super().__init__(rows, width)
        packed = bytes_of(self._runs["bytes"].combine_chunks())
        windows = RaggedArray(packed.values.view(np.uint64), packed.lengths // 8)
        self._hashes = windows.values
        self._run = windows.owners()
        self._offset = concat_ranges(np.zeros_like(windows.lengths), windows.lengths)

    def findings(self) -> pa.Table:
        """Return ranges shared by documents and the hashed windows to compare across buckets."""
        sorted_hashes, order = sort_with_indices(self._hashes)
        doc_indices = self._run_positions[self._run[order]] >> 32
        first_indices = np.flatnonzero(run_start_mask(sorted_hashes))
        counts = np.diff(first_indices, append=len(order))
        last_indices = first_indices + counts - 1
        is_shared = self._of_run("is_repeated_row")
        is_shared[order] |= np.repeat(
            doc_indices[first_indices] != doc_indices[last_indices], counts
        )
        # For a window shared within this bucket, two documents suffice to confirm matches elsewhere.
        should_emit = ~is_shared[order]
        should_emit[first_indices] = should_emit[last_indices] = True
        emitted_windows = order[should_emit & self._of_run("is_split")[order]]
        return pa.concat_tables(
            [self._stretches(is_shared), self._hashed(emitted_windows)]
        )

    def _hashed(self, windows: np.ndarray) -> pa.Table:
        """Convert hash-sorted windows to ranges, merging overlapping windows with equal hashes."""
        positions = self._run_positions[self._run[windows]] + self._offset[windows]
        has_gap = np.diff(positions, prepend=0) > self._width
        group_starts = np.flatnonzero(run_start_mask(self._hashes[windows]) | has_gap)
        sizes = (
            np.maximum.reduceat(positions, group_starts)
            - positions[group_starts]
            + self._width
        )
        first_windows = windows[group_starts]
        hashes = [value.tobytes() for value in self._hashes[first_windows]]
        return self._ranges(
            self._run[first_windows], self._offset[first_windows], sizes, hashes
        )


def _resolve_split_anchors(matches: DataFrame, keep_first: bool) -> DataFrame:
    """Keep confirmed ranges and the hashed windows that duplicate a window in another bucket.

    A bucket emits each distinct window once, so a hash has at most one row per salt of its anchor.
    """
    position = struct(*KEY_COLUMNS, "start")
    hash_window = _same_hash_window()
    is_duplicate = (
        position > F.min(position).over(hash_window)
        if keep_first
        else count("*").over(hash_window) > 1
    )
    return _filter_confirmed_repeats(matches, is_duplicate)


def _same_hash_window() -> WindowSpec:
    """Partition matches by hash, spreading confirmed ones (null hash) by document to avoid skew."""
    return Window.partitionBy(
        "window_hash", when(isnull("window_hash"), F.hash(*KEY_COLUMNS))
    )


def _filter_confirmed_repeats(matches: DataFrame, is_duplicate: Column) -> DataFrame:
    return matches.withColumn("repeats", isnull("window_hash") | is_duplicate).where(
        "repeats"
    )
