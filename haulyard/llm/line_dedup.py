"""Line-level deduplication using sliding windows of consecutive lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    btrim,
    col,
    count,
    flatten,
    greatest,
    inline,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from haulyard.llm.corpus import KEY_COLUMNS, WHITE_SPACE, Corpus
from haulyard.llm.spans import complement_spans, merge_spans, coalesce_spans
from haulyard.operators.joins import join_aggregate
from haulyard.operators.lineage import materialize

# Use two hashes, because a large corpus has enough windows to cause 64-bit collisions.
_HASH_COLUMNS = ["high", "low"]


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Deduplicate windows of `window_lines` lines across the corpus, keeping the first occurrence.

    Replaces `text` and adds `n_lines`, `n_removed_lines` and `removed_spans` (half-open ranges of
    zero-based line numbers). Lines are trimmed before comparison. Blank lines do not count towards
    a window, but are removed with any window that spans them. Occurrences are ordered by `doc_id`,
    then line number, and all windows are evaluated against the original input. Null text stays
    null, null and empty texts have 0 lines, and texts shorter than a window are unchanged. Rows
    with the same id and text are treated as one document and get the same result.

    Windows are shuffled as hashes and pre-aggregated map-side; texts are shuffled once.

    Texts are never truncated, and empty input returns no rows. Input columns of any name are
    preserved unless an output column has the same name.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line")
    corpus = Corpus(docs)
    windows = materialize(_hash_line_windows(corpus.texts(), window_lines))
    position = struct(*KEY_COLUMNS, "start")
    repeated_hashes = (
        windows.groupBy(*_HASH_COLUMNS)
        .agg(F.min(position).alias("first"), count("*").alias("occurrences"))
        .where("occurrences > 1")
    )
    duplicates = join_aggregate(windows, repeated_hashes, _HASH_COLUMNS, "inner").where(
        position > col("first")
    )
    removed_spans = merge_spans(
        duplicates.select(*KEY_COLUMNS, "start", "stop").distinct()
    )

    rows = corpus.attach(removed_spans).withColumns(
        {"lines": split(corpus.text, "\n"), "spans": coalesce_spans(col("spans"))}
    )
    lines, spans = col("lines"), col("spans")
    retained_slices = transform(
        complement_spans(spans, size(lines)),
        lambda gap: F.slice(lines, gap.start + 1, gap.stop - gap.start),
    )
    n_removed = aggregate(spans, lit(0), lambda acc, span: acc + span.stop - span.start)
    return corpus.result(
        rows,
        text=when(
            corpus["text"].isNotNull(), array_join(flatten(retained_slices), "\n")
        ),
        n_lines=when(corpus.text == "", 0).otherwise(size(lines)).cast("long"),
        n_removed_lines=n_removed.cast("long"),
        removed_spans=spans,
    )


def _hash_line_windows(texts: DataFrame, window_lines: int) -> DataFrame:
    """Return one row per window with its document key, line range and hashes."""
    indexed_lines = transform(
        split("text", "\n"),
        lambda line, index: struct(
            btrim(line, lit(WHITE_SPACE)).alias("words"), index.alias("at")
        ),
    )
    lines = col("lines")

    def hash_window(first_line: Column, index: Column) -> Column:
        window = [
            first_line,
            *(lines[index + offset] for offset in range(1, window_lines)),
        ]
        hashes = (
            xxhash64(lit(name), *(line.words for line in window)).alias(name)
            for name in _HASH_COLUMNS
        )
        return struct(
            first_line.at.alias("start"), (window[-1].at + 1).alias("stop"), *hashes
        )

    start_lines = F.slice(lines, 1, greatest(size(lines) - (window_lines - 1), lit(0)))
    nonblank = texts.withColumn(
        "lines", F.filter(indexed_lines, lambda line: line.words != "")
    )
    return nonblank.select(*KEY_COLUMNS, inline(transform(start_lines, hash_window)))
