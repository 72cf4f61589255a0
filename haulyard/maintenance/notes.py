"""Extract recurring themes from free-text driver, dispatcher and maintenance notes.

A theme is a phrase delimited by stop words or punctuation, such as "slack adjuster" or "no leak"
(the RAKE candidate phrases of Rose et al., "Automatic Keyword Extraction from Individual
Documents", 2010). A bigram within longer phrases is also a theme if it occurs in different phrases.

Boilerplate such as "next service" is frequent but appears with every kind of event. Themes are
ranked by their association with one system or with severe failures, which indicates a problem.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    flatten,
    least,
    lit,
    log,
    lower,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unix_seconds,
    when,
    xxhash64,
)

from haulyard.functions.numbers import or_zero, safe_divide
from haulyard.functions.times import SECONDS_PER_DAY
from haulyard.operators.joins import join_aggregate
from haulyard.operators.lineage import materialize
from haulyard.operators.ordered import with_row_number

# Maps each field of `notes` to its author type.
AUTHORS = {
    "driver_note": "cab",
    "dispatcher_note": "dispatch",
    "maintenance_note": "workshop",
}

# English stop words. Negations and particles are excluded to preserve "no leak", "cut out", etc.
STOP_WORDS = """
    a about after again also an and are as at be been before but by for from had has have he her
    his i if in into is it its may of on or our she so than that the their then there they this
    to too under until very was we were when while will with
""".split()

RECENT_DAYS = 90

# Silver columns required by `extract_note_themes`.
NOTE_INPUTS = (
    *("event_timestamp", "_ingestion_timestamp"),
    *("failure_type", "severity", "repair_category", "notes"),
)

_COUNT_COLUMNS = ("notes", "recent", "graded", "severe")

_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}'-]"
_PHRASE_DELIMITER = (
    rf"[^\p{{L}}\p{{M}}\p{{N}}' -]"
    rf"|(?<!{_WORD_CHARACTER})(?:{'|'.join(STOP_WORDS)}|[\p{{N}}'-]++)(?!{_WORD_CHARACTER})"
)


def _extract_phrases(text: Column) -> Column:
    """Return a note's sorted candidate themes, each with a hash of its source phrase (`run`)."""

    def build_candidates(tokens: Column) -> Column:
        phrase = array_join(tokens, " ")
        next_tokens = F.slice(tokens, 2, size(tokens))
        bigrams = transform(
            next_tokens, lambda token, i: concat_ws(" ", tokens[i], token)
        )
        themes = array_append(bigrams, phrase)
        return arrays_zip(themes, array_repeat(xxhash64(phrase), size(tokens)))

    phrases = transform(
        split(lower(text), _PHRASE_DELIMITER), lambda phrase: trim(phrase)
    )
    phrase_tokens = transform(
        array_distinct(array_remove(phrases, "")), lambda phrase: split(phrase, " +")
    )
    candidates = flatten(transform(phrase_tokens, build_candidates))
    return sort_array(candidates.cast("array<struct<theme: string, run: bigint>>"))


def _aggregate_note_texts(events: DataFrame) -> DataFrame:
    """Aggregate note counts and first and last timestamps per author type, text and system."""
    text_by_author = create_map(
        *(
            c
            for field, author in AUTHORS.items()
            for c in (lit(author), col("notes")[field])
        )
    )
    notes = materialize(
        events.select(
            "event_timestamp",
            least("event_timestamp", "_ingestion_timestamp").alias("written_by"),
            coalesce("failure_type", "repair_category").alias("system"),
            col("severity").isin("HIGH", "CRITICAL").alias("is_severe"),
            explode(text_by_author).alias("author", "text"),
        ).where(col("text").rlike(r"\S"))
    )
    latest_seconds = lit(notes.agg(unix_seconds(F.max("written_by"))).first()[0])
    is_recent = (
        latest_seconds - unix_seconds("written_by") < RECENT_DAYS * SECONDS_PER_DAY
    )
    return notes.groupBy("author", "text", "system").agg(
        count("*").alias("notes"),
        count_if(is_recent).alias("recent"),
        count("is_severe").alias("graded"),
        count_if("is_severe").alias("severe"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
    )


def _aggregate_mentions(note_texts: DataFrame) -> DataFrame:
    """Aggregate counts, timestamps and source phrase hashes per author type, theme and system."""
    is_first_mention = expr("NOT phrase.theme <=> get(phrases, index - 1).theme")
    return (
        note_texts.withColumn("phrases", _extract_phrases(col("text")))
        .selectExpr("*", "posexplode_outer(phrases) AS (index, phrase)")
        .groupBy("author", "phrase.theme", "system")
        .agg(
            *(
                F.sum(when(is_first_mention, col(name))).alias(name)
                for name in _COUNT_COLUMNS
            ),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("phrase.run").alias("least_run"),
            F.max("phrase.run").alias("greatest_run"),
        )
    )


def _aggregate_themes(mentions: DataFrame) -> DataFrame:
    """Aggregate mentions across systems, dropping bigrams found only within one longer phrase."""
    system_by_count = struct(
        (-col("notes")).alias("order"), "system", "notes", "system_notes"
    )
    in_multiple_phrases = F.min("least_run") != F.max("greatest_run")
    is_full_phrase = F.min("least_run") == xxhash64("theme")
    return (
        mentions.groupBy("author", "theme")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.min(when(col("system").isNotNull(), system_by_count)).alias("top"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            (in_multiple_phrases | is_full_phrase).alias("stands_alone"),
        )
        .where("stands_alone")
    )


def _log_likelihood_ratio(
    hits_col: str, trials_col: str, baseline_rate: Column
) -> Column:
    """Return the binomial log-likelihood ratio for a rate above the baseline, or 0 otherwise.

    The score stays low for a theme near the baseline rate, regardless of its frequency.
    """
    observed_rate = safe_divide(hits_col, trials_col)
    miss_term = (col(trials_col) - col(hits_col)) * log(
        safe_divide(1 - observed_rate, 1 - baseline_rate)
    )
    log_ratio = col(hits_col) * log(
        safe_divide(observed_rate, baseline_rate)
    ) + or_zero(miss_term)
    return when(observed_rate > baseline_rate, log_ratio).otherwise(0.0)


def extract_note_themes(events: DataFrame, min_notes: int = 3) -> DataFrame:
    """Return the themes that each author type mentions in at least `min_notes` clean events.

    `top_system` is the failure type or repair category most often associated with a theme. The
    lift columns compare the theme with all notes of the same author type on three rates: that
    system, severe failures and the last 90 days. `problem_score` sums the log-likelihood ratios of
    the first two and determines `problem_rank`. Identical notes are grouped before tokenization
    to avoid repeated work.
    """
    note_texts = _aggregate_note_texts(events)
    system_totals = note_texts.groupBy("author", "system").agg(
        F.sum("notes").alias("system_notes")
    )
    author_totals = note_texts.groupBy("author").agg(
        *(F.sum(name).alias(f"all_{name}") for name in _COUNT_COLUMNS)
    )
    mentions = join_aggregate(
        _aggregate_mentions(note_texts), system_totals, ["author", "system"]
    )
    themes = _aggregate_themes(mentions).where(col("notes") >= min_notes)
    system_baseline = safe_divide("top.system_notes", "all_notes")
    severity_baseline = safe_divide("all_severe", "all_graded")
    score = _log_likelihood_ratio(
        "top.notes", "notes", system_baseline
    ) + _log_likelihood_ratio("severe", "graded", severity_baseline)
    # `author_totals` is safe to broadcast: one row per author type, so three at most.
    scored_themes = themes.join(broadcast(author_totals), "author").select(
        "author",
        "theme",
        score.alias("problem_score"),
        col("notes").alias("note_count"),
        safe_divide("notes", "all_notes").alias("share_of_notes"),
        col("top.system").alias("top_system"),
        safe_divide("top.notes", "notes").alias("top_system_share"),
        safe_divide(safe_divide("top.notes", "notes"), system_baseline).alias(
            "system_lift"
        ),
        safe_divide(safe_divide("severe", "graded"), severity_baseline).alias(
            "severity_lift"
        ),
        safe_divide(
            safe_divide("recent", "notes"), safe_divide("all_recent", "all_notes")
        ).alias("recent_lift"),
        "first_seen",
        "last_seen",
    )
    return with_row_number(
        scored_themes, [desc("problem_score"), "author", "theme"], "problem_rank"
    )
