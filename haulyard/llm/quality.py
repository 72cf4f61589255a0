"""Quality rules, applied as a short-circuit cascade of built-in expressions.

Evaluation stops at the first rule that rejects a document, so rule order affects the cost but not
whether the document is kept. Each rule is profiled on a sample, and the rules are then ordered by
how many of the remaining documents they reject per second.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from haulyard.llm.corpus import WHITE_SPACE, WORD, Corpus, count_words
from haulyard.operators.lineage import checkpoint

# Common English terms of abuse.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jackass loser moron "
    "pathetic scum scumbag stupid trash worthless"
).split()

_PHRASE_WORDS = 3
_SHORTEST_TIME = 0.005


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `body` uses it, and only if this branch is reached."""
    return transform(array(value), body)[0]


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def _prepend_space(text: Column) -> Column:
    """Prepend a space so patterns can match a leading delimiter, far faster than a lookbehind."""
    return concat(lit(" "), text)


def _count_word_chars(text: Column) -> Column:
    return length(replace(text, lit(" "))) - _count_matches(text, r"[\x09-\x0D]")


def _split_nonblank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: btrim(line, lit(WHITE_SPACE)) != "")


def _count_duplicate_lines(text: Column) -> Column:
    n_duplicates = _let(
        _split_nonblank_lines(text),
        lambda lines: size(lines) - size(array_distinct(lines)),
    )
    return n_duplicates.cast("long")


def _count_repeated_words(text: Column) -> Column:
    """Count the words covered by trigrams that occur more than once in the text.

    Sorting makes equal trigrams adjacent, so the cost is O(n log n) in the text length.
    """

    def build_sorted_ngrams(words: Column) -> Column:
        def build_ngram(first_word: Column, position: Column) -> Column:
            next_words = (
                get(words, position + offset) for offset in range(1, _PHRASE_WORDS)
            )
            return struct(
                concat_ws(" ", first_word, *next_words).alias("words"),
                position.alias("at"),
            )

        n_ngrams = greatest(size(words) - (_PHRASE_WORDS - 1), lit(0))
        return sort_array(transform(F.slice(words, 1, n_ngrams), build_ngram))

    def find_duplicate_positions(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = get(ngrams, index - 1)
            next_ngram = get(ngrams, index + 1)
            return (ngram["words"] == prev_ngram["words"]) | (
                ngram["words"] == next_ngram["words"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["at"])

    def count_covered_words(positions: Column) -> Column:
        new_word_counts = transform(
            positions,
            lambda position, index: least(
                position - get(positions, index - 1), lit(_PHRASE_WORDS)
            ),
        )
        return aggregate(
            new_word_counts, lit(0).cast("long"), lambda acc, count: acc + count
        )

    words = regexp_extract_all(text, lit(WORD), 0)
    return _let(
        _let(_let(words, build_sorted_ngrams), find_duplicate_positions),
        count_covered_words,
    )


METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": count_words,
    "word_chars": _count_word_chars,
    "n_symbols": lambda text: _count_matches(text, "[#*$%&|<>]"),
    "n_lines": lambda text: size(_split_nonblank_lines(text)).cast("long"),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_words,
    "n_letterless_words": lambda text: _count_matches(
        _prepend_space(text), r"\s[^\s\p{L}]++(?!\S)"
    ),
    "n_capitals": lambda text: _count_matches(text, r"\p{Lu}"),
}


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate. `rejects` receives `text` and all `METRICS`, keyed by name."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


def blocklist_rule(
    name: str, words: Sequence[str], chars_per_match: int = 2_000
) -> Rule:
    """Build a rule that rejects texts with too many blocklisted words.

    A text is rejected if it has multiple matches and more than one per `chars_per_match`
    characters.
    """
    pattern = rf"[^\p{{L}}\p{{N}}](?iu:{'|'.join(map(re.escape, words))})\b"

    def rejects(metrics: Mapping[str, Column]) -> Column:
        max_matches = greatest(length(metrics["text"]) / chars_per_match, lit(1))
        return _count_matches(_prepend_space(metrics["text"]), pattern) > max_matches

    return Rule(name, rejects)


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 50)
REPEATED_PHRASES = Rule(
    "repeated_phrases", lambda m: 2 * m["n_repeat_words"] > m["n_words"]
)

RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule(
        "odd_word_length",
        lambda m: ~try_divide(m["word_chars"], m["n_words"]).between(3, 10),
    ),
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("few_letters", lambda m: 5 * m["n_letterless_words"] > m["n_words"]),
    Rule("shouting", lambda m: 5 * m["n_capitals"] > 2 * length(m["text"])),
    blocklist_rule("abuse", INSULTS),
)


@dataclass(frozen=True)
class RuleProfile:
    """Runtime per rule on a sample, and document counts per combination of rejecting rules."""

    seconds: Mapping[str, float]
    rejections: Mapping[frozenset[str], int]

    def best_order(self) -> list[str]:
        """Order the rules greedily by how many remaining documents they reject per second."""
        order, pending_costs, remaining = [], dict(self.seconds), dict(self.rejections)

        def score_rule(name: str) -> tuple[float, float]:
            n_rejected = sum(
                count for names, count in remaining.items() if name in names
            )
            return n_rejected / pending_costs[name], -pending_costs[name]

        while pending_costs:
            order.append(max(pending_costs, key=score_rule))
            del pending_costs[order[-1]]
            remaining = {
                names: n for names, n in remaining.items() if order[-1] not in names
            }
        return order


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 1_000,
) -> DataFrame:
    """Add `kept` and `rejected_by`, the first rule in the cascade that rejects the document.

    The `METRICS` named in `report` are added for every document; others are computed only for
    documents that reach a rule that needs them. Rules are ordered by profiling about `sample_size`
    documents, so only `rejected_by` can differ between runs. Null text is treated as empty, a rule
    that evaluates to null does not reject, and duplicate rows get the same result. Only the sample
    is shuffled.

    Texts are never truncated, and empty input returns no rows. Input columns of any name are
    preserved unless an output column has the same name.
    """
    if len({rule.name for rule in rules}) < len(rules):
        raise ValueError("Every rule needs a name of its own")
    corpus = Corpus(docs)
    metrics = {"text": corpus.text} | {
        name: metric_fn(corpus.text) for name, metric_fn in METRICS.items()
    }
    reported_metrics = {name: metrics[name] for name in report}
    metrics |= {name: col(name) for name in report}
    predicates = {
        rule.name: coalesce(rule.rejects(metrics), lit(False)) for rule in rules
    }

    fraction = min(1.0, sample_size / max(corpus.rows.count(), 1))
    sample = corpus.rows.select(corpus["text"]).sample(fraction, seed=0).repartition(1)
    order = profile_rules(
        checkpoint(sample.withColumns(reported_metrics)), predicates
    ).best_order()

    cascade = coalesce(
        *(when(predicates[name], name) for name in order), lit(None).cast("string")
    )
    return corpus.result(
        corpus.rows.withColumns(reported_metrics).withColumn("rejected_by", cascade),
        **{name: name for name in report},
        kept=col("rejected_by").isNull(),
        rejected_by="rejected_by",
    )


def profile_rules(sample: DataFrame, predicates: Mapping[str, Column]) -> RuleProfile:
    """Count rejections and time each predicate on a materialized sample, net of job overhead."""

    def time_predicate(predicate: Column) -> float:
        start_time = time.perf_counter()
        sample.select(predicate).write.format("noop").mode("append").save()
        return time.perf_counter() - start_time

    failed_rules = array_compact(
        array(*(when(predicate, name) for name, predicate in predicates.items()))
    )
    rejections = {
        frozenset(names): n
        for names, n in sample.groupBy(failed_rules).count().collect()
    }
    timings = {
        name: time_predicate(predicate) for name, predicate in predicates.items()
    }
    overhead = time_predicate(lit(False))
    costs = {
        name: max(elapsed - overhead, _SHORTEST_TIME)
        for name, elapsed in timings.items()
    }
    return RuleProfile(costs, rejections)
