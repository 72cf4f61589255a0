"""Named data quality rules for filtering rows, collecting metrics and reporting violations."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_compact,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

_OUTCOME_PREDICATES = {"passed": "IS TRUE", "failed": "IS FALSE", "unknown": "IS NULL"}


@dataclass(frozen=True, eq=False)
class RuleSet:
    """Data quality rules for one dataset, each mapping a name to a SQL condition.

    A row is kept only if every `drop` rule is true. `warn` rules are counted but not enforced.
    """

    dataset: str
    drop: Mapping[str, str] = field(default_factory=dict)
    warn: Mapping[str, str] = field(default_factory=dict)

    def accepts(self) -> Column:
        """Return a non-null predicate that is true for rows passing every drop rule."""
        return expr(
            " AND ".join(f"(({c}) IS TRUE)" for c in self.drop.values()) or "true"
        )

    def broken_rules(self) -> Column:
        """Return the names of the drop rules that a row violates, in declaration order."""
        violations = [
            when(expr(f"({c}) IS NOT TRUE"), name) for name, c in self.drop.items()
        ]
        return array_compact(array(*violations).cast("array<string>"))

    def enforce(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass every drop rule."""
        return df.where(self.accepts())

    def counters(self, scope: Column) -> dict[str, Column]:
        """Build a named count aggregate for each rule and outcome over rows matching `scope`."""
        return {
            f"{self.dataset}_{rule}_{outcome}": count_if(
                scope & expr(f"({condition}) {predicate}")
            )
            for rule, condition in {**self.drop, **self.warn}.items()
            for outcome, predicate in _OUTCOME_PREDICATES.items()
        }

    def report_rows(self, counts: Mapping[str, Column]) -> list[Column]:
        """Build one struct per rule from `counts`, which has the same keys as `counters`."""
        return [
            struct(
                lit(self.dataset).alias("dataset"),
                lit(rule).alias("rule"),
                lit(action).alias("action"),
                *(
                    counts[f"{self.dataset}_{rule}_{o}"].cast("bigint").alias(o)
                    for o in _OUTCOME_PREDICATES
                ),
            )
            for action, rules in (("drop", self.drop), ("warn", self.warn))
            for rule in rules
        ]


def rule_report(df: DataFrame, scopes: Mapping[RuleSet, Column]) -> DataFrame:
    """Count passed, failed and unknown outcomes per rule, for all rule sets in a single pass.

    Each rule set is evaluated on the rows matching its scope. The report has one row per rule,
    even for empty input.
    """
    report = [
        row
        for rules, scope in scopes.items()
        for row in rules.report_rows(rules.counters(scope))
    ]
    return df.agg(array(*report).alias("report")).select(inline("report"))


class RuleValidator:
    """Enforces a rule set and collects its metrics in the same pass that writes the rows."""

    def __init__(self, df: DataFrame, rules: RuleSet):
        self._rules = rules
        self._observation = Observation()
        counters = [
            count.alias(name) for name, count in rules.counters(lit(True)).items()
        ]
        self.accepted = rules.enforce(df.observe(self._observation, *counters))

    def report(self) -> DataFrame:
        """Return counts in the `rule_report` schema; blocks until an action runs on `accepted`."""
        metrics = self._observation.get
        counts = {
            name: lit(metrics.get(name, 0)) for name in self._rules.counters(lit(True))
        }
        single_row_df = self.accepted.sparkSession.range(0, 1, numPartitions=1)
        return single_row_df.select(inline(array(*self._rules.report_rows(counts))))


def explode_problems(**conditions: Column) -> Column:
    """Return a generator column `problem` that emits the name of each condition a row matches."""
    problems = array(*(when(condition, name) for name, condition in conditions.items()))
    return explode(array_compact(problems)).alias("problem")
