"""The document table contract shared by all corpus operators.

The table has an integer `doc_id` and a string `text`; both are nullable and neither must be unique.
Null text is treated as empty and null ids sort last. Every operator returns one row per input row,
with the input columns followed by its output columns. An output column replaces an input column
of the same name; all other input columns pass through unchanged, regardless of name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, lit, regexp_count, xxhash64

from haulyard.operators.joins import join_aggregate

WHITE_SPACE = " \t\n\v\f\r"
# Spark regular expressions treat only these six characters as whitespace.
WORD = r"\S+"

# Documents are identified and sorted by a composite key of id and text hash.
KEY_COLUMNS = ["id", "digest"]
KEY_SCHEMA = "id long, digest long"
NULL_ID = 2**63 - 1


def count_words(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD)).cast("long")


def group_round_robin(df: DataFrame, column: str, n_groups: int) -> GroupedData:
    """Group by a zero-based integer id, assigning similarly sized groups to partitions round-robin.

    Hash partitioning would cause skew, giving some tasks several times more data than others.
    """
    n_partitions = min(
        n_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(n_partitions, column).groupBy(column)


class Corpus:
    """A document table whose columns are aliased to avoid collisions with operator columns."""

    def __init__(self, docs: DataFrame):
        self._aliases = [
            (name, f"_input_{index}") for index, name in enumerate(docs.columns)
        ]
        self.rows = docs.toDF(*(alias for _, alias in self._aliases))

    def __getitem__(self, column_name: str) -> Column:
        for name, alias in self._aliases:
            if name.lower() == column_name.lower():
                return col(alias)
        raise ValueError(f"The table has no column {column_name!r}")

    @property
    def text(self) -> Column:
        return coalesce(self["text"], lit(""))

    @property
    def id(self) -> Column:
        return coalesce(self["doc_id"].cast("long"), lit(NULL_ID))

    @property
    def digest(self) -> Column:
        return xxhash64(self.text)

    def keyed(self) -> DataFrame:
        """Return `rows` with the `KEY_COLUMNS` added."""
        return self.rows.withColumns({"id": self.id, "digest": self.digest})

    def texts(self) -> DataFrame:
        """Return the key columns and text of every row."""
        return self.keyed().select(*KEY_COLUMNS, self.text.alias("text"))

    def attach(self, results: DataFrame) -> DataFrame:
        """Left join `rows` to `results`, which must have at most one row per key."""
        return join_aggregate(self.keyed(), results, KEY_COLUMNS)

    def result(self, df: DataFrame, **new_columns: Column | str) -> DataFrame:
        """Select the input columns of `df` under their original names, followed by `new_columns`."""
        passthrough = {
            alias: name
            for name, alias in self._aliases
            if name.lower() not in new_columns
        }
        return df.select(*passthrough, *new_columns.values()).toDF(
            *passthrough.values(), *new_columns
        )
