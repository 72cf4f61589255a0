"""Helpers for building and reading small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from haulyard.definitions import get_definition_sql
from haulyard.sources.inputs import source_path
from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def get_tokenizer_path(file_name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def generate_text(seed: object, n_words: int = 80) -> str:
    """Generate random words, so that texts from different seeds have no phrases in common."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=6)) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with three partitions and sequential IDs starting at 0."""
    rows = [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    return create_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def collect_ordered_by_id(df: DataFrame, *columns: str) -> list:
    """Collect values ordered by `doc_id`, as scalars for one column or tuples for several."""
    rows = df.toArrow().sort_by("doc_id").select(columns).to_pylist()
    return [
        tuple(row.values()) if len(columns) > 1 else row[columns[0]] for row in rows
    ]


def read_texts(data_dir: str, table_name: str = "documents") -> list[str | None]:
    table = pq.read_table(source_path(data_dir, table_name))
    return table.sort_by(table.schema.names[0])["text"].to_pylist()


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the documents in `data_dir`."""
    with duckdb.connect() as connection:
        connection.read_parquet(source_path(data_dir, "documents")).create_view(
            "documents"
        )
        return connection.sql(get_definition_sql(name)).to_arrow_table()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Ünï cödé 😀 \x00 end\r\n",
    generate_text("long", 30_000),
]
