"""Source data directory fixtures for the corpus tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from haulyard.sources.inputs import source_path
from tests.llm.samples import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import create_arrow_table


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    """Write a synthetic corpus with edge-case texts, duplicate lines and repeated phrases."""
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb\n\n c \nd",
        "x\n a\r\nb\nc\n\ny\n",
        "a\n" * 6,
        "a b c a b c a b d " * 10,
        f"{generate_text(1)} idiot, STUPID {generate_text(2)}",
        generate_text(3).upper(),
    ]
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    pq.write_table(
        create_arrow_table(rows, DOCUMENTS_SCHEMA), source_path(data_dir, "documents")
    )
    return data_dir


@pytest.fixture(params=["sample_dir", "odd_corpus_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)
