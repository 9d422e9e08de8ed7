"""Shared corpus fixtures."""

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    build_edge_case_documents,
    generate_text,
    write_tables,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd-corpus"), build_edge_case_documents()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture
def unkeyed(spark):
    """Build four copies of a 60-word text with IDs 1, 1, 2 and null, plus an all-null row."""
    rows = [(doc_id, generate_text(0, 60), "en", "a", 0) for doc_id in (1, 1, 2, None)]
    return spark.createDataFrame([*rows, (None,) * 5], DOCUMENTS_SCHEMA).coalesce(2)
