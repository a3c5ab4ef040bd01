"""Shared fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df


@pytest.fixture(scope="session")
def sample_corpus(data_folder) -> str:
    """A thousand documents with labels, web pages and embeddings."""
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, duplicate, empty and very long texts, with column names the operators also use."""
    return create_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])
