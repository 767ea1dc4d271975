"""Fixtures for the corpus tests. Vocabulary files are read from the ``TOKENIZER_DIR`` directory."""

import os
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the documents keyed by ``doc_id``, left-joined with their labels."""
    documents, labels = (
        pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "labels")
    )
    labels_by_id = {row["doc_id"]: row for row in labels}
    return {
        row["doc_id"]: row | labels_by_id.get(row["doc_id"], {}) for row in documents
    }


@pytest.fixture(scope="session")
def corpus_duck(corpus_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "conversations"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        yield connection
