"""Shared fixtures for the sample documents and the tokenizer model."""

import pyarrow.parquet as pq
import pytest

from reviewmart.llm.piece_model import default_model_path


@pytest.fixture(scope="session")
def sample_docs(sample_data) -> list[dict]:
    """Load the rows of the sample documents table."""
    return pq.read_table(f"{sample_data}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def model_path() -> str:
    """Return the path to a public BPE model with byte fallback."""
    return default_model_path()
