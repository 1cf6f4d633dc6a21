"""Fixtures for the text operator tests."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from poolscope.llm.bpe import Vocabulary
from poolscope.llm.queries import load_default_vocabulary


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sample_docs(sample_dir: str) -> list[dict]:
    """Return the sample documents sorted by ``doc_id``."""
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    """Load the default vocabulary, or skip the test if ``TOKENIZER_DIR`` is not set."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return load_default_vocabulary()
