"""Shared fixtures for the corpus operator tests."""

import pytest

from tagtide.llm import bpe, queries


@pytest.fixture(scope="session")
def tokenizer() -> dict:
    return bpe.load_tokenizer(queries.TOKENIZER)


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.01")
