"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from ledgermart.llm.vocabulary import read_tokenizer_definition


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_definition())


@pytest.fixture(scope="session")
def corpus(sample_data) -> str:
    return str(sample_data / "sf0.01")
