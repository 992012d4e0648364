"""Fixtures for the corpus operator tests."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    """Directory containing the tokenizer models."""
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
