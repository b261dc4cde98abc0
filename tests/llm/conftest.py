"""Fixtures for the public tokenizer files used in the tests."""

import os

import pytest

from labelmill.llm.queries import TOKENIZER_NAME


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
