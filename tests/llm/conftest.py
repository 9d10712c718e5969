"""Fixtures that load the public tokenizers from ``$TOKENIZER_DIR``."""

import os

import pytest

from creaseline.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from creaseline.llm.tokens import read_tokenizer


def _load_tokenizer_definition(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizers")
    return read_tokenizer(name)


@pytest.fixture(scope="session", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def tokenizer(request) -> str:
    return _load_tokenizer_definition(request.param)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return _load_tokenizer_definition(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return _load_tokenizer_definition(BYTE_TOKENIZER)
