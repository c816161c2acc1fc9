"""Shared tokenizer fixtures for the corpus tests."""

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import get_tokenizer_path
from wardlens.llm.encoder import Encoder
from wardlens.llm.queries import END_ID, TOKENIZER_FILE


@pytest.fixture(scope="session")
def encoder() -> Encoder:
    return Encoder.from_file(get_tokenizer_path(TOKENIZER_FILE), END_ID)


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that calls the tokenizers library and appends ``END_ID``."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]
