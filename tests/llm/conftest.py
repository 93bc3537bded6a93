import pytest

from starwright.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from starwright.llm.tokenizing import get_tokenizer_path


@pytest.fixture(scope="session")
def byte_tokenizer():
    return get_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer():
    return get_tokenizer_path(WORD_TOKENIZER)
