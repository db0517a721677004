"""Shared fixtures for tokenizers and small models."""

import pytest

from riskloom.llm.byte_bpe import ByteBpe
from riskloom.llm.queries import BYTE_TOKENIZER, MULTILINGUAL_RANKS, WORD_TOKENIZER
from riskloom.llm.token_counts import TokenCounter
from riskloom.llm.tokenizing import FragmentEncoder, get_tokenizer_path


@pytest.fixture(scope="session")
def bpe() -> ByteBpe:
    return ByteBpe.from_file(get_tokenizer_path(MULTILINGUAL_RANKS))


@pytest.fixture(scope="session")
def word_encoder() -> FragmentEncoder:
    return FragmentEncoder(get_tokenizer_path(WORD_TOKENIZER).read_text("utf-8"))


@pytest.fixture(scope="session")
def counter() -> TokenCounter:
    return TokenCounter.from_file(get_tokenizer_path(BYTE_TOKENIZER))
