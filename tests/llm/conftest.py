import pytest
from tokenizers import Tokenizer

from roadtally.llm.queries import TOKENIZER
from roadtally.llm.tokenizing import vocabulary_file


@pytest.fixture(scope="session")
def tokenizer_path():
    return vocabulary_file(TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path):
    """Return a reference encoder that converts a full text to token IDs using the tokenizers library."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
