"""Fixtures for the tokenizer under test and a ``tokenizers`` reference loaded from the same file."""

import pytest
from tokenizers import Tokenizer

from permitscape.llm import queries
from permitscape.llm.vocabulary import tokenizer_path


@pytest.fixture(scope="session")
def vocabulary():
    return queries.production_vocabulary()


@pytest.fixture(scope="session")
def library():
    return Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))


@pytest.fixture(scope="session")
def library_ids(library):
    return lambda text: library.encode(text or "", add_special_tokens=False).ids
