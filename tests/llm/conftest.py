from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from lorehouse.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def library_ids(vocabulary):
    """Return a function that encodes a full text into reference token IDs using the `tokenizers` library."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
