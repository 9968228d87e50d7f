import pytest
from tokenizers import Tokenizer

from adtally.llm.plans import WORD_VOCABULARY
from adtally.llm.subwords import get_vocabulary_path
from tests.llm.corpora import generate_corpus


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return generate_corpus()


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return get_vocabulary_path(WORD_VOCABULARY)


@pytest.fixture(scope="session")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
