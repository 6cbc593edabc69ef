import pytest
from tokenizers import Tokenizer

from wakeline.llm.bpe import BytePairCodec, vocabulary_path
from wakeline.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY


def _load_codec_and_tokenizer(name: str) -> tuple[BytePairCodec, Tokenizer]:
    return BytePairCodec(vocabulary_path(name)), Tokenizer.from_file(
        vocabulary_path(name)
    )


@pytest.fixture(scope="session")
def byte_vocabulary():
    """Return our codec and the reference tokenizer for the byte-level vocabulary."""
    return _load_codec_and_tokenizer(BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def word_vocabulary():
    """Return our codec and the reference tokenizer for the lowercase vocabulary with end-of-word markers."""
    return _load_codec_and_tokenizer(WORD_VOCABULARY)
