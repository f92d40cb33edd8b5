"""Fixtures for the corpus operators. ``TOKENIZER_DIR`` points to the vocabulary directory."""

import pytest
from tokenizers import Tokenizer

from hoptally.llm.corpus import read_table, get_tokenizer_path
from hoptally.llm.queries import END_ID, load_default_encoder, load_default_vocabulary
from tests.support import collect_records


@pytest.fixture
def encoder():
    return load_default_encoder()


@pytest.fixture(scope="session")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that calls ``tokenizers`` directly and appends ``END_ID``."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


@pytest.fixture(scope="session")
def sample_documents(spark, sample_data):
    return collect_records(
        read_table(spark, sample_data, "documents").orderBy("doc_id")
    )
