import pytest

from flightspark.llm.corpus import SETTINGS
from flightspark.llm.tokens import resolve_tokenizer_path


@pytest.fixture(autouse=True)
def corpus_settings(configured):
    configured({**SETTINGS, "spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return resolve_tokenizer_path("word_bpe_49k.json")
