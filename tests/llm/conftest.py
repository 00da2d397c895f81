"""Fixtures for the corpus operator tests."""

import os

import pytest
from pyspark.sql import DataFrame, SparkSession

from goingconcern.llm import exchange, hot_keys
from tests.llm.corpora import documents


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture
def no_documents(spark: SparkSession) -> DataFrame:
    return documents(spark, [])


@pytest.fixture
def several_hops(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the fan-out limit to force a multi-hop shuffle even with few groups."""
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", 3)


@pytest.fixture
def small_salts(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the salt bucket size so that even keys with few rows are salted."""
    monkeypatch.setattr(hot_keys, "BYTES_PER_SALT", 500)
