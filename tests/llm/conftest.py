"""Shared fixtures for the text operator tests."""

import os

import pytest
from tokenizers import Tokenizer

from gablecast.llm.vocabulary import DEFAULT_FILE, Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def tokenizer():
    """Load the same tokenizer directly from the library, as a reference for full-text encoding."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Force shuffle joins for tables of unbounded size, as on a large corpus."""
    monkeypatch.setattr("gablecast.llm.frames.BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
