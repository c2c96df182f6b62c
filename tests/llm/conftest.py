"""Shared fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from shelfrank.llm import recipe
from shelfrank.llm.tokenizer import tokenizer_file
from shelfrank.session import configured
from tests.helpers import force_skew_handling


@pytest.fixture
def like_a_large_corpus(spark, monkeypatch):
    """Force large-scale code paths on small inputs: no broadcast joins, salted keys, many tasks and small batches."""
    monkeypatch.setattr("shelfrank.llm.columns.MAX_BROADCAST_ROWS", -1)
    config = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
    }
    with force_skew_handling(), configured(spark, config):
        yield


@pytest.fixture(params=["small", "large"])
def at_either_scale(request):
    if request.param == "large":
        request.getfixturevalue("like_a_large_corpus")


@pytest.fixture(scope="session")
def tokenizer_path():
    return tokenizer_file(recipe.SEQUENCE_TOKENIZER)


@pytest.fixture(scope="session")
def encode(tokenizer_path):
    """A reference encoder that returns the ``tokenizers`` library's token IDs for an unsplit text."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
