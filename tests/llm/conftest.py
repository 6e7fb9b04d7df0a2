import pytest

from tests.conftest import setting
from wearline.llm import joins
from wearline.llm.queries import TRAINING_VOCABULARY, get_tokenizer_path


@pytest.fixture(scope="session")
def ranks_path():
    return get_tokenizer_path(TRAINING_VOCABULARY)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-data code paths: disable broadcast joins and salt even small groups."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def tiny_batches(spark):
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "5"):
        yield
