import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def sample(data_root):
    """Return the sample dataset directory: 1,000 documents, their labels, a benchmark and conversations."""
    return data_root / "sf0.01"


@pytest.fixture
def odd(spark):
    return corpus.make_edge_case_documents(spark)


@pytest.fixture
def no_documents(spark):
    return spark.createDataFrame([], corpus.DOCUMENTS_SCHEMA)
