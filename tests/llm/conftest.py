"""Documents shared by the text operators' tests."""

from __future__ import annotations

import pytest
from llm.support import DOCS, odd_documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(odd_documents(), DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
