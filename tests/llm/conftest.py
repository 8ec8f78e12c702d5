"""Corpus fixtures for comparing the operators with their brute-force references."""

import pytest

from tests.llm.support import edge_case_documents
from tests.support.tables import read_table_rows


@pytest.fixture(params=["sample", "odd", "empty"])
def documents(request, sample) -> list[dict]:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    if request.param == "sample":
        return read_table_rows(sample, "documents")
    return edge_case_documents() if request.param == "odd" else []
