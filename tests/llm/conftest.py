from pathlib import Path

import pytest

from tests.llm.corpus import make_edge_case_documents, write_documents


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus_dir(request, tmp_path_factory) -> Path:
    """Corpus directory, parametrized over the sample, edge-case and empty corpora."""
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    rows = make_edge_case_documents() if request.param == "odd" else []
    return write_documents(tmp_path_factory.mktemp(request.param), rows)
