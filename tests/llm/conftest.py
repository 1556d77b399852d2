import pytest

from tests.llm.build import read_table_rows


@pytest.fixture(scope="session")
def corpus(medium_data) -> dict[int, str]:
    """Return the medium dataset's document texts, keyed by doc_id."""
    return dict(read_table_rows(medium_data, "documents", "doc_id", "text"))
