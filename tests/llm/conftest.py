import pytest

from tests.llm.corpus import load_sample_texts, table, write_tables


@pytest.fixture(scope="session")
def texts(small_data) -> dict[int, str | None]:
    return load_sample_texts(small_data)


@pytest.fixture(scope="session")
def corpus_dir(texts, tmp_path_factory) -> str:
    """Write `texts` as the `documents` table and return the dataset directory."""
    return write_tables(tmp_path_factory.mktemp("corpus"), documents=table(texts))
