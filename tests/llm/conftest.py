import pytest


@pytest.fixture(scope="session")
def corpus_tables(data_root):
    return str(data_root / "sf0.01")
