import pytest


@pytest.fixture(scope="session")
def corpus_dir(samples) -> str:
    """Return a sample data directory containing 1,000 documents."""
    return str(samples / "sf0.01")
