"""Fixtures for the sample corpus tables."""

from pathlib import Path

import pytest

from tests.support import get_data_folder


@pytest.fixture(scope="session")
def corpus_dir():
    """Return the path of the dataset with nulls and duplicate rows, falling back to the standard sample."""
    return get_data_folder("odd" if Path(get_data_folder("odd")).exists() else "sf0.01")
