"""Fixture for a dataset with enough labels to evaluate a classifier."""

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def large_dir(small_dir):
    return str(Path(small_dir).with_name("sf0.1"))
