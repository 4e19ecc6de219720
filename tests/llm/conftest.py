"""Fixtures for the tests of the training-data steps."""

import pytest

from contentrec.sources import tables


@pytest.fixture
def without_broadcasts(as_if_large, monkeypatch):
    """Every working table counts as too large to broadcast, so joins shuffle as they do for a large corpus."""
    monkeypatch.setattr(tables, "MAX_BROADCAST_FILE_BYTES", 0)
