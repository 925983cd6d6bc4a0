"""Fixtures for the corpus operators."""

import pytest

from topuplens.operators import scaling


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Force lookups to use salted joins, as they do for tables too large to broadcast."""
    monkeypatch.setattr(scaling, "is_small", lambda *_: False)
    monkeypatch.setattr(scaling, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(scaling, "ROWS_PER_SALT", 3)
