"""Fixtures for the corpus operators."""

import random

import pytest

from flightloom.llm import buckets


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(params=["direct", "relayed"])
def many_buckets(request, monkeypatch):
    """Force a small corpus into many hash buckets, using a one-stage or two-stage shuffle."""
    monkeypatch.setattr(buckets, "_MOST_TEXT_BYTES", 20_000)
    if request.param == "relayed":
        monkeypatch.setattr(buckets, "_MOST_TEXT_BYTES", 8_000)
        monkeypatch.setattr(buckets, "_MOST_DIRECT_BUCKETS", 1)


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")
