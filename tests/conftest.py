"""Shared fixtures: one local Spark session and a DuckDB runner over the same tables."""

from __future__ import annotations

import tempfile

import pytest

from compare import data_dir
from locusframe.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]",
        shuffle_partitions=4,
        checkpoint_dir=tempfile.mkdtemp(prefix="locusframe-test-ckpt-"),
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")
