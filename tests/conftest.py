"""Shared fixtures: one local Spark session and the folder of the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from textlode.session import build_session, shared_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", spark__sql__shuffle__partitions="8")
    session.sparkContext.setLogLevel("ERROR")
    shared_dir(session)
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="textlode-run-")
