"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from planilla.session import local_session

    session = local_session(
        4,
        shuffle_partitions=4,
        extra={"spark.ui.showConsoleProgress": "false"},
    )
    sc = session.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="planilla-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="planilla-test-")
