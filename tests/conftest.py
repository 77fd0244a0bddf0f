"""Shared fixtures: one local Spark session for the whole test run.

The test tables are found under the folder named by TEST_DATA_DIR (it holds
sf0.001, sf0.01, sf0.1 and odd).  A checkpoint folder is set only when the
session does not already name one.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from geotables.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="geotables-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="geotables-tests-"))
    yield session


@pytest.fixture()
def workdir():
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
