"""Shared fixtures: one local Spark session for the whole run, the folders of
the test tables, and a DuckDB connection with those tables as views."""

from __future__ import annotations

import os
import tempfile

import pytest

from crmlens.session import local_session
from tables import data_root, duck_for


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app_name="crmlens-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crmlens-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck001(sf001):
    con = duck_for(sf001)
    yield con
    con.close()
