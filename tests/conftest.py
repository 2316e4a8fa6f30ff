"""Shared fixtures: one local Spark session and the folder of generated test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from usagelens.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8"}
    session = build_session("local[8]", "usagelens-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="usagelens-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
