"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os

import pytest

from dimsmith.session import build_session


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("local[4]", app="dimsmith-tests", conf={"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s
    s.stop()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def small_dir(request) -> str:
    """The smallest tables, and a copy with NULLs, repeated rows and keys."""
    return data_dir(request.param)


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
