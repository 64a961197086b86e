"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from jobscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[8]", app_name="jobscope-tests", shuffle_partitions=8,
        extra={"spark.driver.memory": "8g",
               "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
               "spark.checkpoint.dir": tempfile.mkdtemp(prefix="jobscope-tests-")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")
