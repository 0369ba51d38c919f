"""Shared fixtures: one local session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from usagelens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="usagelens-tests", master="local[4]", shuffle_partitions=4,
        conf={"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "4",
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="usagelens-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]
