"""Shared fixtures: one local SparkSession and the test snapshot folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from leaselens.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="leaselens-tests-")
    session = build_session("local[4]", "leaselens-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")
