"""Shared fixtures: one local SparkSession and the test-data folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from clinicflow.config import KEY_CONF, clinic_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="clinicflow-test-ckpt-")
    s = clinic_session(master="local[8]", shuffle_partitions=8,
                       extra={"spark.checkpoint.dir": ckpt})
    # Made-up key for the tests only.
    s.conf.set(KEY_CONF, "fixture-key")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="clinicflow-test-")
