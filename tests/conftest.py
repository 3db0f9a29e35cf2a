"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable, which must be set.
"""

import os
import tempfile

import pytest

from skyjoin.session import WORK_DIR_CONF, build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="skyjoin-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "6g"})
    session.conf.set(WORK_DIR_CONF, tempfile.mkdtemp(prefix="skyjoin-tests-"))
    yield session
    session.stop()
