import os
import tempfile

import pytest

from lineweave.session import build_session


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("lineweave-tests", master="local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    session.conf.set("spark.lineweave.tablesDir", scratch + "/tables")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture()
def tmp_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
