import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root) -> str:
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[*]").appName("viatico-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
