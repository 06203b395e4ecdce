import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from textmill.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    work = tempfile.mkdtemp(prefix="textmill-tests-", dir="/tmp")
    session = build_session(
        master="local[4]", shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": f"{work}/checkpoints",
                    "spark.sql.warehouse.dir": f"{work}/warehouse",
                    "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf_mid(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return f"{data_root}/odd"
