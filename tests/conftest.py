import os
import tempfile

import pytest

from wordtide.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="wordtide-tests-")
    session = build_session(
        "local[4]", "wordtide-tests",
        **{"spark.sql.shuffle.partitions": "8",
           "spark.sql.warehouse.dir": f"{scratch}/warehouse",
           "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")
