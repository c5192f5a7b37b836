import os
import tempfile

import pytest

from lexiclass.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lexiclass-tests-")
    session = build_session("lexiclass-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false",
                                   "spark.lexiclass.outputDir": f"{scratch}/out"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoint")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")
