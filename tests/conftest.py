import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, REPO)
# Python workers started by Spark import the library from the same folder.
os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")



@pytest.fixture(scope="session")
def spark():
    from tillpoint.session import build_session

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", "tillpoint-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": work, "spark.driver.memory": "6g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")
