import os
import tempfile

import pytest

from civiclens.session import get_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    # The shared folder is a static setting, so it is given when the
    # session is built; tests name a private one only where none is set.
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    if "spark.checkpoint.dir" not in os.environ.get("PYSPARK_SUBMIT_ARGS", ""):
        conf["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="civiclens-ckpt-")
    s = get_session("civiclens-tests", master="local[8]", conf=conf)
    s.sparkContext.setLogLevel("ERROR")
    yield s
