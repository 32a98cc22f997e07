import os
import tempfile

import pytest

from stocktake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="stocktake-tests",
                            shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    # Tests run on one machine: give checkpoints a scratch folder when the
    # session names none.
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="stocktake-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def scratch(spark):
    from stocktake.session import fresh_dir
    return fresh_dir(spark, "test")
