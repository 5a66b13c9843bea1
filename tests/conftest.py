import os
import tempfile

import pytest

from drydock.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    if session.conf.get("spark.checkpoint.dir", None) is None:
        folder = tempfile.mkdtemp(prefix="drydock-test-checkpoints-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture
def scratch(spark):
    from drydock.session import fresh_folder

    return fresh_folder(spark, "tests")
