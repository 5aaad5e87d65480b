import os

import pytest

from rigsense.session import build_session


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("rigsense-tests", master="local[4]", shuffle_partitions=4,
                            extra_conf={"spark.ui.showConsoleProgress": "false",
                                        "spark.sql.warehouse.dir":
                                            str(tmp_path_factory.mktemp("spark-warehouse"))},
                            checkpoint_dir=str(tmp_path_factory.mktemp("checkpoints")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(data_dir(), "odd")
