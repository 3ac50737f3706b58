import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from speechframe.session import build_session, checkpoint_root


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8)
    checkpoint_root(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder():
    """The small scale folder used by most tests."""
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tiny_folder():
    return os.path.join(data_root(), "sf0.001")
