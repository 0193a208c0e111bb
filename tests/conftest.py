import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from ledgerloom.session import build_session, ensure_workspace
    session = build_session("local[4]", "ledgerloom-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    ensure_workspace(session, tempfile.mkdtemp(prefix="ledgerloom-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
