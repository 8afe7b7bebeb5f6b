import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from casebook.session import build_session
    s = build_session("local[*]", shuffle_partitions=8,
                      checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
