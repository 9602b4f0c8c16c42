import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from lakesync.session import build_session

    scratch = tempfile.mkdtemp(prefix="lakesync-tests-")
    session = build_session(
        "local[4]",
        app_name="lakesync-tests",
        shuffle_partitions=4,
        default_checkpoint_dir=os.path.join(scratch, "checkpoints"),
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
