import os
import tempfile

import pytest

from sheetstar.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, app="sheetstar-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        folder = tempfile.mkdtemp(prefix="sheetstar-tests-")
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def source_small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
