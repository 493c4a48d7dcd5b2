import os
import tempfile

import pytest

from vireo.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, app="vireo-tests",
                      checkpoint_dir=tempfile.mkdtemp(prefix="vireo-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf01():
    from tests.support import tables_dir

    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
