import os
import tempfile

import pytest

from cadastra.session import local_session


def data_root(sf: str = "0.01") -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return os.path.join(base, f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, app="cadastra-tests")
    yield s


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cadastra-test-")
