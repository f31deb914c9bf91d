import os

import pytest

from coachlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("coachlens-tests", cpus="*", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder that holds sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")
