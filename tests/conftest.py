import os
import tempfile

import pytest

from starloom.session import local_session

DATA = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    yield local_session(app="starloom-tests", cores=8, partitions=8, work_dir=tempfile.mkdtemp(prefix="starloom-tests-"))


@pytest.fixture
def scratch(spark):
    """A fresh folder under the shared work folder for one test."""
    from starloom.session import new_work_dir

    return new_work_dir(spark, "test")


def tables(scale: str) -> str:
    return f"{DATA}/{scale}"
