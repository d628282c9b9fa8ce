import os
import tempfile

import pytest

from jobsift.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """A tables folder: sf0.001, sf0.01, sf0.1, or odd (dirty copy)."""
    root = data_root()
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables under {root}")
    return path


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="jobsift-tests-")
    session = build_session("local[4]", "jobsift-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
