import os
import tempfile

import pytest

from flightrisk.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", extra={
        "spark.ui.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.conf.set("spark.checkpoint.dir", folder)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf_medium(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture
def scratch(spark):
    """A fresh folder below the shared folder for one test."""
    from flightrisk.session import shared_dir
    import uuid
    return f"{shared_dir(spark)}/tests/{uuid.uuid4().hex[:12]}"
