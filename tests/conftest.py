import os
import tempfile

import pytest

from kitemart.session import build_session, prepare


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "kitemart-tests", shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="kitemart-test-"),
                                  "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="kitemart-wh-")})
    prepare(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
