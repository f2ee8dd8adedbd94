import os
import tempfile

import pytest

from pyspark.sql import SparkSession

from scoreboard.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", app_name="scoreboard-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    if not session.conf.get("spark.checkpoint.dir", None):
        SparkSession.builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="scoreboard-tests-")).getOrCreate()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data():
    return os.environ["TEST_DATA_DIR"]
