import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from streamwright.session import SESSION_SETTINGS


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("streamwright-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="streamwright-"))
               .config("spark.ui.enabled", "false"))
    for k, v in SESSION_SETTINGS.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def duck001(sf001):
    from tests.oracle import duck
    return duck(sf001)
