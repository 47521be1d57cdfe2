import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]").appName("tally-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tally-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """The folder of stored tables at a given scale, from TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return lambda sf: os.path.join(root, sf)
