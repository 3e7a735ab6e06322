import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

# Fixed run date and load time, so results that depend on the clock can be compared.
AS_OF = dt.date(2025, 1, 1)
LOAD_TIME = dt.datetime(2025, 1, 1, 0, 0, 0)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("ridgeline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ridgeline-tests-"))
    yield session


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
