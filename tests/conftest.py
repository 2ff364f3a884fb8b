import os
import tempfile
import time

# Collected timestamps are rendered in the process time zone; compare in UTC.
os.environ["TZ"] = "UTC"
time.tzset()

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd test tables."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("deckscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    # Tests run where no cluster folder is configured: use a private one.
    if not SparkSession.getActiveSession():
        conf_dir = None
        try:
            from pyspark import SparkConf

            conf_dir = SparkConf().get("spark.checkpoint.dir", None)
        except Exception:
            conf_dir = None
        if not conf_dir:
            builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="deckscope-tests-"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
