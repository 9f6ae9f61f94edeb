import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from payscreen.schemas import ENVELOPE


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="payscreen-shared-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("payscreen-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.default.parallelism", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", f"{shared}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{shared}/warehouse")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="payscreen-run-")


def envelope(spark, rows):
    """Landed records from (seq, topic, payload text or bytes or None) tuples."""
    out = []
    for i, (seq, topic, payload) in enumerate(rows):
        if isinstance(payload, str):
            payload = payload.encode("utf-8")
        out.append((seq, topic, 0, i, None, None, bytearray(payload) if payload is not None else None))
    return spark.createDataFrame(out, ENVELOPE)
