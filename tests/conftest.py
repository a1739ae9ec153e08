import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession

from logetl.sources.logs import LOG_GROUPS_SCHEMA


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="logetl-tests-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("logetl-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", folder)
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


ARRIVAL = datetime(2024, 1, 5, 2, 0, 0, tzinfo=timezone.utc)


def log(fields, time=1704420000):
    """One log element: key/value pairs in written order."""
    return {"time": time, "contents": [{"key": k, "value": v} for k, v in fields]}


def app_log(message, time="2024-01-05 10:00:00.123456", level="INFO", **extra):
    fields = [("time", time), ("level", level)]
    fields += list(extra.items())
    fields.append(("message", message))
    return log([(k, v) for k, v in fields if v is not None])


def groups(spark, store, logs, source="10.0.0.1", batch_seq=1, arrival=ARRIVAL):
    """A log-group table holding one group per log, for parser tests."""
    rows = [
        (batch_seq + i, 0, arrival, "test", store, 0, source, None, [entry])
        for i, entry in enumerate(logs)
    ]
    return spark.createDataFrame(rows, LOG_GROUPS_SCHEMA)
