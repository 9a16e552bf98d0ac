import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession

from coursepulse import schemas

UTC = dt.timezone.utc

# Collected times are naive in the process's local zone; pin it to UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    session = (
        SparkSession.builder.master("local[*]")
        .appName("coursepulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))


def t(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def u(*args) -> dt.datetime:
    """Naive UTC time, as collected rows carry it."""
    return dt.datetime(*args)


def page(resource, key, body, key_seq=0, page_no=1, attempt=1, status=200, link=None, url=None, fetched=None):
    """One landed API response row."""
    return (
        resource,
        key,
        key_seq,
        page_no,
        attempt,
        url or f"https://lms.example.test/{resource}/{key}?page={page_no}",
        status,
        link,
        body,
        fetched or t(2025, 12, 18, 6, 0, attempt),
    )


@pytest.fixture()
def pages_df(spark):
    def make(rows):
        return spark.createDataFrame(rows, schemas.API_PAGES)

    return make
