"""Every job over empty input tables returns an empty result with the columns
it has on real data (no error), except the warehouse-freshness lookup, which
fails when its metadata key is missing."""

import os

import pytest
from pyspark.errors import PySparkException

from coursepulse import entrypoints as ep
from coursepulse import schemas

JOBS = sorted(
    name for name, fn in vars(ep).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == ep.__name__ and name != "Context"
)
# Reports over the fixed sample run, and those with a row for each table or request,
# return their own rows even on empty tables.
FIXED_ROWS = {"next_gathering_requests", "run_audit", "reset_loaded_tables", "load_marks", "stage_counts", "inventory_csv_export", "tool_type_changes"}


@pytest.fixture(scope="module")
def empty_folder(spark):
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    for name, schema in schemas.INPUT_TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", [j for j in JOBS if j != "warehouse_freshness"])
def test_job_on_empty_tables(spark, data_root, empty_folder, name):
    got = getattr(ep, name)(spark, empty_folder)
    rows = got.collect()
    if name not in FIXED_ROWS:
        assert rows == []
    assert got.columns == getattr(ep, name)(spark, os.path.join(data_root, "sf0.001")).columns


def test_missing_warehouse_time_is_an_error(spark, empty_folder):
    with pytest.raises(PySparkException):
        ep.warehouse_freshness(spark, empty_folder).collect()
