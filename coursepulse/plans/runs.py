"""Run bookkeeping: job history, per-source data times, warehouse freshness."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse import schemas
from coursepulse.functions.columns import clock_text
from coursepulse.operators.checks import orphans
from coursepulse.operators.ordering import last_by

# Names of the data sources a run reports on.
SOURCE_NAMES = ("LMS_API", "LMS_WAREHOUSE", "EVENT_STORE", "MEDIA_API", "MEETING_API")


def warehouse_update_time(meta: DataFrame, key: str = "canvasdatadate") -> DataFrame:
    """One row: the earliest parseable update time under ``key``, or null."""
    times = meta.where(F.col("key") == key).select(F.col("value").try_cast("timestamp").alias("t"))
    return times.agg(F.min("t").alias("data_updated_at"))


def warehouse_freshness(meta: DataFrame, key: str = "canvasdatadate") -> DataFrame:
    """Earliest update time recorded under ``key`` (text with a UTC offset),
    converted to UTC. No such row fails the job."""
    times = meta.where(F.col("key") == key).select(F.col("value").try_cast("timestamp").alias("t"))
    earliest = times.agg(F.min("t").alias("t"))
    return earliest.select(
        F.when(F.col("t").isNull(), F.raise_error(F.lit(f"warehouse metadata has no parseable {key}")))
        .otherwise(F.col("t"))
        .alias("data_updated_at")
    )


def job_run_durations(history: DataFrame) -> DataFrame:
    micros = F.unix_micros("finished_at") - F.unix_micros("started_at")
    seconds = F.floor(micros / 1_000_000)
    return history.select("id", "job_name", seconds.alias("seconds"), clock_text(seconds).alias("duration"))


def last_job_runs(history: DataFrame, status: DataFrame) -> DataFrame:
    """Latest run of each job (largest id) with its source data times."""
    latest = last_by(history, ["job_name"], ["id"], ["id", "started_at", "finished_at"]).withColumnRenamed(
        "id", "job_run_id"
    )
    st = status.select("job_run_id", "data_source_name", "data_updated_at")
    return latest.join(st, "job_run_id", "left").select(
        "job_name", "job_run_id", "started_at", "finished_at", "data_source_name", "data_updated_at"
    )


def status_run_orphans(history: DataFrame, status: DataFrame) -> DataFrame:
    return orphans(status, "job_run_id", history, pk="id").select("id", "job_run_id")


def audit_rows(
    spark: SparkSession,
    job_id: int,
    status_id: int,
    job_name: str,
    started_at: dt.datetime,
    finished_at: dt.datetime,
    sources: Sequence[tuple[str, dt.datetime | None]],
) -> tuple[DataFrame, DataFrame]:
    """The job_history row and source_status rows a successful run appends.

    ``job_id`` and ``status_id`` are the next free ids; the status rows take as many
    as there are sources, in the order given. A source without a data time gets the
    finish time.
    """
    for name, t in sources:
        if name not in SOURCE_NAMES:
            raise ValueError(f"unknown data source {name!r}; expected one of {SOURCE_NAMES}")
        if t is not None and (t.tzinfo is None or t.utcoffset() != dt.timedelta(0)):
            raise ValueError("source data times must be UTC-aware")
    job = spark.createDataFrame([(job_id, job_name, started_at, finished_at)], schemas.JOB_HISTORY)
    rows = [
        (status_id + i, name, t if t is not None else finished_at, job_id) for i, (name, t) in enumerate(sources)
    ]
    st = spark.createDataFrame(rows, schemas.SOURCE_STATUS)
    return job, st


def audit_report(job: DataFrame, status: DataFrame) -> DataFrame:
    """Appended status rows joined to their job."""
    j = job.select(F.col("id").alias("job_run_id"), "job_name", "started_at", "finished_at")
    s = status.select(F.col("id").alias("status_id"), "data_source_name", "data_updated_at", "job_run_id")
    return s.join(j, "job_run_id").select(
        "job_run_id", "job_name", "started_at", "finished_at", "status_id", "data_source_name", "data_updated_at"
    )
