"""Single values brought to the driver: aggregates of one row only.

Times travel as integer microseconds since the epoch and come back as
UTC-aware datetimes, so the driver's local time zone never shifts them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def to_instant(micros: int | None) -> dt.datetime | None:
    return None if micros is None else EPOCH + dt.timedelta(microseconds=micros)


def max_time(df: DataFrame, column: str, default: dt.datetime | None = None) -> dt.datetime | None:
    """Maximum of a time column as a UTC-aware datetime, or ``default`` when empty."""
    micros = df.agg(F.unix_micros(F.max(column)).alias("u")).first()["u"]
    return default if micros is None else to_instant(micros)


def time_of(df: DataFrame, expr: Column) -> dt.datetime | None:
    """One-row time expression (already aggregated) as a UTC-aware datetime."""
    return to_instant(df.select(F.unix_micros(expr).alias("u")).first()["u"])
