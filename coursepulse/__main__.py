"""Run one job from the command line and write its result.

    python -m coursepulse <job> <input folder> <output folder> [--format parquet|csv] [--store <folder>]

or on a cluster, with the package shipped as a zip::

    spark-submit --py-files coursepulse.zip --conf spark.checkpoint.dir=<shared folder> \
        coursepulse/__main__.py <job> <input folder> <output folder>

The output folder must not exist yet. Load jobs that should add to what earlier runs
loaded take the same ``--store`` each time.
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import sys

from pyspark.sql import SparkSession

from coursepulse import entrypoints
from coursepulse.settings import DEFAULTS, Settings


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(entrypoints).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == entrypoints.__name__
        and name not in ("Context",)
    )


def _terms(text: str | None, default: tuple[int, ...]) -> tuple[int, ...]:
    return default if not text else tuple(int(t) for t in text.split(","))


def run_settings(args: argparse.Namespace) -> Settings:
    """Deployment settings for one run; ``as_of`` defaults to now."""
    if args.as_of:
        as_of = dt.datetime.fromisoformat(args.as_of)
        as_of = as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    else:
        as_of = dt.datetime.now(dt.timezone.utc)
    return dataclasses.replace(
        DEFAULTS,
        as_of=as_of.astimezone(dt.timezone.utc),
        inventory_terms=_terms(args.inventory_terms, DEFAULTS.inventory_terms),
        placement_terms=_terms(args.placement_terms, DEFAULTS.placement_terms),
        store=args.store,
    )


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="coursepulse", description="Run one coursepulse job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding <table>.parquet for every input table")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--as-of", help="run time (ISO 8601, UTC if no offset); default: now")
    parser.add_argument("--inventory-terms", help="comma-separated term ids of the course inventory")
    parser.add_argument("--placement-terms", help="comma-separated term ids whose published courses are surveyed")
    parser.add_argument("--store", help="lasting folder for the tables of load jobs, which continue what it holds; default: a new one")
    args = parser.parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"coursepulse-{args.job}").getOrCreate()
    df = getattr(entrypoints, args.job)(spark, args.folder, run_settings(args))
    writer = df.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
