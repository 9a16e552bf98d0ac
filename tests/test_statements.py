"""Every job that has a DuckDB statement returns exactly the rows the
statement returns, on the smallest data folder and on the folder of odd rows
(nulls, repeated rows and repeated keys)."""

import importlib
import os

import pytest

from coursepulse import entrypoints as ep

import sqlcheck

MODULES = ["events_sql", "inventory_sql", "media_sql", "placements_sql", "runs_sql", "reports_sql", "rosters_sql", "media_use_sql", "changes_sql", "gathering_sql"]


def statements():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"coursepulse.plans.{m}")
        for name in sorted(dir(mod)):
            value = getattr(mod, name)
            if name.isupper() and not name.startswith("_") and not name.endswith("_CTE") and isinstance(value, str):
                out.append((name.lower(), value))
    return out


STATEMENTS = statements()


def test_every_statement_has_a_job():
    assert all(hasattr(ep, name) for name, _ in STATEMENTS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", STATEMENTS, ids=[n for n, _ in STATEMENTS])
def test_job_matches_statement(spark, data_root, folder, name, sql):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} folder")
    con = sqlcheck.duck(path)
    expected = sqlcheck.duck_rows(con, sql)
    got = sqlcheck.spark_rows(getattr(ep, name)(spark, path))
    assert sqlcheck.diff(got, expected) is None, sqlcheck.diff(got, expected)
