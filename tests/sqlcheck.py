"""Compare a Spark result with DuckDB SQL over the same Parquet tables.

Rows are compared as multisets of canonical values: times as UTC text with
microseconds, dates as ISO text, floats rounded, nulls as None.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ", timespec="microseconds")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return int(f) if f.is_integer() else round(f, 9)
    if isinstance(v, int):
        return v
    return str(v)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(canon(v) for v in r) for r in rows]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(canon(v) for v in r) for r in cur.fetchall()]


def diff(spark_result, duck_result, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: spark {s_cols} duckdb {d_cols}"
    s, d = Counter(s_rows), Counter(d_rows)
    if s == d:
        return None
    only_s = list((s - d).elements())[:limit]
    only_d = list((d - s).elements())[:limit]
    return f"rows spark={len(s_rows)} duckdb={len(d_rows)}; only spark: {only_s}; only duckdb: {only_d}"
