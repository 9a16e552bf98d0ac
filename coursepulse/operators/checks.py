"""Table rules as jobs that return the violating rows.

Parquet keeps no keys or length limits, so the rules of the published tables
are checked before publishing: column rules in one pass over the table, keys by
a grouped count, foreign keys by anti joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Rule:
    """One column rule; ``broken`` is true on a violating row."""

    name: str
    broken: Column


def not_null(column: str) -> Rule:
    return Rule(f"{column}:not_null", F.col(column).isNull())


def max_length(column: str, n: int) -> Rule:
    # char_length counts characters, not bytes.
    return Rule(f"{column}:length", F.char_length(F.col(column)) > n)


def allowed(column: str, values: Iterable[str]) -> Rule:
    return Rule(f"{column}:allowed", F.col(column).isNotNull() & ~F.col(column).isin(*values))


def int_range(column: str, lo: int, hi: int) -> Rule:
    return Rule(f"{column}:range", (F.col(column) < lo) | (F.col(column) > hi))


def column_violations(df: DataFrame, key: Sequence[str], rules: Sequence[Rule]) -> DataFrame:
    """One row per (key, rule broken), from a single pass over the table."""
    broken = F.filter(
        F.array(*[F.when(r.broken, F.lit(r.name)) for r in rules]), lambda x: x.isNotNull()
    )
    return df.select(*key, F.explode(broken).alias("rule"))


def unique_violations(df: DataFrame, keys: dict[str, Column], count_col: str = "rows") -> DataFrame:
    """Values of each named key held by two or more rows; nulls never collide.

    ``keys`` maps a key name to the column expression compared (for a
    case-insensitive key pass ``lower(c)`` or a collated column).
    """
    parts = []
    for name, expr in keys.items():
        counted = (
            df.select(expr.cast("string").alias("key_value"))
            .where(F.col("key_value").isNotNull())
            .groupBy("key_value")
            .agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) >= 2)
        )
        parts.append(counted.select(F.lit(name).alias("key_name"), "key_value", count_col))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str = "canvas_id") -> DataFrame:
    """Child rows whose non-null foreign key matches no parent key."""
    keys = parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull())
    return child.where(F.col(fk).isNotNull()).join(keys, fk, "left_anti")


def conform(df: DataFrame, target: StructType) -> DataFrame:
    """Bring a table to a target schema: cast present columns, add missing
    ones as typed nulls, drop extra ones, and order as the target."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in target.fields:
        src = present.get(field.name.lower())
        expr = F.col(src).cast(field.dataType) if src else F.lit(None).cast(field.dataType)
        cols.append(expr.alias(field.name))
    return df.select(*cols)


def cascade_delete(child: DataFrame, fk: str, deleted_keys: DataFrame, key: str = "canvas_id") -> DataFrame:
    """Child rows that survive deletion of the given parent keys (delete cascade)."""
    gone = deleted_keys.select(F.col(key).alias(fk))
    return child.join(gone, fk, "left_anti")


def cascade_update(child: DataFrame, fk: str, key_map: DataFrame) -> DataFrame:
    """Child rows with foreign keys rewritten through ``key_map(old_key, new_key)``
    (update cascade); unmapped keys stay."""
    m = key_map.select(F.col("old_key").alias(fk), F.col("new_key").alias("_new"))
    joined = child.join(m, fk, "left")
    return joined.select(
        *[F.coalesce(F.col("_new"), F.col(fk)).alias(fk) if c == fk else F.col(c) for c in child.columns]
    )
