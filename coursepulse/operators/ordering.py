"""Order-dependent operators: keep the first or last row per key, and number
rows densely in a total order.

"First" and "last" are aggregates (``min_by`` / ``max_by`` over a struct of the
order columns), not windows: the partial aggregate runs before the shuffle, so a
key holding a third of all rows is reduced on every map task instead of being
sorted in one reducer. The order must be total, or the result is arbitrary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.session import shared_dir


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols, fn) -> DataFrame:
    cols = [c for c in (cols or df.columns) if c not in keys]
    payload = F.struct(*cols) if cols else F.lit(True)
    chosen = fn(payload, F.struct(*order)).alias("_chosen")
    out = df.groupBy(*keys).agg(chosen)
    return out.select(*keys, *[F.col("_chosen")[c].alias(c) for c in cols])


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols=None) -> DataFrame:
    """Per key, the row that comes first in ``order`` (ascending)."""
    return _pick(df, keys, order, cols, F.min_by)


def last_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols=None) -> DataFrame:
    """Per key, the row that comes last in ``order`` (ascending)."""
    return _pick(df, keys, order, cols, F.max_by)


def sequence_ids(df: DataFrame, order: Sequence[str], id_col: str = "id", start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in the total order ``order``.

    Distributed prefix numbering, never a single-partition window:

    1. range-partition and sort by the order, and checkpoint the result to the
       shared folder so both passes below see the same partitions;
    2. count rows per partition (one row per partition);
    3. turn the counts into starting offsets (a window over at most
       ``spark.sql.shuffle.partitions`` rows) and join them back by broadcast --
       their size is bounded by the partition count, not by the data;
    4. id = offset + position inside the partition.
    """
    shared_dir(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    numbered = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    out = numbered.join(F.broadcast(offsets), "_part")
    return out.select(
        (F.col("_offset") + F.col("_local") + F.lit(start)).cast("long").alias(id_col),
        *df.columns,
    )
