"""A filter for "may this row's key be among those keys?", small enough to broadcast.

Every key sets one of 2^26 bits, chosen by its hash. The bits travel as at most 2^20
pairs of numbers, whatever the number of keys, so a large table can be parted into
rows that surely have no such key and a rest to look at closely, without moving it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 26


def slot(*columns: str) -> Column:
    """The bit of a key. Its columns need the same types on both sides."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << BITS))


def key_bits(slots: DataFrame) -> DataFrame:
    """The set bits of all rows of ``slots`` (one column, ``slot``)."""
    one = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    return slots.groupBy(F.expr("slot div 64").alias("_word")).agg(F.bit_or(one).alias("_bits"))


def _with_bits(rows: DataFrame, key: Sequence[str], bits: DataFrame, how: str) -> tuple[DataFrame, Column]:
    place = rows.withColumn("_slot", slot(*key)).withColumn("_word", F.expr("_slot div 64"))
    return place.join(F.broadcast(bits), "_word", how), F.expr("getbit(coalesce(_bits, 0L), _slot % 64) = 1")


def possible(rows: DataFrame, key: Sequence[str], bits: DataFrame) -> DataFrame:
    """The rows whose key may be among those of ``bits``: all that are, and few others."""
    joined, found = _with_bits(rows, key, bits, "inner")
    return joined.where(found).select(*rows.columns)


def impossible(rows: DataFrame, key: Sequence[str], bits: DataFrame) -> DataFrame:
    """All other rows."""
    joined, found = _with_bits(rows, key, bits, "left")
    return joined.where(~found).select(*rows.columns)
