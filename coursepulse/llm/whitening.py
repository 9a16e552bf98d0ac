"""Whitening of embeddings: uncorrelated components of equal variance.

Entries are first put on a grid of whole numbers, which makes equal vectors equal to
the last bit. Each distinct vector then takes part once in the sums, the products and
the projection, weighted by how often it occurs, and its result is joined back to all
rows that hold it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.common import table, written

#: Grid steps in 1, and what is added to make the numbers positive.
SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 32
#: Components with a smaller share of the largest variance are rounding noise.
LEAST_SHARE = 1e-10
#: A vector with over a thousandth of all rows is joined by broadcast; there are under 1000.
HOT_SHARE = 1000


def grid_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, key and x (64-bit whole numbers) of each row with a usable vector. Null
    vectors and those with a null, infinite or undefined entry are dropped, and so are
    vectors of another length than most have (of equally frequent ones the longest)."""
    entry = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    usable = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = usable.where((F.size("embedding") > 0) & F.forall("embedding", entry))
    usual = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    usable = usable.where(F.size("embedding") == (usual["size"] if usual else 0))
    numbers = F.transform("embedding", lambda c: F.floor(c * SCALE).cast("long") + SHIFT)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in vectors], pa.binary())], ["vec_id", "x"])

    kind = embeddings.select("vec_id").schema[0].dataType.simpleString()
    rows = usable.select("vec_id", numbers.alias("x")).mapInArrow(packed, f"vec_id {kind}, x binary")
    return rows.withColumn("key", F.md5("x"))


def _vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The vectors x and weights of a batch that begins with these two columns."""
    weights = batch.column(1).to_numpy()
    return np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64).reshape(len(batch), -1), weights


def _summed(rows: DataFrame, part, kind: str) -> np.ndarray:
    """The sum of ``part(batch)``, an array of numbers, over all batches of ``rows``.
    Each task adds up its own; only the total reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(batch) for batch in batches if len(batch))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["i", "part"])

    parts = rows.mapInArrow(run, f"i long, part {kind}").groupBy("i").agg(F.sum("part").alias("total"))
    return np.array([r.total for r in parts.orderBy("i").collect()])


def covariance(distinct: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """How many vectors there are in ``distinct`` (x, weight), their sums, and their
    covariance.

    Vectors are centred on the whole numbers nearest to their mean before they are
    multiplied, so the products add up exactly, in whatever order tasks end.
    """

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        x, weight = _vectors(batch)
        return np.append(weight @ x, weight.sum())

    *total, n = (int(v) for v in _summed(distinct, sums, "long"))
    total = np.array(total)
    centre = (2 * total + n) // (2 * n)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        x, weight = _vectors(batch)
        apart = (x - centre).astype(float)
        return (apart * weight[:, None]).T @ apart

    off = (total - n * centre) / n
    return n, total, _summed(distinct, products, "double").reshape(len(total), -1) / n - np.outer(off, off)


def _deviations(x: np.ndarray, n: int, total: np.ndarray) -> list[int | None]:
    """The squared distance of each n * x from ``total``; null if no long can hold it."""
    apart = n * x - total
    if math.sqrt(x.shape[1]) * float(np.abs(apart).max()) < 2**31:
        return (apart * apart).sum(axis=1).tolist()
    exact = (sum(int(a) ** 2 for a in row) for row in apart)
    return [value if value < 2**63 else None for value in exact]


def whitened(embeddings: DataFrame, components: int = COMPONENTS, weighted: bool = True) -> DataFrame:
    """One row for each usable row of ``embeddings`` (vec_id, embedding) and component,
    from 1 by falling variance: vec_id, component, n (vectors fitted on), deviation
    (squared distance of n * x from the vectors' sum), whitened, explained (the
    component's share of the variance) and identity_error (by how much the results'
    covariance differs from the identity, at most).

    With ``weighted``, the fit counts a vector as often as it occurs, else once. There
    are no more components than directions in which the vectors differ, so equal
    vectors alone, or no vectors, give no rows.
    """
    spark = embeddings.sparkSession
    rows = written(grid_vectors(embeddings), "grid-vectors")
    copies = written(rows.groupBy("x").agg(F.count("*").alias("copies")), "distinct-vectors")
    fitted = copies.select("x", (F.col("copies") if weighted else F.lit(1).cast("long")).alias("weight"))
    kind = rows.schema["vec_id"].dataType.simpleString()
    result = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if copies.isEmpty():
        return spark.createDataFrame([], result)
    n, total, spread = covariance(fitted)
    variance, axes = np.linalg.eigh(spread)
    order = np.argsort(-variance)[:components]
    order = order[variance[order] > LEAST_SHARE * max(variance.max(), 1e-300)]
    if not len(order):
        return spark.createDataFrame([], result)
    project = axes[:, order] / np.sqrt(variance[order])
    mean = total / n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x, _ = _vectors(batch)
                found = list((x - mean) @ project)
                made = [pa.array(_deviations(x, n, total), pa.int64()), pa.array(found, pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *made], ["x", "weight", "copies", "deviation", "whitened"])

    schema = "x binary, weight long, copies long, deviation long, whitened array<double>"
    distinct = copies.select("x", (F.col("copies") if weighted else F.lit(1).cast("long")).alias("weight"), "copies")
    done = written(distinct.mapInArrow(run, schema).withColumn("key", F.md5("x")).drop("x"), "whitened-vectors")

    def products(batch: pa.RecordBatch) -> np.ndarray:
        values = batch.column(0).flatten().to_numpy().reshape(len(batch), -1)
        return (values * batch.column(1).to_numpy()[:, None]).T @ values

    own = _summed(done.select("whitened", "weight"), products, "double").reshape(len(order), -1) / n
    error = float(np.abs(own - np.eye(len(order))).max())

    held = done.select("key", "copies", "deviation", "whitened")
    hot = F.col("copies") * HOT_SHARE > rows.count()
    often, ids = F.broadcast(held.where(hot)), rows.select("vec_id", "key")
    joined = ids.join(often, "key").unionByName(
        ids.join(F.broadcast(held.where(hot).select("key")), "key", "left_anti").join(held.where(~hot), "key")
    )
    share = F.array(*(F.lit(float(v)) for v in variance[order] / np.trace(spread)))
    each = joined.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        share[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened components of all embeddings."""
    return whitened(table(spark, folder, "embeddings"))
