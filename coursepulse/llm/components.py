"""Connected components of a large graph, without gathering a node's neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.common import written


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest one: for each node ``u`` its larger
    neighbours (with edges both ways), or itself and its smaller ones."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    least = least.withColumn("m", F.least("u", "m"))
    linked = edges.join(least, "u")
    if larger:
        return linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = least.select("u", F.col("m").alias("v"))
    return linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(own)


def components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) link nodes of any ordered type. Returns node and label, the
    smallest node of its component, for all nodes but the labels themselves.

    Alternately, each node's larger and smaller neighbours are linked to its
    smallest neighbour, until every component is a star; the number of rounds grows
    with the logarithm of the number of nodes. Each round keeps at most as many
    links as before, and those of a hub are aggregated before the shuffle.
    """
    state = written(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "links")
    mark = None
    while True:
        both = state.unionByName(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _stars(both, larger=True).where("u > v").distinct()
        state = written(_stars(written(large, "links"), larger=False).where("u > v").distinct(), "links")
        now = tuple(state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == mark:
            return state.select(F.col("u").alias("node"), F.col("v").alias("label"))
        mark = now
