"""Session settings every job relies on, and the shared folder for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs' semantics depend on.

    All stored times are UTC; hour and day labels are taken in UTC. Adaptive
    execution re-plans joins from runtime sizes and splits skewed partitions
    (one course holds a large share of all events).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Used for reliable checkpoints and for tables written mid-job. The folder
    must be set by the cluster (or by a test); it is never invented here.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # a remote (Connect) session: the server owns the context
    if sc is not None and sc.getCheckpointDir():
        return sc.getCheckpointDir()
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured and sc is not None:
        configured = sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    if sc is not None:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one job's written tables."""
    return f"{shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
