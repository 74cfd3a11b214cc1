"""Spark session settings the jobs are designed for.

Adaptive execution re-plans joins from measured shuffle sizes, coalesces small
partitions and splits skewed ones; the session time zone is UTC so that
displayed timestamps match the stored instants.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "cardlake", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's `spark.checkpoint.dir`. Only a local-mode session without
    that setting gets a fresh private folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    folder = tempfile.mkdtemp(prefix="cardlake-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the work root for one run of a job."""
    root = work_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    if "://" in root:
        import uuid
        return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    os.makedirs(root, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{name}-", dir=root)


def fix_partitions(df):
    """Materialize `df` in the shared checkpoint folder, computing it once.

    A reliable checkpoint alone would run the plan twice (once for the job, once to write the
    files); caching it first lets the write reuse the computed partitions. The returned
    DataFrame reads the checkpoint, so its partition contents and order never change, even
    when executors are lost and tasks rerun.
    """
    from pyspark import StorageLevel

    work_root(df.sparkSession)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    fixed = df.checkpoint(eager=True)
    df.unpersist()
    return fixed


def reuse(df):
    """Cache a result computed deterministically from fixed partitions, so several later jobs share it.

    On a lost executor the cached blocks are recomputed from the same fixed input.
    """
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)
