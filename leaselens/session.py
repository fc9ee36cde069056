"""Session helpers: a tuned SparkSession and the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``.  Only a local session without that setting
gets a fresh private folder, so tests and laptops work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict = {}


def build_session(master: str | None = None, app_name: str = "leaselens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a SparkSession with adaptive execution and a zone-free clock."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir).  When it is
    unset on a local session, a fresh private folder is created and registered;
    on a cluster an unset folder is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="leaselens-")
    root = _LOCAL_ROOTS[key]
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the session's shared checkpoint folder."""
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(frame.sparkSession))
    return frame.checkpoint()


def compute_in_small_batches(frame: DataFrame, size: str = "4m") -> DataFrame:
    """``frame`` as from ``cut_lineage``, with at most about ``size`` of rows at a time sent to its Python tasks.

    By default Spark sends 10,000 rows or 64 MB at once, and every Python process holds long texts several times.
    A size that the session sets itself is kept.
    """
    key, conf = "spark.sql.execution.arrow.maxBytesPerBatch", frame.sparkSession.conf
    if key in conf.getAll:
        return cut_lineage(frame)
    conf.set(key, size)
    try:
        return cut_lineage(frame)
    finally:
        conf.unset(key)
