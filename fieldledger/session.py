"""Session and scratch-space helpers.

Jobs that cut lineage or stage files use the folder the cluster names in
``spark.checkpoint.dir``. Without that setting a local session gets a private folder; on a
cluster, where machines couldn't share one, the helpers raise an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "fieldledger", **conf) -> SparkSession:
    """Create or get a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins at run time from measured sizes (broadcasting only
    what turned out small), coalesces small shuffle partitions and splits skewed ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    # Shuffle partitions are sized at run time towards 128 MB each; Parquet splits are read in
    # 256 MB pieces; a shuffle partition five times the median and over 256 MB counts as
    # skewed and is split. Callers override any of these through ``conf``.
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Spark removes a checkpoint's files once nothing refers to it any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only a local session gets a private one if none is set."""
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="fieldledger-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path under the checkpoint folder for one run's staged data."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
