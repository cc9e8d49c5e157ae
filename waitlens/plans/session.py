"""Session settings and shared storage locations.

``SCALE_CONF`` lists the settings the reports are planned for: adaptive query
execution (runtime coalescing of shuffle partitions, skew-join splitting and
broadcast conversion only when a side is measured small), ANSI mode, and a
UTC session so zone-less timestamps never shift.

Iterative jobs and stored reports write to the shared folder named by
``spark.checkpoint.dir``; only a single-machine session without that setting
falls back to a fresh local folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.files.maxPartitionBytes": "256MB",
}


def apply_scale_conf(builder: SparkSession.Builder) -> SparkSession.Builder:
    for k, v in SCALE_CONF.items():
        builder = builder.config(k, v)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A single-machine session (``local`` master) without the setting gets a
    fresh folder of its own, since there every task sees the same disk; any
    other session without it is an error, because a machine-local folder
    would not survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="waitlens-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")
