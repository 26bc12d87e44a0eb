"""Session settings and the shared folders jobs write to.

Jobs work in UTC: hours and days are UTC hours and days.  Durable output
(stores, streaming checkpoints) lives under the cluster's shared checkpoint
folder, ``spark.checkpoint.dir``.  Only a local session without that setting
gets a private temporary folder, so tests and notebooks work unchanged.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_STORE_CONF = "spark.sensorlake.store.dir"

# Version of the store and checkpoint layout.  It is part of every store
# folder's key, so output and streaming checkpoints written by an older layout
# are never read or resumed by code expecting a newer one.
STORE_LAYOUT = "6"


def build_session(
    app_name: str = "sensorlake",
    master: str | None = None,
    partitions: int | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session configured as the jobs expect: UTC, AQE on, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC; hour and day boundaries are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable job output.

    Read from ``spark.checkpoint.dir``.  When it is unset and the session is
    local, a private temporary folder is created and set; on a cluster the
    setting is required, because a machine-local folder would not survive the
    loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sensorlake-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def store_dir(spark: SparkSession, source: str, *parts: str) -> str:
    """A stable folder for the tables and checkpoints derived from ``source``.

    The folder is keyed by the input path and the store layout version, so
    reruns over the same input find their earlier output and checkpoints,
    different inputs never mix, and a new layout starts afresh.
    ``spark.sensorlake.store.dir`` overrides the root.
    """
    root = spark.conf.get(_STORE_CONF, None) or os.path.join(checkpoint_root(spark), "sensorlake")
    key = hashlib.sha1(f"{STORE_LAYOUT}:{os.path.abspath(source)}".encode()).hexdigest()[:12]
    return os.path.join(root.rstrip("/"), key, *parts)
