"""Session settings and the shared work folder that jobs write into.

Jobs never invent a machine-local folder on a cluster: outputs, table
versions and streaming checkpoints go under the folder the cluster names in
``spark.checkpoint.dir``. Only when that is unset (a local session, a test)
does :func:`work_root` create a private folder and set it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app: str = "jobsift", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, no UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All posting times are UTC; render and truncate them in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``spark.checkpoint.dir`` of the session.

    A local session without one gets a new folder; a cluster without one is an
    error, since each machine would write to its own disk.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="jobsift-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of a job (not created here)."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
